"""Stock metrics per retailer, per month and per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.campaign import ACCOUNT, is_sale, ledger_order_through
from tillage.functions.amounts import inflow, outflow, subtract_exactly
from tillage.functions.times import (
    SECONDS_PER_DAY,
    month_number,
    format_month_number,
    utc_date,
    utc_day_number,
)
from tillage.jobs import job
from tillage.operators.calendars import fill_days, fill_periods
from tillage.operators.frames import (
    alias_columns,
    filter_not_null,
    scalar,
    sum_or_zero,
    sum_columns,
    union_all,
)
from tillage.sources.folder import SourceFolder

SALES_PERIOD_DAYS = 28
REORDER_BELOW_DAYS = 14

_RETAILER_PRODUCT_KEYS = [ACCOUNT, "product_id"]


def stock_flows() -> list[Column]:
    """Return the ``stock_in`` and ``stock_out`` aggregate expressions for ledger rows."""
    change = F.col("quantity_change")
    return alias_columns(
        stock_in=F.sum(inflow(change)), stock_out=F.sum(outflow(change))
    )


def movement_summary(ledger: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute ledger and inventory totals per account, using a union and one aggregation to avoid a join."""
    combined = union_all(
        [
            ledger.select(
                ACCOUNT, F.zeroifnull("quantity_change").alias("quantity_change")
            ),
            inventory.select(
                ACCOUNT, "stock_balance", F.lit(True).alias("is_position")
            ),
        ]
    )
    totals = combined.groupBy(ACCOUNT).agg(
        *stock_flows(),
        *alias_columns(
            movements=F.count("quantity_change"),
            adjustments=F.count_if(F.col("quantity_change") == 0),
            positions=F.count("is_position"),
            current_stock=F.sum("stock_balance"),
        ),
    )
    net_movement = subtract_exactly(F.col("stock_in"), F.col("stock_out")).alias(
        "net_movement"
    )
    return totals.select(
        ACCOUNT,
        "movements",
        "stock_in",
        "stock_out",
        net_movement,
        "adjustments",
        "positions",
        "current_stock",
    )


def monthly_statements(ledger: DataFrame) -> DataFrame:
    """Compute monthly opening stock, flows and closing stock per retailer and product, through the ledger's last month."""
    valid_ledger = filter_not_null(ledger, *_RETAILER_PRODUCT_KEYS, "created_at")
    monthly_flows = valid_ledger.groupBy(
        *_RETAILER_PRODUCT_KEYS, month_number(utc_date("created_at")).alias("month")
    ).agg(*stock_flows())
    last_month = scalar(valid_ledger, month_number(utc_date(F.max("created_at"))))
    filled = fill_periods(
        monthly_flows, "month", _RETAILER_PRODUCT_KEYS, through=last_month
    )
    stock_in = F.zeroifnull("stock_in")
    stock_out = F.zeroifnull("stock_out")
    net_movement = F.sum(subtract_exactly(stock_in, stock_out))
    month_window = Window.partitionBy(*_RETAILER_PRODUCT_KEYS).orderBy("month")
    return filled.select(
        *_RETAILER_PRODUCT_KEYS,
        *alias_columns(
            year_month=format_month_number("month"),
            opening_stock=F.zeroifnull(
                net_movement.over(
                    month_window.rowsBetween(Window.unboundedPreceding, -1)
                )
            ),
            stock_in=stock_in,
            stock_out=stock_out,
            closing_stock=net_movement.over(month_window),
        ),
    )


def daily_stock(ledger: DataFrame) -> DataFrame:
    """Compute the daily closing stock for each product.

    Each position contributes a closing balance delta only on days when it has movements.
    Cumulative sums of those deltas carry the balance forward across the remaining days.
    """
    valid_ledger = filter_not_null(
        ledger, "product_id", "inventory_id", "balance_after", "created_at"
    )
    closing_balance = F.max(F.struct(*ledger_order_through("balance_after")))[
        "balance_after"
    ]
    by_position_day = valid_ledger.groupBy(
        "product_id", "inventory_id", utc_date("created_at").alias("stock_date")
    )
    balance = F.col("balance")
    previous_balance = F.lag(balance).over(
        Window.partitionBy("product_id", "inventory_id").orderBy("stock_date")
    )
    deltas = {
        "positions": previous_balance.isNull().cast("int"),
        "positions_out": (balance <= 0).cast("int")
        - F.zeroifnull((previous_balance <= 0).cast("int")),
        "closing_stock": subtract_exactly(balance, F.zeroifnull(previous_balance)),
    }
    by_product_day = (
        by_position_day.agg(closing_balance.alias("balance"))
        .withColumns(deltas)
        .groupBy("product_id", "stock_date")
    )
    last_date = scalar(valid_ledger, utc_date(F.max("created_at")))
    filled = fill_days(
        by_product_day.agg(*sum_columns(*deltas)),
        "stock_date",
        ["product_id"],
        through=last_date,
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("stock_date")
    return filled.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in deltas}
    )


def cover_days(inventory: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute days of stock cover per retailer and product from the ledger's last four weeks of sales."""
    # Use a literal period start so the filter is pushed down to the scan, which skips older files.
    last_day = ledger.agg(F.zeroifnull(utc_day_number(F.max("created_at")))).first()[0]
    period_start = F.timestamp_seconds(
        F.lit((last_day + 1 - SALES_PERIOD_DAYS) * SECONDS_PER_DAY)
    )
    sales = ledger.filter(is_sale() & (F.col("created_at") >= period_start)).groupBy(
        *_RETAILER_PRODUCT_KEYS
    )
    sales = sales.agg(F.sum(outflow(F.col("quantity_change"))).alias("sold_28d"))
    stock_levels = (
        filter_not_null(inventory, *_RETAILER_PRODUCT_KEYS)
        .groupBy(*_RETAILER_PRODUCT_KEYS)
        .agg(sum_or_zero("stock_balance").alias("current_stock"))
    )

    stock = F.col("current_stock")
    sold = F.zeroifnull("sold_28d")
    days_of_cover = SALES_PERIOD_DAYS * F.try_divide(
        F.greatest(stock, F.lit(0)).cast("double"), sold.cast("double")
    )
    status = (
        F.when(stock <= 0, "out")
        .when(sold == 0, "idle")
        .when(days_of_cover < REORDER_BELOW_DAYS, "reorder")
    )
    return stock_levels.join(sales, _RETAILER_PRODUCT_KEYS, "left").withColumns(
        {
            "sold_28d": sold,
            "cover_days": days_of_cover,
            "status": status.otherwise("ok"),
        }
    )


@job
def inventory_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize stock in, stock out, net movement, adjustments and current stock for each retailer."""
    source = SourceFolder(spark, source_dir)
    return movement_summary(source.ledger, source.inventory)


@job
def stock_monthly_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a monthly stock statement per retailer and product, including months with no movements."""
    return monthly_statements(SourceFolder(spark, source_dir).ledger)


@job
def product_daily_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's end-of-day stock across all retailers, forward-filling the last known balances."""
    return daily_stock(SourceFolder(spark, source_dir).ledger)


@job
def stock_cover_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate how many days each retailer's stock of a product will last at its recent sales rate."""
    source = SourceFolder(spark, source_dir)
    return cover_days(source.inventory, source.ledger)
