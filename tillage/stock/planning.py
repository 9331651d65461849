"""Inventory planning: stock turnover, sales lost to stockouts, and transfers between retailers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.campaign import (
    ACCOUNT,
    is_sale,
    ledger_order_through,
    get_retailer_listings,
    get_latest_positions,
)
from tillage.functions.amounts import outflow, subtract_exactly
from tillage.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, micros_between
from tillage.jobs import job
from tillage.operators import timelines
from tillage.operators.frames import alias_columns, filter_not_null, scalar, sum_or_zero
from tillage.operators.joins import lookup_join
from tillage.operators.ranking import greatest_per_key
from tillage.operators.scratch import materialize_if_large
from tillage.operators.sizing import HotKeys
from tillage.sources.folder import SourceFolder
from tillage.stock.statements import cover_days

# Stock is only transferred between retailers in the same district.
_MARKET_KEYS = ["state", "district", "product_id"]


def compute_turnover(ledger: DataFrame) -> DataFrame:
    """Compute sales and stock metrics per position, from its first recorded balance to the ledger's last movement.

    Balances are forward-filled, and a negative balance counts as out of stock. ``turns`` is units sold divided by
    time-weighted mean stock. ``lost_sales`` extrapolates the in-stock sales rate over the time spent out of stock.
    Sales with no timestamp, or recorded against an out-of-stock or unknown balance, count toward ``units_sold``
    but not toward that rate.
    """
    order_cols = ledger_order_through("ledger_type")
    movements = filter_not_null(ledger, "inventory_id")
    intervals = timelines.with_window_measures(
        movements.select(
            *order_cols,
            F.when(is_sale(), outflow(F.col("quantity_change"))).alias("sold"),
        ),
        ["inventory_id"],
        order_cols,
        held=timelines.forward_fill(
            F.when(F.col("created_at").isNotNull(), F.col("balance_after"))
        ),
        next=timelines.lead_value(F.struct("created_at", "sold")),
    )

    end_ts = F.coalesce("next.created_at", scalar(movements, F.max("created_at")))
    intervals = intervals.withColumn(
        "days",
        micros_between("created_at", end_ts) / (MICROS_PER_SECOND * SECONDS_PER_DAY),
    )
    days, in_stock = F.col("days"), F.col("held") > 0
    in_stock_days = sum_or_zero(F.when(in_stock, days))
    stockout_days = sum_or_zero(F.when(~in_stock, days))
    mean_stock = F.try_divide(
        sum_or_zero(F.when(in_stock, days * F.col("held"))),
        in_stock_days + stockout_days,
    )
    units_sold = sum_or_zero("sold").cast("double")
    sold_from_stock = sum_or_zero(F.when(in_stock, F.col("next.sold"))).cast("double")
    return intervals.groupBy("inventory_id").agg(
        *alias_columns(
            days_in_stock=in_stock_days,
            days_out_of_stock=stockout_days,
            mean_stock=mean_stock,
            units_sold=units_sold,
            turns=F.try_divide(units_sold, mean_stock),
            lost_sales=F.try_divide(sold_from_stock * stockout_days, in_stock_days),
        )
    )


def compute_stock_imbalances(cover: DataFrame) -> DataFrame:
    """Compute the shortage or, if ``is_spare``, the surplus per account and product, in whole ``units``.

    Products that are out of stock or due for reorder target four weeks of sales. All others retain eight weeks.
    """
    stock = F.greatest("current_stock", F.lit(0))
    sold_28d = F.col("sold_28d")
    is_spare = F.col("status").isin("ok", "idle")
    surplus = F.floor(subtract_exactly(subtract_exactly(stock, sold_28d), sold_28d))
    units = (
        F.when(is_spare, surplus)
        .otherwise(F.ceil(subtract_exactly(sold_28d, stock)))
        .try_cast("bigint")
    )
    return cover.select(
        ACCOUNT, "product_id", *alias_columns(is_spare=is_spare, units=units)
    ).filter(F.col("units") > 0)


def match_transfers(imbalances: DataFrame) -> DataFrame:
    """Allocate surpluses to shortages within each market, largest first, until either side is exhausted.

    The running totals of both sides are sorted together. Each interval between consecutive totals has one source
    and one destination account, so n imbalances yield fewer than n transfers using a sort and no pairwise join.
    """
    with_sort_key = materialize_if_large(
        imbalances.withColumn("largest_first", -F.col("units"))
    )
    running_totals = timelines.with_window_measures(
        with_sort_key,
        [*_MARKET_KEYS, "is_spare"],
        ["largest_first", ACCOUNT],
        level=timelines.running_sum(F.col("units")),
    )
    is_spare = F.col("is_spare")
    account = F.col(ACCOUNT)
    cumulative_units = F.col("level")
    intervals = timelines.with_window_measures(
        materialize_if_large(running_totals),
        _MARKET_KEYS,
        ["level", "is_spare"],
        from_account=timelines.backward_fill(F.when(is_spare, account)),
        to_account=timelines.backward_fill(F.when(~is_spare, account)),
        start=timelines.lag_value(cumulative_units),
    )
    units = (cumulative_units - F.zeroifnull("start")).alias("units")
    transfers = filter_not_null(intervals, "from_account", "to_account").select(
        *_MARKET_KEYS, "from_account", "to_account", units
    )
    return transfers.filter(F.col("units") > 0)


@job
def stock_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each stock position's time-weighted mean stock, turnover, and sales lost to stockouts."""
    return compute_turnover(SourceFolder(spark, source_dir).ledger)


@job
def stock_transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propose transfers of surplus stock to retailers in the same district that are about to run out.

    An account listed in several locations is assigned to the most recently updated one, and each stock
    position is deduplicated to its latest row.
    """
    source = SourceFolder(spark, source_dir)
    locations = filter_not_null(
        get_retailer_listings(source.retailers, ["updated_at", "state", "district"]),
        "district",
    )
    latest_locations = greatest_per_key(locations, [ACCOUNT]).drop("updated_at")
    imbalances = compute_stock_imbalances(
        cover_days(
            get_latest_positions(source.inventory, ACCOUNT, "product_id"), source.ledger
        )
    )
    return match_transfers(
        lookup_join(
            imbalances,
            latest_locations,
            [ACCOUNT],
            "inner",
            hot_keys=HotKeys(source.inventory),
        )
    )
