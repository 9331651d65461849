"""Movement-level analyses of stock positions: balance checks, stockouts, FIFO ageing and as-of balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.campaign import ACCOUNT, LEDGER_ORDER, ledger_order_through, read_tickets
from tillage.functions.amounts import add_exactly, negate_exactly, subtract_exactly
from tillage.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    utc_date,
)
from tillage.jobs import job
from tillage.operators import timelines
from tillage.operators.as_of import as_of_join
from tillage.operators.frames import alias_columns, filter_not_null, scalar
from tillage.operators.scratch import materialize_if_large
from tillage.sources.folder import SourceFolder

_POSITION_KEYS = ["inventory_id"]


def find_balance_mismatches(ledger: DataFrame) -> DataFrame:
    """Return movements whose balance differs from the position's previous balance plus their quantity change.

    Exact duplicates sort next to each other, so they are dropped without an extra shuffle.
    """
    movement = F.struct(*LEDGER_ORDER)
    valid_df = filter_not_null(ledger, "inventory_id", "created_at")
    lagged_df = timelines.with_window_measures(
        valid_df, _POSITION_KEYS, LEDGER_ORDER, earlier=timelines.lag_value(movement)
    )
    prev_balance = F.col("earlier.balance_after")
    balance = F.col("balance_after")
    expected_balance = add_exactly(prev_balance, F.zeroifnull("quantity_change"))
    return lagged_df.filter(
        (balance != expected_balance) & (movement != F.col("earlier"))
    ).select(
        "id",
        "inventory_id",
        "created_at",
        *alias_columns(
            prev_balance=prev_balance,
            expected_balance=expected_balance,
            balance_after=balance,
            difference=subtract_exactly(balance, expected_balance),
        ),
    )


def find_stockouts(ledger: DataFrame) -> DataFrame:
    """Return one row per stockout: a run of consecutive movements that leave a position at or below zero.

    Uses gaps and islands: the rows of a run, and the row that ends it, share the same count of preceding in-stock rows.
    """
    order_cols = ledger_order_through("balance_after")
    valid_df = filter_not_null(
        ledger, "inventory_id", "balance_after", "created_at"
    ).select(*order_cols)
    is_stockout = F.col("balance_after") <= 0
    in_stock = (~is_stockout).cast("int")
    windowed_df = timelines.with_window_measures(
        valid_df,
        _POSITION_KEYS,
        order_cols,
        stocked=timelines.running_sum(in_stock),
        was_out=timelines.lag_value(is_stockout),
    )
    runs = windowed_df.filter(is_stockout | F.col("was_out")).groupBy(
        *_POSITION_KEYS, (F.col("stocked") - in_stock).alias("run")
    )
    episodes = runs.agg(
        *alias_columns(
            started_at=F.min("created_at"),
            ended_at=F.max(F.when(~is_stockout, F.col("created_at"))),
            movements=F.count_if(is_stockout),
            lowest_balance=F.min("balance_after"),
        )
    )
    numbered_df = timelines.with_window_measures(
        materialize_if_large(episodes),
        _POSITION_KEYS,
        ["run"],
        number=timelines.position(),
    )
    return numbered_df.select(
        "inventory_id",
        F.col("number").cast("int").alias("episode_no"),
        "started_at",
        "ended_at",
        (
            micros_between("started_at", "ended_at")
            / (MICROS_PER_SECOND * SECONDS_PER_HOUR)
        ).alias("hours_out"),
        "movements",
        "lowest_balance",
    )


def compute_fifo_ageing(ledger: DataFrame) -> DataFrame:
    """Compute each receipt's age and its remaining quantity or sell-out time, assuming first in, first out (FIFO).

    Receipts and issues each get a separate running total of quantity, stored in ``level``.
    A receipt sells out at the first issue whose running total reaches its own, which needs a sort but no join.
    """
    order_cols = ledger_order_through("quantity_change")
    quantity_change = F.col("quantity_change")
    valid_df = filter_not_null(ledger, "inventory_id", "created_at")
    movements = valid_df.filter(quantity_change != 0).select(
        *order_cols, (quantity_change < 0).alias("is_issue")
    )
    running_sum = timelines.running_decimal_sum(
        F.greatest(quantity_change, negate_exactly(quantity_change))
    )
    running_totals = timelines.with_window_measures(
        movements, [*_POSITION_KEYS, "is_issue"], order_cols, level=running_sum
    )
    running_totals = running_totals.select(
        "id", "inventory_id", "created_at", "quantity_change", "is_issue", "level"
    )

    is_issue = F.col("is_issue")
    cumulative_quantity = F.col("level")
    sold_out_at = F.col("sold_out_at")
    matched_df = timelines.with_window_measures(
        materialize_if_large(running_totals),
        _POSITION_KEYS,
        ["level", "is_issue"],
        sold_out_at=timelines.backward_fill(F.when(is_issue, F.col("created_at"))),
        issued=timelines.forward_fill(F.when(is_issue, cumulative_quantity)),
    )
    unsold_quantity = F.least(
        quantity_change, subtract_exactly(cumulative_quantity, F.zeroifnull("issued"))
    )
    end_date = utc_date(F.coalesce(sold_out_at, scalar(valid_df, F.max("created_at"))))
    return matched_df.filter(~is_issue).select(
        "id",
        "inventory_id",
        *alias_columns(
            received_at=F.col("created_at"),
            received=quantity_change,
            remaining=F.when(sold_out_at.isNull(), unsold_quantity).otherwise(0),
            sold_out_at=sold_out_at,
            age_days=F.greatest(F.datediff(end_date, utc_date("created_at")), F.lit(0)),
        ),
    )


def get_stock_as_of_entry(tickets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the latest ledger balance for each ticket's retailer and product, as of the ticket's creation time."""
    join_keys = [ACCOUNT, "product_id"]
    balances = filter_not_null(ledger, "balance_after").select(
        *ledger_order_through("balance_after")
    )
    balances = balances.withColumnsRenamed(
        {"created_at": "balance_at", "id": "ledger_id"}
    )
    events = tickets.select("id", *join_keys, "created_at")
    balance = F.col("balance_after")
    status = (
        F.when(balance.isNull(), "unknown")
        .when(balance < 0, "oversold")
        .otherwise("covered")
    )
    joined_df = as_of_join(events, balances, join_keys, "created_at", "balance_at")
    return joined_df.select(
        *events.columns,
        "ledger_id",
        "balance_at",
        "balance_after",
        status.alias("status"),
    )


@job
def ledger_balance_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find movements whose balance is inconsistent with the previous balance of the same position."""
    return find_balance_mismatches(SourceFolder(spark, source_dir).ledger)


@job
def stockout_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each period during which a position was out of stock or oversold, and its duration."""
    return find_stockouts(SourceFolder(spark, source_dir).ledger)


@job
def stock_fifo_ageing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute FIFO ageing for every stock receipt, with its remaining quantity or sell-out time."""
    return compute_fifo_ageing(SourceFolder(spark, source_dir).ledger)


@job
def stock_at_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the retailer's recorded stock of the product as of each entry, to flag tickets without stock."""
    return get_stock_as_of_entry(
        read_tickets(spark, source_dir), SourceFolder(spark, source_dir).ledger
    )
