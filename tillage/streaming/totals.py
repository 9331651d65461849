"""Streaming aggregations per location and day, per retailer and per stock position.

All of them use partial aggregation before the shuffle, which reduces a hot key to one row per task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.campaign import ACCOUNT, MOBILE, aggregate_fact_totals, get_valid_tickets
from tillage.jobs import job
from tillage.operators.frames import (
    alias_columns,
    filter_not_null,
    sum_columns,
    union_all,
)
from tillage.operators.ranking import with_ranks
from tillage.operators.scratch import materialize
from tillage.schemas import DATE, FLAG, LONG, NUMBER, TEXT, TIME, columns
from tillage.sources.folder import SourceFolder
from tillage.sources.lake import Lake
from tillage.sources.revisions import RevisionedTable
from tillage.sources.tables import StoredTable, TableSpec
from tillage.stock.statements import stock_flows
from tillage.streaming.sinks import run_foreach_batch, with_batch_id

ZONE_DAYS = TableSpec(
    "live",
    "zone_daily_kpis",
    columns(
        entry_date=DATE,
        zone=TEXT,
        state=TEXT,
        entries=LONG,
        quantity=LONG,
        batch_id=LONG,
    ),
)

RETAILER_TOTALS = TableSpec(
    "live",
    "retailer_totals",
    columns(
        retailer_id=TEXT,
        total_entries=LONG,
        total_quantity=LONG,
        unique_farmers=LONG,
        first_entry_date=DATE,
        last_entry_date=DATE,
        batch_id=LONG,
    ),
    keys=("retailer_id",),
)

POSITIONS = TableSpec(
    "live",
    "stock_positions",
    columns(
        inventory_id=TEXT,
        movements=LONG,
        stock_in=NUMBER,
        stock_out=NUMBER,
        last_balance=NUMBER,
        balance_at=TIME,
        is_out=FLAG,
        batch_id=LONG,
    ),
    keys=("inventory_id",),
)


def add_zone_days(
    retailers: DataFrame, table: StoredTable, tickets: DataFrame, batch_id: int
) -> None:
    """Add a batch to the stored daily totals per zone and state.

    Retailers are joined per batch because a skewed account key could not be salted in the streaming query.
    """
    totals = aggregate_fact_totals(
        tickets, retailers, ["zone", "state"], ["entry_date"]
    )
    if table.exists():
        totals = union_all([totals, table.read()])
    table.replace(
        with_batch_id(
            totals.groupBy("entry_date", "zone", "state").agg(
                *sum_columns("entries", "quantity")
            ),
            batch_id,
        )
    )


def aggregate_retailer_updates(tickets: DataFrame) -> DataFrame:
    """Run one stateful aggregation at two grains: per retailer, and per retailer and farmer.

    Retailer-level rows have a null mobile. A farmer is new to a retailer if all their tickets there share
    one batch timestamp, which Spark checkpoints and reuses when it replays a batch.
    """
    grain_keys = F.array_distinct(F.array(F.lit(None), MOBILE))
    exploded = tickets.select(
        *alias_columns(
            retailer_id=F.col(ACCOUNT),
            batch_time=F.current_timestamp(),
            mobile=F.explode(grain_keys),
        ),
        "units",
        "entry_date",
    )
    metrics = exploded.groupBy("retailer_id", "mobile").agg(
        *alias_columns(
            total_entries=F.count("*"),
            total_quantity=F.sum("units"),
            first_entry_date=F.min("entry_date"),
            last_entry_date=F.max("entry_date"),
            is_new=F.min("batch_time") == F.max("batch_time"),
        )
    )
    return metrics.filter(F.col("mobile").isNull() | F.col("is_new"))


def update_retailer_totals(
    table: RevisionedTable, updates: DataFrame, batch_id: int
) -> None:
    """Upsert each retailer's latest totals, and add its new farmers to the stored count."""
    combined = updates.withColumn(
        "unique_farmers", F.col("mobile").isNotNull().cast(LONG)
    )
    if table.exists():
        combined = union_all([combined, table.matching(combined.select("retailer_id"))])
    is_retailer_update = F.col("mobile").isNull() & F.col("is_new").isNotNull()
    latest_metrics = [
        F.max(F.when(is_retailer_update, F.col(name))).alias(name)
        for name in (
            "total_entries",
            "total_quantity",
            "first_entry_date",
            "last_entry_date",
        )
    ]
    totals = combined.groupBy("retailer_id").agg(
        *latest_metrics, *sum_columns("unique_farmers")
    )
    table.revise(materialize(with_batch_id(totals, batch_id)))


def current_positions(ledger: DataFrame) -> DataFrame:
    """Compute each position's stock flows and latest balance by event time, regardless of arrival order."""
    latest_record = F.max(
        F.when(
            F.col("balance_after").isNotNull(),
            F.struct("created_at", "id", "balance_after"),
        )
    )
    balance = latest_record["balance_after"]
    return (
        filter_not_null(ledger, "inventory_id")
        .groupBy("inventory_id")
        .agg(
            F.count("*").alias("movements"),
            *stock_flows(),
            *alias_columns(
                last_balance=balance,
                balance_at=latest_record["created_at"],
                is_out=(balance <= 0).eqNullSafe(True),
            ),
        )
    )


def store_positions(
    table: RevisionedTable, positions: DataFrame, batch_id: int
) -> None:
    """Upsert the stock positions updated by a batch."""
    table.revise(with_batch_id(positions, batch_id))


@job
def stream_zone_daily_kpis(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily entry counts and quantities per zone and state from the entry stream."""
    source = SourceFolder(spark, source_dir)
    entries = filter_not_null(source.stream("draw_entries"), "created_at")
    tickets = get_valid_tickets(entries).select(ACCOUNT, "entry_date", "units")
    batch_handler = partial(add_zone_days, source.retailers)
    return run_foreach_batch(
        lake or Lake.scratch(spark), ZONE_DAYS, tickets, batch_handler, every
    )


@job
def stream_leaderboard(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain retailer totals from the entry stream, and rank retailers by entry count.

    Ranks are computed at read time because one ticket can change the rank of many stored rows.
    """
    updates = aggregate_retailer_updates(
        get_valid_tickets(SourceFolder(spark, source_dir).stream("draw_entries"))
    )
    totals = run_foreach_batch(
        lake or Lake.scratch(spark),
        RETAILER_TOTALS,
        updates,
        update_retailer_totals,
        every,
    )
    return with_ranks(totals, "total_entries", rank_overall=[])


@job
def stream_stock_positions(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each stock position's latest balance, handling out-of-order movements."""
    positions = current_positions(
        SourceFolder(spark, source_dir).stream("retailer_ledger")
    )
    return run_foreach_batch(
        lake or Lake.scratch(spark), POSITIONS, positions, store_positions, every
    )
