"""Alerts for retailers that issue many tickets within a one-hour sliding window.

Late tickets must be counted, so a streaming window could never evict state and would hold up to
four state rows per ticket. History is stored in the lake instead, as counts per 15-minute bucket.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.campaign import ACCOUNT, get_valid_tickets
from tillage.functions.times import (
    MICROS_PER_MINUTE,
    add_micros,
    time_bucket,
    utc_date,
    utc_month,
)
from tillage.jobs import job
from tillage.operators.frames import alias_columns, filter_not_null, sum_columns
from tillage.operators.joins import lookup_join
from tillage.operators.scratch import materialize
from tillage.schemas import LONG, TEXT, TIME, columns
from tillage.sources.folder import SourceFolder
from tillage.sources.lake import Lake
from tillage.sources.revisions import RevisionedTable
from tillage.sources.tables import TableSpec
from tillage.streaming.logs import DailyAppendLog, collect_days, expand_days
from tillage.streaming.sinks import run_foreach_batch, with_batch_id

QUARTER_HOUR_MICROS = 15 * MICROS_PER_MINUTE

COUNTS_SCHEMA = columns(
    retailer_account_id=TEXT, quarter_hour=TIME, entries=LONG, quantity=LONG
)

BURSTS = TableSpec(
    "live",
    "retailer_bursts",
    columns(
        retailer_account_id=TEXT,
        window_start=TIME,
        window_end=TIME,
        entries=LONG,
        quantity=LONG,
        batch_id=LONG,
        year_month=TEXT,
    ),
    partition_by="year_month",
    keys=("year_month", ACCOUNT, "window_start"),
)


def find_burst_windows(counts: DataFrame, min_entries: int = 10) -> DataFrame:
    """Return the one-hour windows (15-minute slide) in which a retailer issued at least ``min_entries`` tickets."""
    window_starts = F.array(
        *[
            add_micros("quarter_hour", -offset * QUARTER_HOUR_MICROS)
            for offset in range(4)
        ]
    )
    # Repartition by account before exploding into four windows, so each count is shuffled only once.
    # Skew is bounded: a batch has at most 96 count rows per account and day.
    return (
        counts.repartition(ACCOUNT)
        .withColumn("window_start", F.explode(window_starts))
        .groupBy(ACCOUNT, "window_start")
        .agg(*sum_columns("entries", "quantity"))
        .filter(F.col("entries") >= min_entries)
        .withColumn("window_end", add_micros("window_start", 4 * QUARTER_HOUR_MICROS))
        .withColumn("year_month", utc_month("window_start"))
    )


def revise_bursts(
    log: DailyAppendLog, table: RevisionedTable, tickets: DataFrame, batch_id: int
) -> None:
    """Log a batch's counts and recompute its accounts' windows that start on its event dates or a day earlier."""
    counts = materialize(
        tickets.groupBy(ACCOUNT, "quarter_hour", "day").agg(
            *alias_columns(entries=F.count("*"), quantity=F.sum("units"))
        )
    )
    batch_days = collect_days(counts)
    log.add(counts, batch_id)
    if not table.exists():
        table.replace(with_batch_id(find_burst_windows(counts), batch_id))
        return
    history = log.read(expand_days(batch_days, before=1, after=1))
    affected_counts = lookup_join(
        history, counts.select(ACCOUNT).distinct(), [ACCOUNT], "left_semi"
    )
    is_complete_window = utc_date("window_start").isin(
        expand_days(batch_days, before=1, after=0)
    )
    table.revise(
        with_batch_id(
            materialize(find_burst_windows(affected_counts).filter(is_complete_window)),
            batch_id,
        )
    )


@job
def stream_retailer_bursts(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain an alert for each one-hour sliding window in which a retailer issues ten or more tickets."""
    source = SourceFolder(spark, source_dir)
    lake = lake or Lake.scratch(spark)
    quarter_hour = F.timestamp_micros(
        time_bucket("created_at", QUARTER_HOUR_MICROS) * QUARTER_HOUR_MICROS
    )
    tickets = filter_not_null(
        get_valid_tickets(source.stream("draw_entries")), ACCOUNT, "created_at"
    )
    tickets = tickets.select(
        ACCOUNT,
        "units",
        *alias_columns(quarter_hour=quarter_hour, day=F.col("entry_date")),
    )
    batch_handler = partial(
        revise_bursts, DailyAppendLog.of(lake, "retailer_quarter_hours", COUNTS_SCHEMA)
    )
    return run_foreach_batch(lake, BURSTS, tickets, batch_handler, every).drop(
        "year_month"
    )
