"""Sessionize streaming entries into shop visits.

Spark's session windows emit a visit only once the watermark has passed it, and drop late entries.
Instead, visits are written immediately and merged again when a late entry extends or bridges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.campaign import ACCOUNT, MOBILE, has_farmer, get_valid_tickets
from tillage.functions.times import (
    MICROS_PER_MINUTE,
    micros_between,
    add_micros,
    time_bucket,
    utc_month,
)
from tillage.jobs import job
from tillage.operators.frames import (
    alias_columns,
    filter_not_null,
    sum_columns,
    union_all,
)
from tillage.operators.joins import lookup_join
from tillage.operators.scratch import materialize
from tillage.schemas import LONG, TEXT, TIME, columns
from tillage.sources.folder import SourceFolder
from tillage.sources.lake import Lake
from tillage.sources.revisions import RevisionedTable
from tillage.sources.tables import TableSpec
from tillage.streaming.sinks import run_foreach_batch, with_batch_id

# Maximum inactivity gap within one visit.
SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE

# Partitioned by end month so that visits ending too early to merge with new entries can be pruned.
VISITS = TableSpec(
    "live",
    "farmer_visits",
    columns(
        farmer_mobile=TEXT,
        retailer_account_id=TEXT,
        visit_start=TIME,
        visit_end=TIME,
        entries=LONG,
        quantity=LONG,
        batch_id=LONG,
        end_month=TEXT,
    ),
    partition_by="end_month",
    keys=("end_month", MOBILE, ACCOUNT, "visit_start"),
)

_VISITOR_KEYS = [MOBILE, ACCOUNT]


def sessionize_visits(spans: DataFrame) -> DataFrame:
    """Merge a visitor's entries and existing visits that are at most the session gap apart.

    Spans that start in the same 30-minute bucket always merge. Pre-aggregating them before the
    shuffle limits the window input to 48 rows per visitor and day.
    """
    visit_aggs = [
        *alias_columns(visit_start=F.min("visit_start"), visit_end=F.max("visit_end")),
        *sum_columns("entries", "quantity"),
    ]
    bucketed_spans = spans.groupBy(
        *_VISITOR_KEYS, time_bucket("visit_start", SESSION_GAP_MICROS).alias("slot")
    ).agg(*visit_aggs)
    visitor_window = Window.partitionBy(*_VISITOR_KEYS).orderBy("slot")
    previous_max_end = F.max("visit_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_boundaries = bucketed_spans.withColumn(
        "is_break", micros_between(previous_max_end, "visit_start") > SESSION_GAP_MICROS
    )
    with_visit_ids = with_boundaries.withColumn(
        "visit", F.count_if("is_break").over(visitor_window)
    )
    return (
        with_visit_ids.groupBy(*_VISITOR_KEYS, "visit").agg(*visit_aggs).drop("visit")
    )


def add_to_visits(table: RevisionedTable, spans: DataFrame, batch_id: int) -> None:
    """Sessionize a batch together with the stored visits it can affect, and replace those visits with the result."""

    def build_visit_records(df: DataFrame) -> DataFrame:
        return with_batch_id(sessionize_visits(df), batch_id).withColumn(
            "end_month", utc_month("visit_end")
        )

    if not table.exists():
        table.replace(build_visit_records(spans))
    else:
        cutoff = add_micros(F.min("visit_start"), -SESSION_GAP_MICROS)
        recent_visits = table.read().filter(
            F.col("end_month") >= spans.agg(utc_month(cutoff)).first()[0]
        )
        visitor_cutoffs = spans.groupBy(*_VISITOR_KEYS).agg(cutoff.alias("since"))
        is_affected = F.col("visit_end") >= F.col("since")
        affected_visits = materialize(
            lookup_join(
                recent_visits,
                visitor_cutoffs,
                _VISITOR_KEYS,
                "left_semi",
                condition=is_affected,
            )
        )
        table.revise(
            materialize(build_visit_records(union_all([spans, affected_visits]))),
            outdated=affected_visits,
        )


@job
def stream_farmer_visits(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize streaming entries into shop visits per farmer and retailer; a gap over 30 minutes ends a visit."""
    tickets = get_valid_tickets(SourceFolder(spark, source_dir).stream("draw_entries"))
    event_time = F.col("created_at")
    spans = filter_not_null(tickets, ACCOUNT, "created_at").filter(has_farmer())
    spans = spans.select(
        *_VISITOR_KEYS,
        *alias_columns(
            visit_start=event_time,
            visit_end=event_time,
            entries=F.lit(1),
            quantity=F.col("units"),
        ),
    )
    return run_foreach_batch(
        lake or Lake.scratch(spark), VISITS, spans, add_to_visits, every
    ).drop("end_month")
