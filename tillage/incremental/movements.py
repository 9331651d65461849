"""Apply new and late-arriving movements from the ledger change feed to the bronze and enriched ledgers.

Movements in the source ledger are final, so replays of their ids are skipped. If a new id
is sent more than once, its latest version is used.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.campaign import ACCOUNT
from tillage.functions.amounts import add_exactly
from tillage.functions.times import utc_day_number
from tillage.incremental.feeds import get_pending_changes, with_change_id
from tillage.jobs import job
from tillage.operators.frames import (
    alias_columns,
    filter_not_null,
    sum_or_zero,
    sum_columns,
    union_all,
)
from tillage.operators.joins import lookup_join
from tillage.operators.scratch import (
    materialize,
    materialize_counted,
    materialize_if_large,
)
from tillage.plans import bronze, silver
from tillage.sources.folder import SourceFolder
from tillage.sources.lake import Lake
from tillage.sources.tables import StoredTable

TRACKED_LEDGER = bronze.with_lineage_columns(bronze.LEDGER)
TRACKED_ENRICHED = with_change_id(silver.LEDGER)

# Running counts and totals, which depend on all earlier movements.
_CUMULATIVE_COLUMNS = ("movement_number", "running_stock_in", "running_stock_out")

# Movements with a null timestamp sort first within an account.
_NULL_DAY_SENTINEL = -(2**31)


def add_movements(lake: Lake, changes: DataFrame, may_rebuild: bool = False) -> None:
    """Add new movements to the bronze ledger and recompute the affected rows of the enriched ledger.

    Args:
        may_rebuild: whether to do a full rebuild if the affected months contain most of the ledger. A rebuild
            shuffles and writes every row once; an incremental update does so at least twice for those months.
    """
    raw = lake.table(TRACKED_LEDGER)
    enriched = lake.table(TRACKED_ENRICHED)
    raw.recover()
    enriched.recover()
    pending = get_pending_changes(raw.read(), changes, source_rows_are_final=True)
    existing_feed_ids = filter_not_null(raw.read(), "change_id").select(
        "id", F.lit(True).alias("is_revision")
    )
    pending = materialize(
        bronze.with_metadata(pending).join(existing_feed_ids, "id", "left")
    )
    revisions = pending.filter("is_revision")
    if not revisions.isEmpty():
        # Sync first: a full build or compaction drops the change ids needed to find outdated versions.
        _sync_enriched_ledger(enriched, raw, may_rebuild)
        raw.upsert(revisions, ["id"])
    raw.append(pending.filter(F.col("is_revision").isNull()))
    _sync_enriched_ledger(enriched, raw, may_rebuild)


def _sync_enriched_ledger(
    enriched: StoredTable, raw: StoredTable, may_rebuild: bool
) -> None:
    """Recompute the tail of each account timeline whose change feed rows differ between the tables.

    This also recovers from an interrupted run. The unchanged prefix of a timeline is not re-sorted and only
    contributes its totals. These are read from bronze because the enriched table stores truncated amounts.
    """
    feed_rows = union_all(
        filter_not_null(table.read(), "change_id") for table in (raw, enriched)
    )
    diff = (
        feed_rows.groupBy("change_id", ACCOUNT, "year_month", "created_at")
        .count()
        .filter(F.col("count") == 1)
    )
    changes, change_count = materialize_counted(diff)
    if not change_count:
        return
    if may_rebuild and _affects_most_rows(changes, raw):
        enriched.replace(silver.build_clustered_ledger(raw.read()))
        return
    days = materialize(_plan_daily_recompute(raw.read(), changes))
    needs_read = F.col("is_read")
    needs_recompute = F.col("is_redone")
    plan = days.groupBy(ACCOUNT).agg(
        *alias_columns(
            read_from=F.min(F.when(needs_read, F.col("day"))),
            redo_from=F.min(F.when(needs_recompute, F.col("day"))),
        ),
        *[
            sum_or_zero(F.when(~needs_read, F.col(name))).alias(f"settled_{name}")
            for name in _CUMULATIVE_COLUMNS
        ],
    )
    plan = materialize(plan)

    def join_plan_since(df: DataFrame, start_col: str, how: str) -> DataFrame:
        return lookup_join(
            df,
            plan,
            [ACCOUNT],
            how,
            null_safe=True,
            condition=_day_number() >= F.col(start_col),
        )

    tail_rows = join_plan_since(
        raw.read(raw.partitions_of(days.filter(needs_read))), "read_from", "inner"
    )
    windowed = silver.with_ledger_windows(materialize_if_large(tail_rows)).filter(
        _day_number() >= F.col("redo_from")
    )
    totals = {
        name: add_exactly(F.col(name), F.col(f"settled_{name}"))
        for name in silver.running_total_terms()
    }
    movement_number = F.col("movement_number") + F.col("settled_movement_number")
    recomputed = silver.finalize_ledger(
        windowed.withColumns({**totals, "movement_number": movement_number})
    )
    partitions = enriched.partitions_of(days.filter(needs_recompute))
    unchanged = join_plan_since(enriched.read(partitions), "redo_from", "left_anti")
    enriched.rewrite(
        union_all([unchanged, recomputed]),
        partitions,
        layout=partial(silver.recluster, silver.LEDGER),
    )


def _affects_most_rows(changes: DataFrame, raw: StoredTable) -> bool:
    """Return whether most ledger rows are in partitions that an incremental update may rewrite.

    For each account, the rewrite may start at the month before its earliest change.
    """
    change_flags = changes.select(
        ACCOUNT, "year_month", F.lit(True).alias("is_disturbed")
    )
    months = (
        union_all([raw.read(), change_flags])
        .groupBy(ACCOUNT, "year_month")
        .agg(F.max("is_disturbed").alias("is_hit"))
    )
    window = (
        Window.partitionBy(ACCOUNT)
        .orderBy("year_month")
        .rowsBetween(Window.unboundedPreceding, 1)
    )
    affected_months = months.withColumn(
        "is_reached", F.max("is_hit").over(window)
    ).filter("is_reached")
    return 2 * raw.read(raw.partitions_of(affected_months)).count() > raw.read().count()


def _plan_daily_recompute(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Return daily totals for each affected account, with flags for the days to read and recompute.

    The day before a change is also recomputed, because its last movement may get a new successor. The
    day before that is only read, to provide the preceding row.
    """
    key_cols = [ACCOUNT, "year_month", _day_number().alias("day")]
    affected = lookup_join(
        ledger,
        changes.select(ACCOUNT).distinct(),
        [ACCOUNT],
        "left_semi",
        null_safe=True,
    )
    terms = affected.select(
        *key_cols,
        *alias_columns(movement_number=F.lit(1), **silver.running_total_terms()),
    )
    change_flags = changes.select(*key_cols, F.lit(1).alias("disturbances"))
    days = (
        union_all([terms, change_flags])
        .groupBy(ACCOUNT, "year_month", "day")
        .agg(*sum_columns(*_CUMULATIVE_COLUMNS, "disturbances"))
    )

    def has_change_up_to(days_ahead: int) -> Column:
        window = (
            Window.partitionBy(ACCOUNT)
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, days_ahead)
        )
        return F.max("disturbances").over(window) > 0

    return days.withColumns(
        {"is_redone": has_change_up_to(1), "is_read": has_change_up_to(2)}
    )


def _day_number() -> Column:
    return F.coalesce(utc_day_number("created_at"), F.lit(_NULL_DAY_SENTINEL))


@job
def ledger_incremental_enrich(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Add new and late-arriving movements to the enriched ledger, updating movement numbers and running totals.

    Tables missing from the lake are first built from the source snapshot, which predates the changes.
    """
    source, lake = SourceFolder(spark, source_dir), lake or Lake.scratch(spark)
    bronze.land_missing(source, lake, bronze.LEDGER)
    lake.table(TRACKED_ENRICHED).create_if_missing(
        lambda: silver.build_clustered_ledger(lake.read(TRACKED_LEDGER))
    )
    add_movements(lake, source.read("ledger_changes"))
    return lake.read(TRACKED_ENRICHED).select(
        "id",
        ACCOUNT,
        "created_at",
        F.col("change_id").isNotNull().alias("is_new"),
        "movement_number",
        "prev_balance",
        "next_balance",
        "running_stock_in",
        "running_stock_out",
    )
