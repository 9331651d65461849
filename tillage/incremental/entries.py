"""Apply new, late-arriving and corrected entries from the change feed to bronze and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.incremental.feeds import get_pending_changes, with_change_id
from tillage.jobs import job
from tillage.operators.frames import (
    alias_columns,
    filter_not_null,
    scalar,
    sum_or_zero,
    union_all,
)
from tillage.operators.joins import lookup_join
from tillage.operators.scratch import materialize
from tillage.operators.sizing import HotKeys
from tillage.plans import bronze, gold, silver
from tillage.sources.folder import SourceFolder
from tillage.sources.lake import Lake
from tillage.sources.tables import StoredTable

TRACKED_ENTRIES = bronze.with_lineage_columns(bronze.ENTRIES)
TRACKED_FACT = with_change_id(gold.FACT)

# Fact columns that depend on other rows, and so can go stale in rows that did not change.
_SHARED_METRICS = ("campaign_day", "state_rate")


def merge_entries(lake: Lake, changes: DataFrame) -> None:
    """Upsert the latest change for each id into bronze, rewriting only the affected month partitions."""
    table = lake.table(TRACKED_ENTRIES)
    table.recover()
    pending = get_pending_changes(table.read(), changes, source_rows_are_final=False)
    table.upsert(materialize(bronze.with_metadata(pending)), ["id"])


def sync_fact_table(lake: Lake) -> None:
    """Propagate merged bronze changes to gold, producing the same result as a full rebuild.

    Only entries whose latest change is missing from the fact table are joined to retailers. The date dimension and
    leaderboard are then refreshed from the fact table. Silver remains stale until it is next built from bronze.
    """
    table = lake.table(TRACKED_FACT)
    table.recover()
    applied = filter_not_null(table.read(), "change_id").select("change_id").distinct()
    changed = materialize(
        filter_not_null(lake.read(TRACKED_ENTRIES), "change_id").join(
            applied, "change_id", "left_anti"
        )
    )
    new_rows = gold.to_fact_rows(
        silver.join_retailer_attributes(changed, lake.read(bronze.RETAILERS))
    )
    row_level_columns = [
        name for name in TRACKED_FACT.schema.names if name not in _SHARED_METRICS
    ]
    _replace_fact_rows(
        table,
        changed.select(F.col("id").alias("entry_id")),
        materialize(new_rows.select(*row_level_columns)),
    )
    gold.refresh_fact_dependents(lake)


def _replace_fact_rows(
    table: StoredTable, ids_to_delete: DataFrame, new_rows: DataFrame
) -> None:
    """Replace fact rows, rewriting the month partitions that have inserts, deletes or stale shared metrics."""
    stored = table.read().select(
        "entry_id", "year_month", "entry_date", "state", "quantity", *_SHARED_METRICS
    )
    hot_keys = HotKeys(stored)
    flagged = lookup_join(
        stored,
        ids_to_delete.withColumn("leaves", F.lit(True)),
        ["entry_id"],
        hot_keys=hot_keys,
    )

    # A single column-pruned scan yields both the new metrics and those currently stored in each partition.
    stored_metrics = alias_columns(
        old_rate=F.col("state_rate"),
        day_one=F.date_sub("entry_date", F.col("campaign_day") - 1),
    )
    summary = materialize(
        union_all([flagged, new_rows])
        .groupBy("year_month", "state", "leaves", *stored_metrics)
        .agg(
            *alias_columns(
                entries=F.count("*"),
                quantity=sum_or_zero("quantity"),
                first_date=F.min("entry_date"),
            )
        )
    )
    is_retained = F.col("leaves").isNull()
    rates = silver.compute_state_statistics(summary.filter(is_retained)).select(
        "state", "state_rate"
    )
    first_date = scalar(summary.filter(is_retained), F.min("first_date"))
    is_stale = (
        ~is_retained
        | ~F.col("old_rate").eqNullSafe(F.col("state_rate"))
        | (F.col("day_one") != first_date)
    )
    partitions = table.partitions_of(
        lookup_join(summary, rates, ["state"], null_safe=True).filter(is_stale)
    )

    retained_rows = lookup_join(
        table.read(partitions),
        ids_to_delete,
        ["entry_id"],
        "left_anti",
        hot_keys=hot_keys,
    )
    updated_rows = lookup_join(
        union_all([retained_rows.drop(*_SHARED_METRICS), new_rows]),
        rates,
        ["state"],
        null_safe=True,
    )
    table.rewrite(
        updated_rows.withColumn("campaign_day", gold.campaign_day(first_date)),
        partitions,
    )


@job
def entries_upsert(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected entries into the month-partitioned bronze table.

    If the table does not exist, it is first ingested from the source.
    """
    source = SourceFolder(spark, source_dir)
    lake = lake or Lake.scratch(spark)
    bronze.land_missing(source, lake, bronze.ENTRIES)
    merge_entries(lake, source.read("entry_changes"))
    return lake.read(TRACKED_ENTRIES).drop("_ingested_at", "_source", "file_name")


@job
def fact_incremental_refresh(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Incrementally refresh the stored fact table from the entry change feed.

    The result matches a full rebuild. Missing tables are first bootstrapped from the pre-change sources.
    """
    source, lake = SourceFolder(spark, source_dir), lake or Lake.scratch(spark)
    bronze.land_missing(source, lake, bronze.ENTRIES, bronze.RETAILERS)
    lake.table(gold.FACT).create_if_missing(
        lambda: gold.derive(gold.FACT, bronze.BronzeView(source, lake))
    )
    merge_entries(lake, source.read("entry_changes"))
    sync_fact_table(lake)
    return lake.read(gold.FACT).select(
        "entry_id",
        "retailer_id",
        "entry_date",
        "campaign_day",
        "quantity",
        "state",
        "zone",
        "state_rate",
    )
