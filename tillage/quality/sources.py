"""Audits of the four source tables, which declare no unique or foreign key constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillage import schemas
from tillage.functions.fields import fingerprint
from tillage.functions.text import is_non_blank
from tillage.functions.times import utc_date
from tillage.jobs import job
from tillage.operators.calendars import fill_days
from tillage.operators.frames import (
    prepend_literals,
    alias_columns,
    filter_not_null,
    sum_or_zero,
    union_all,
)
from tillage.sources.folder import Source, SourceFolder

# Columns that are expected to be unique, by table.
CANDIDATE_KEYS = {
    "retailers": ["id", "buyer_account_id"],
    "draw_entries": ["id", "ticket_number"],
    "retailer_inventory": ["id"],
    "retailer_ledger": ["id"],
}

# Each tuple is (child table, foreign key column, parent table, referenced column).
FOREIGN_KEYS = [
    ("draw_entries", "retailer_account_id", "retailers", "buyer_account_id"),
    ("retailer_inventory", "retailer_account_id", "retailers", "buyer_account_id"),
    ("retailer_ledger", "retailer_account_id", "retailers", "buyer_account_id"),
    ("draw_entries", "inventory_ledger_id", "retailer_ledger", "id"),
    ("retailer_ledger", "inventory_id", "retailer_inventory", "id"),
]

EVENT_TABLES = ("draw_entries", "retailer_ledger")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, blank and distinct counts and the top value frequency of every column in one scan."""
    cells = df.select(
        F.posexplode(F.array(*map(_cast_to_string, df.schema))).alias(
            "position", "value"
        )
    )
    # Add a zero-count placeholder per column so that an empty table's columns still appear in the result.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1)
    placeholders = placeholders.select(
        *alias_columns(position=F.col("id").cast("int"), count=F.lit(0))
    )
    value, count = F.col("value"), F.col("count")
    frequencies = union_all([cells.groupBy("position", "value").count(), placeholders])
    return frequencies.groupBy(
        F.get(F.lit(df.columns), F.col("position")).alias("column_name")
    ).agg(
        *alias_columns(
            row_count=F.sum(count),
            null_count=sum_or_zero(F.when(value.isNull(), count)),
            blank_count=sum_or_zero(F.when(~is_non_blank(value), count)),
            distinct_count=F.count(value),
            top_count=F.max(F.when(value.isNotNull(), count).otherwise(0)),
        )
    )


def _cast_to_string(field: StructField) -> Column:
    # Use epoch microseconds, because formatted local times are ambiguous when daylight saving time ends.
    value = (
        F.unix_micros(field.name)
        if field.dataType == schemas.TIME
        else F.col(field.name)
    )
    return value.cast("string")


def find_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Find duplicate values in each key column. A ``distinct_rows`` of 1 means the rows are exact duplicates."""
    distinct_rows = df.groupBy(*keys, *fingerprint(df.columns)).agg(
        F.count("*").alias("copies")
    )
    key_values = filter_not_null(
        distinct_rows.unpivot("copies", keys, "column_name", "key_value"), "key_value"
    )
    counts = alias_columns(row_count=F.sum("copies"), distinct_rows=F.count("*"))
    return (
        key_values.groupBy("column_name", "key_value")
        .agg(*counts)
        .filter(F.col("row_count") > 1)
    )


def count_orphan_keys(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Count the values in single-column ``child_keys`` that are null or missing from ``parent_keys``."""
    tagged_keys = [
        child_keys.toDF("key").withColumn("refers", F.lit(1)),
        parent_keys.toDF("key").withColumn("refers", F.lit(0)),
    ]
    key_stats = (
        union_all(tagged_keys)
        .groupBy("key")
        .agg(*alias_columns(uses=F.sum("refers"), is_known=F.min("refers") == 0))
    )
    reference_count = F.col("uses")
    is_orphan = F.col("key").isNotNull() & ~F.col("is_known")
    return key_stats.agg(
        *alias_columns(
            row_count=sum_or_zero(reference_count),
            null_rows=sum_or_zero(F.when(F.col("key").isNull(), reference_count)),
            orphan_rows=sum_or_zero(F.when(is_orphan, reference_count)),
            orphan_keys=F.count_if(is_orphan),
        )
    )


def detect_volume_anomalies(
    source: Source, baseline_days: int = 14, tolerance: float = 2.0
) -> DataFrame:
    """Flag days whose row count deviates from the trailing median by more than a factor of ``tolerance``."""
    events = union_all(
        prepend_literals(
            source.read(name).select(utc_date("created_at").alias("event_date")),
            table_name=name,
        )
        for name in EVENT_TABLES
    )
    daily_counts = (
        filter_not_null(events, "event_date")
        .groupBy("table_name", "event_date")
        .agg(F.count("*").alias("row_count"))
    )
    daily_counts = fill_days(daily_counts, "event_date", ["table_name"]).fillna(
        0, ["row_count"]
    )
    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("event_date")
        .rowsBetween(-baseline_days, -1)
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    median = F.when(
        F.count("*").over(baseline_window) == baseline_days,
        F.percentile(row_count, 0.5).over(baseline_window),
    )
    alert = (
        F.when(row_count < baseline / tolerance, "low")
        .when(row_count > baseline * tolerance, "high")
        .otherwise("none")
    )
    return daily_counts.withColumn("baseline", median).withColumn("alert", alert)


@job
def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the four sources for nulls, blanks, distinct values and skew."""
    source = SourceFolder(spark, source_dir)
    return union_all(
        prepend_literals(profile_columns(source.read(name)), table_name=name)
        for name in schemas.SOURCES
    )


@job
def duplicate_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate ids, accounts and ticket numbers, distinguishing exact duplicates from conflicting rows."""
    source = SourceFolder(spark, source_dir)
    return union_all(
        prepend_literals(find_duplicate_keys(source.read(name), keys), table_name=name)
        for name, keys in CANDIDATE_KEYS.items()
    )


@job
def orphan_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check referential integrity by counting null and orphaned foreign keys across the four sources."""
    source = SourceFolder(spark, source_dir)
    return union_all(
        prepend_literals(
            count_orphan_keys(
                source.read(table).select(column),
                source.read(parent_table).select(parent_column),
            ),
            table_name=table,
            column_name=column,
        )
        for table, column, parent_table, parent_column in FOREIGN_KEYS
    )


@job
def daily_volume_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monitor the daily row volume of the two event tables, and flag drops and spikes."""
    return detect_volume_anomalies(SourceFolder(spark, source_dir))
