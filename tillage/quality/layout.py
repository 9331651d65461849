"""Data skipping metrics for key lookups on stored tables, used to decide when to compact."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.jobs import job
from tillage.operators import timelines
from tillage.operators.frames import (
    prepend_literals,
    alias_columns,
    filter_not_null,
    union_all,
)
from tillage.operators.parallel import run_concurrently
from tillage.operators.scratch import materialize
from tillage.plans import silver
from tillage.plans.bronze import BronzeView
from tillage.sources.lake import Lake

_LOOKUP_KEYS = ["table_name", "key_column"]


def compute_file_ranges(
    df: DataFrame, keys: Sequence[str], partition_by: str | None = None
) -> DataFrame:
    """Compute the min and max of each string key per file. ``df`` must be read directly from the table's files."""
    key_ranges = [
        F.struct(*alias_columns(key_column=F.lit(key), low=F.min(key), high=F.max(key)))
        for key in keys
    ]
    partition = F.expr(partition_by or "''").alias("partition")
    file_stats = df.groupBy(
        partition, "_metadata.file_path", "_metadata.file_size"
    ).agg(F.array(*key_ranges).alias("ranges"))
    return filter_not_null(
        file_stats.select("partition", "file_size", F.inline("ranges")), "low"
    )


def estimate_lookup_costs(file_ranges: DataFrame) -> DataFrame:
    """Per table and key column, count the files with non-null keys and measure how their ranges overlap.

    Overlap is counted at both endpoints of every range, among the files of the same ``partition``. It is 1
    at best, and equals the partition's file count when a lookup cannot skip any file.
    """
    partition_keys = [*_LOOKUP_KEYS, "partition"]
    range_start = F.struct(*alias_columns(value=F.col("low"), closes=F.lit(0)))
    range_end = F.struct(*alias_columns(value=F.col("high"), closes=F.lit(1)))
    endpoints = file_ranges.select(
        *partition_keys, "file_size", F.inline(F.array(range_start, range_end))
    )
    open_file_count = timelines.running_sum(1 - 2 * F.col("closes"))
    running_counts = timelines.with_window_measures(
        materialize(endpoints),
        partition_keys,
        ["value", "closes"],
        open_files=open_file_count,
    )
    endpoint_stats = running_counts.groupBy(*partition_keys, "value").agg(
        *alias_columns(
            overlap=F.max(F.col("open_files") + F.col("closes")),
            files=F.sum("closes"),
            bytes=F.sum(F.col("file_size") * F.col("closes")),
        )
    )
    return endpoint_stats.groupBy(*_LOOKUP_KEYS).agg(
        *alias_columns(
            files=F.sum("files"),
            mean_file_bytes=F.sum("bytes") / F.sum("files"),
            mean_overlap=F.avg("overlap"),
            max_overlap=F.max("overlap"),
        )
    )


@job
def silver_layout_audit(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Measure the silver tables' file sizes, and how many files a lookup by each key has to open.

    Tables missing from the lake are built first.
    """
    bronze_view = BronzeView.of(spark, source_dir, lake)
    run_concurrently(
        spark,
        *[
            partial(silver.build_if_missing, spec, bronze_view)
            for spec in silver.TABLES
        ],
    )
    return estimate_lookup_costs(
        union_all(
            prepend_literals(
                compute_file_ranges(
                    bronze_view.lake.read(spec), keys, spec.partition_by
                ),
                table_name=spec.name,
            )
            for spec, keys in silver.CLUSTER_KEYS.items()
        )
    )
