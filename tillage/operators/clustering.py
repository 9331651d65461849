"""Row clustering that lets key lookups skip files using Parquet min/max statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.operators.sizing import RangeBoundaries

BITS_PER_KEY = 8
SAMPLED_ROWS = 2_048
SAMPLES_PER_RANGE = 200


def cluster_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    num_files: int,
    then_by: Sequence[str] = (),
    sample_from: DataFrame | None = None,
    partition_col: str | None = None,
) -> DataFrame:
    """Range-partition ``df`` into ``num_files`` balanced, sorted partitions, using Z-order for multiple keys.

    Args:
        then_by: secondary sort columns, which let a hot key span several adjacent files.
        sample_from: a table with the same key values that is cheaper to scan than ``df``.
        partition_col: the table's partition column.
    """
    keyed_df, sort_cols = df, [*keys, *then_by]
    if len(keys) > 1:
        quantiles = _compute_quantile_boundaries(
            df if sample_from is None else sample_from, keys
        )
        buckets = {
            f"_cell_{key}": boundaries.range_number()
            for key, boundaries in zip(keys, quantiles)
        }
        keyed_df = df.withColumns(buckets).withColumn(
            "_curve", interleave_bits(list(buckets))
        )
        sort_cols.insert(0, "_curve")
    if partition_col:
        sort_cols.insert(0, partition_col)
    # The input partition ID is the final tiebreaker, so exact duplicates can be split across partitions.
    partitioned_df = keyed_df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(num_files, *sort_cols, "_origin")
    return partitioned_df.sortWithinPartitions(*sort_cols).select(*df.columns)


def compute_string_boundaries(
    df: DataFrame, key: str, num_ranges: int, row_count: int
) -> list[str]:
    """Return sorted boundaries that split a string column into roughly equal ranges. Nulls count as empty strings."""
    fraction = min(1.0, SAMPLES_PER_RANGE * num_ranges / max(1, row_count))
    sample = sorted(
        row[0]
        for row in df.select(F.coalesce(key, F.lit("")))
        .sample(fraction, seed=0)
        .collect()
    )
    return [
        sample[len(sample) * i // num_ranges] for i in range(1, num_ranges) if sample
    ]


def interleave_bits(columns: Sequence[str], bits: int = BITS_PER_KEY) -> Column:
    """Compute the Z-order value of columns with values below ``2**bits``. The first column is the most significant."""
    shifted_bits = [
        f"shiftleft(bigint(getbit(`{column}`, {bit})), {bit * len(columns) + offset})"
        for offset, column in enumerate(reversed(columns))
        for bit in range(bits)
    ]
    return F.expr(" | ".join(shifted_bits))


def _compute_quantile_boundaries(
    df: DataFrame, keys: Sequence[str]
) -> list[RangeBoundaries]:
    """Compute boundaries for ``2**BITS_PER_KEY`` quantile buckets per key. Unlike hashing, this preserves order."""
    sample = df.select(*keys).sample(
        min(1.0, SAMPLED_ROWS / max(1, df.count())), seed=0
    )
    sorted_arrays = [
        F.sort_array(
            F.collect_list(F.struct(key, RangeBoundaries.encode(key).alias("point")))
        )
        for key in keys
    ]
    points_per_key = sample.agg(*[values["point"] for values in sorted_arrays]).first()
    num_buckets = 2**BITS_PER_KEY
    return [
        RangeBoundaries(
            df.select(key).schema,
            [
                points[len(points) * i // num_buckets]
                for i in range(1, num_buckets)
                if points
            ],
        )
        for key, points in zip(keys, points_per_key)
    ]
