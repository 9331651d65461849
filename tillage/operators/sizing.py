"""Size estimates and sampling for partitioning and skew handling. These never affect query results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillage.settings import Settings

CHUNKS_PER_PARTITION = 4
SAMPLES_PER_CHUNK = 20

# A table below its target file size is still written as this many files, unless they would be too small.
PARALLEL_FILES = 16
MIN_FILE_BYTES = 2**19

# Approximate number of rows a task can sort or aggregate in a few hundred megabytes of memory.
TASK_ROWS = 1_000_000

_LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate: the file size for a stored table, usually an overestimate for a derived one."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's broadcast threshold."""
    return (
        estimated_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_stored(rows: DataFrame, or_filtered: bool = False) -> bool:
    """Return whether ``rows`` is a table scan with only projections on top. ``or_filtered`` also allows filters."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in (("Project", "Filter") if or_filtered else ("Project",)):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def estimate_file_count(stored_df: DataFrame) -> int:
    """Estimate the number of output files for a table about the size of ``stored_df``."""
    size_bytes = estimated_bytes(stored_df)
    target_bytes = Settings.of(stored_df.sparkSession).target_file_bytes
    return max(
        1,
        math.ceil(size_bytes / target_bytes),
        min(PARALLEL_FILES, size_bytes // MIN_FILE_BYTES),
    )


def estimate_partition_count(stored_df: DataFrame) -> int:
    """Estimate the number of range partitions for a sort: one per file, or more if tasks would otherwise spill."""
    num_partitions = estimate_file_count(stored_df)
    if is_broadcastable(stored_df):
        return num_partitions
    num_partitions = max(num_partitions, math.ceil(stored_df.count() / TASK_ROWS))
    # Round up to full task waves: partitions are evenly sized, so a partial wave takes as long as a full one.
    cores = stored_df.sparkSession.sparkContext.defaultParallelism
    return (
        num_partitions
        if num_partitions < cores
        else cores * math.ceil(num_partitions / cores)
    )


def spread(rows: DataFrame, output_row_count: int, *keys: str) -> DataFrame:
    """Repartition ``rows`` before it expands to ``output_row_count`` rows, targeting at most ``TASK_ROWS`` per task.

    Spark sizes tasks by compressed input bytes, so it cannot account for downstream fan-out.
    """
    num_tasks = math.ceil(output_row_count / TASK_ROWS)
    if num_tasks <= 1:
        return rows.repartition(*keys) if keys else rows
    return rows.repartition(
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


@dataclass(frozen=True)
class ChunkSample:
    """A sample in which ``stride`` rows represent one *chunk*: a fraction of an evenly sized partition.

    It contains about ``SAMPLES_PER_CHUNK * CHUNKS_PER_PARTITION`` rows per shuffle partition,
    regardless of table size.
    """

    rows: DataFrame
    stride: int

    @classmethod
    def of(cls, rows: DataFrame) -> ChunkSample | None:
        """Sample ``rows``, or return None if the table fits in a single chunk."""
        spark = rows.sparkSession
        row_count = rows.count()
        num_chunks = CHUNKS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_chunk = max(Settings.of(spark).min_piece_rows, row_count // num_chunks)
        if row_count <= rows_per_chunk:
            return None
        stride = min(SAMPLES_PER_CHUNK, rows_per_chunk)
        return cls(rows.sample(stride / rows_per_chunk, seed=0), stride)


@dataclass(frozen=True)
class RangeBoundaries:
    """Sampled boundary points, in ascending order, for range partitioning on one or more columns."""

    schema: StructType
    points: Sequence[str]

    @staticmethod
    def encode(*columns: str) -> Column:
        """Serialize boundary points as JSON, so collecting them avoids Python's time zone conversion."""
        return F.to_json(F.struct(*columns), _LOSSLESS_JSON)

    def range_number(self) -> Column:
        """Count the boundary points at or before the current row, using a bitwise binary search."""
        if not self.points:
            return F.lit(0)
        bits = [2**level for level in reversed(range(len(self.points).bit_length()))]
        # Points are 1-indexed. Pad with the last point so that every probe is in bounds.
        padded = [*self.points, *[self.points[-1]] * (sum(bits) - len(self.points))]
        points = F.from_json(
            F.lit(f"[null,{','.join(padded)}]"), ArrayType(self.schema), _LOSSLESS_JSON
        )

        def advance_search(index: Column, bit: Column) -> Column:
            probe, point_le_row = index.bitwiseOR(bit), None
            # Compare column by column, nulls first. In a lambda, comparing whole structs is several times slower.
            for name in reversed(self.schema.names):
                point = F.get(points[name], probe)
                value = F.col(name)
                point_le_value = F.coalesce(point <= value, point.isNull())
                is_tied = point.eqNullSafe(value)
                point_le_row = (
                    point_le_value
                    if point_le_row is None
                    else F.when(is_tied, point_le_row).otherwise(point_le_value)
                )
            return F.when(point_le_row, probe).otherwise(index)

        return F.least(
            F.aggregate(F.lit(bits), F.lit(0), advance_search), F.lit(len(self.points))
        )


class HotKeys:
    """Detects skewed keys with more than one chunk of rows. Each set of key columns is sampled once, on demand."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._found: dict[tuple[str, ...], Column | None] = {}

    def ways(self, *keys: str) -> Column | None:
        """Return the number of salt buckets for the current row's key, or None if no key is hot.

        Keys are identified by hash. A collision only causes a key to be split unnecessarily.
        """
        if keys not in self._found:
            self._found[keys] = self._sample(F.xxhash64(*keys))
        return self._found[keys]

    def _sample(self, key_hash: Column) -> Column | None:
        sample = ChunkSample.of(self._rows.select(key_hash.alias("key_hash")))
        if sample is None:
            return None
        hot_key_counts = (
            sample.rows.groupBy("key_hash")
            .count()
            .filter(F.col("count") > sample.stride)
        )
        hashes_by_num_salts = defaultdict(list)
        for hash_value, sample_count in hot_key_counts.collect():
            hashes_by_num_salts[
                2 ** math.ceil(math.log2(sample_count / sample.stride))
            ].append(hash_value)
        cases = [
            F.when(key_hash.isin(hashes), num_salts)
            for num_salts, hashes in hashes_by_num_salts.items()
        ]
        return F.coalesce(*cases, F.lit(1)) if cases else None
