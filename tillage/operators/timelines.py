"""Ordered window functions that handle data skew by splitting a hot key across many tasks.

A *timeline* is the ordered rows of one key. A standard window sorts each timeline in a single
task. This module samples the data to detect skewed keys and splits their timelines into consecutive
chunks. The window runs within each chunk, and a small table of chunk summaries propagates counts,
sums and lag/lead values across chunk boundaries. Rows are shuffled once, as with a standard window.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillage.functions.amounts import add_exactly
from tillage.operators.joins import equi_join
from tillage.operators.scratch import materialize
from tillage.operators.sizing import RangeBoundaries, ChunkSample, is_broadcastable
from tillage.operators.uuids import with_packed_uuids

_KEY_HASH = "_key_hash"
_IS_CUT = "_is_cut"
_PIECE = "_piece"
_COPY = "_copy"

# Number of leading sort columns that usually identify a row, such as a timestamp and an ID.
_MAX_BOUNDARY_COLUMNS = 2


class _WindowFrames:
    """Window specs for one ordering: either the rows within a chunk or the chunks within a key."""

    def __init__(self, keys: Sequence[str], order_by: Sequence[str]) -> None:
        self.whole = Window.partitionBy(*keys)
        self.forward = self.whole.orderBy(*order_by)
        self._order = order_by

    def up_to(self, offset: int, backward: bool = False) -> WindowSpec:
        window = (
            self.whole.orderBy(*map(F.desc, self._order)) if backward else self.forward
        )
        return window.rowsBetween(Window.unboundedPreceding, offset)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps so it can be computed in chunks.

    Attributes:
        local: Evaluates the function within one chunk.
        summary: Aggregates one chunk, given each row's sort key.
        carry: Computes the contribution of the other chunks using a window over their summaries.
        finish: Combines the local value and the carry. The carry is null for timelines that are not split.
    """

    local: Callable[[_WindowFrames], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, _WindowFrames], Column]
    finish: Callable[[Column, Column], Column]


def position() -> WindowMeasure:
    """Return the 1-based row number within the timeline, as a bigint."""
    return WindowMeasure(
        local=lambda rows: F.row_number().over(rows.forward).cast("bigint"),
        summary=lambda sort_key: F.count("*"),
        carry=lambda row_count, chunks: F.sum(row_count).over(chunks.up_to(-1)),
        finish=lambda local, carry: local + F.zeroifnull(carry),
    )


def running_sum(
    value: Column, add: Callable[[Column, Column], Column] = operator.add
) -> WindowMeasure:
    """Return the cumulative sum of a non-null ``value``, including the current row."""
    return WindowMeasure(
        local=lambda rows: F.sum(value).over(rows.up_to(0)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda chunk_sum, chunks: F.sum(chunk_sum).over(chunks.up_to(-1)),
        finish=lambda local, carry: F.when(carry.isNull(), local).otherwise(
            add(local, carry)
        ),
    )


def running_decimal_sum(amount: Column) -> WindowMeasure:
    """Return the cumulative sum of decimal(38,18) amounts without precision loss."""
    return running_sum(amount, add_exactly)


def lag_value(value: Column) -> WindowMeasure:
    """Return ``value`` from the previous row, or null for the first row."""
    return _offset_measure(value, F.lag, F.max_by)


def lead_value(value: Column) -> WindowMeasure:
    """Return ``value`` from the next row, or null for the last row."""
    return _offset_measure(value, F.lead, F.min_by)


def forward_fill(value: Column) -> WindowMeasure:
    """Return the last non-null ``value`` at or before the current row."""
    return _fill_measure(value, F.max_by, backward=False)


def backward_fill(value: Column) -> WindowMeasure:
    """Return the first non-null ``value`` at or after the current row."""
    return _fill_measure(value, F.min_by, backward=True)


def overall(agg_func: Callable[[Column], Column], value: Column) -> WindowMeasure:
    """Aggregate ``value`` over the entire timeline with ``F.sum``, ``F.min`` or ``F.max``."""
    return WindowMeasure(
        local=lambda rows: agg_func(value).over(rows.whole),
        summary=lambda sort_key: agg_func(value),
        carry=lambda partial_agg, chunks: agg_func(partial_agg).over(chunks.whole),
        finish=lambda local, carry: F.coalesce(carry, local),
    )


def _offset_measure(
    value: Column, offset_func: Callable, boundary_agg: Callable
) -> WindowMeasure:
    # Wrap in a struct to distinguish an adjacent row with a null value from one in another chunk.
    wrapped = F.struct(value.alias("value"))
    return WindowMeasure(
        local=lambda rows: offset_func(wrapped).over(rows.forward),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        carry=lambda boundary_value, chunks: offset_func(boundary_value).over(
            chunks.forward
        ),
        finish=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def _fill_measure(
    value: Column, boundary_agg: Callable, backward: bool
) -> WindowMeasure:
    return WindowMeasure(
        local=lambda rows: F.last(value, ignorenulls=True).over(
            rows.up_to(0, backward)
        ),
        summary=lambda sort_key: boundary_agg(
            value, F.when(value.isNotNull(), sort_key)
        ),
        carry=lambda boundary_value, chunks: F.last(
            boundary_value, ignorenulls=True
        ).over(chunks.up_to(-1, backward)),
        finish=F.coalesce,
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    key_ranges: int | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order_by`` ascending, nulls first.

    Null keys are treated like any other key. Rows that tie on ``order_by`` must be interchangeable for
    the measures. Large inputs are scanned more than once, so materialize ``rows`` if it is expensive to compute.

    Args:
        key_ranges: Number of range partitions to use instead of hash partitioning. The result is
            then clustered by key and can be written without a second shuffle.
    """
    chunked_df = (
        None
        if is_broadcastable(rows)
        else _split_skewed_timelines(rows, keys, order_by)
    )
    if chunked_df is None:
        frames = _WindowFrames(keys, order_by)
        measure_cols = {
            name: measure.finish(measure.local(frames), F.lit(None))
            for name, measure in measures.items()
        }
        return _repartition_for_window(rows, keys, key_ranges).withColumns(measure_cols)

    chunk_keys = [*keys, _PIECE]
    row_frames = _WindowFrames(chunk_keys, order_by)
    chunk_frames = _WindowFrames(keys, [_PIECE])
    summary_cols = []
    carry_cols = []
    local_cols = {}
    result_cols = []
    for name, measure in measures.items():
        summary_name = f"_summary_{name}"
        carry_name = f"_carry_{name}"
        local_name = f"_local_{name}"
        summary_cols.append(measure.summary(F.struct(*order_by)).alias(summary_name))
        carry_cols.append(
            measure.carry(F.col(summary_name), chunk_frames).alias(carry_name)
        )
        local_cols[local_name] = measure.local(row_frames)
        result_cols.append(
            measure.finish(F.col(local_name), F.col(carry_name)).alias(name)
        )

    # Safe to broadcast: at most two rows per boundary, and boundaries scale with shuffle partitions, not data size.
    carry_df = chunked_df.filter(_IS_CUT).groupBy(*chunk_keys).agg(*summary_cols)
    carry_df = F.broadcast(carry_df.select(*chunk_keys, *carry_cols))
    repartitioned_df = _repartition_for_window(chunked_df, chunk_keys, key_ranges)
    joined_df = equi_join(
        repartitioned_df.withColumns(local_cols), carry_df, chunk_keys, null_safe=True
    )
    return joined_df.select(*rows.columns, *result_cols)


def _repartition_for_window(
    rows: DataFrame, keys: Sequence[str], key_ranges: int | None
) -> DataFrame:
    """Repartition explicitly so that measure inputs are computed after the shuffle and do not add to its size."""
    if not keys:
        return rows
    if not key_ranges:
        return rows.repartition(*keys)
    return with_packed_uuids(
        rows, lambda packed_df: packed_df.repartitionByRange(key_ranges, *keys), keys
    )


def _split_skewed_timelines(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Assign chunk numbers to rows with skewed keys and null to the rest. Return None if no key is skewed."""
    hashed_df = rows.withColumn(_KEY_HASH, F.xxhash64(F.lit(0), *keys))
    skewed_hashes, boundaries = _sample_chunk_boundaries(
        hashed_df, order_by[:_MAX_BOUNDARY_COLUMNS]
    )
    if len(set(boundaries.points)) < len(boundaries.points):
        # Ties on the leading sort columns exceed one chunk, so materialize a unique ID as a tiebreaker.
        hashed_df = materialize(
            hashed_df.withColumn(_COPY, F.monotonically_increasing_id())
        )
        skewed_hashes, boundaries = _sample_chunk_boundaries(
            hashed_df, [*order_by, _COPY]
        )
    if not skewed_hashes:
        return None
    is_skewed = F.col(_KEY_HASH).isin(skewed_hashes)
    return hashed_df.select(
        *rows.columns,
        is_skewed.alias(_IS_CUT),
        F.when(is_skewed, boundaries.range_number()).alias(_PIECE),
    )


def _sample_chunk_boundaries(
    hashed_df: DataFrame, order_by: Sequence[str]
) -> tuple[list[int], RangeBoundaries]:
    """Return the hashes of keys that exceed one chunk, and a sampled boundary after each of their chunks."""
    sort_keys_df = hashed_df.select(_KEY_HASH, *order_by)
    sample = ChunkSample.of(sort_keys_df)
    if sample is None:
        return [], RangeBoundaries(sort_keys_df.schema, [])
    row_number = F.row_number().over(Window.partitionBy(_KEY_HASH).orderBy(*order_by))
    boundaries = (
        sample.rows.select(
            _KEY_HASH,
            RangeBoundaries.encode(*sort_keys_df.columns).alias("point"),
            row_number.alias("number"),
        )
        .filter(F.col("number") % sample.stride == 0)
        .collect()
    )
    boundaries.sort(key=operator.itemgetter(_KEY_HASH, "number"))
    return sorted({row[_KEY_HASH] for row in boundaries}), RangeBoundaries(
        sort_keys_df.schema, [row.point for row in boundaries]
    )
