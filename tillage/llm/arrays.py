"""NumPy and Arrow helpers for code that runs on executors.

A *ragged* array is a flat array of values plus ``offsets`` marking the start of each row and the end of the last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**21

# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
_ROW_BYTES = 32


def clean_text(text: Column | str) -> Column:
    """Prepare text for executor code by replacing nulls with empty strings and repairing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to size-bounded slices of ``text`` in an Arrow UDF, treating nulls as empty strings."""

    @F.arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(texts[row_slice])
                for row_slice in slice_by_bytes(texts, slice_bytes)
            ]
        )

    # Mark the UDF nondeterministic so the optimiser does not inline it into filters and evaluate it twice.
    return apply_to_slices.asNondeterministic()(clean_text(text))


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous row slices of at most ``slice_bytes`` each, not counting each slice's first text."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    bounds = [
        0,
        *(np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting about ``SLICE_BYTES`` at a time to limit memory use."""
    for batch in batches:
        step = 1 + len(batch) * SLICE_BYTES // (batch.nbytes + 1)
        for start in range(0, len(batch), step):
            yield from batch[start : start + step].to_pylist()


def batch_rows(
    rows: Iterable[Mapping], schema: pa.Schema, size_fn: Callable[[Mapping], int]
) -> Iterator[pa.RecordBatch]:
    """Group ``rows`` into record batches of about ``SLICE_BYTES``, measuring each row with ``size_fn``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += size_fn(row) + _ROW_BYTES
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy view of a ragged array's rows as byte strings."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and row offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and row offsets of ``texts``, which must not contain nulls."""
    utf32_bytes = str(to_utf8_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_time_major(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Compute the time-major layout of a ragged array, so a state machine can step through all rows at once.

    Returns:
        The row indices, longest row first; the positions of every row's first value, then every second value and
        so on; and one slice of those positions per step. Each step's active rows are a prefix of the sorted rows.
    """
    lengths = np.diff(offsets)
    row_order = np.argsort(-lengths, kind="stable")
    rows_per_step = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    bounds = lengths_to_offsets(rows_per_step)
    positions = offsets[row_order][ranges(0, rows_per_step)] + offsets_to_row_indices(
        bounds
    )
    return (
        row_order,
        positions,
        [slice(start, end) for start, end in zip(bounds.tolist(), bounds[1:].tolist())],
    )


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the codes and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def spanning_forest_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges ``(nodes[left], nodes[right])`` to at most one per node, preserving connected components."""
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]
