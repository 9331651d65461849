"""Executor-side helpers for random-hyperplane LSH and sliding-window neighbour search over vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tillage.llm.arrays import to_list_array, spanning_forest_edges

KEY_BITS = 64

# Maximum number of elements that a task loads into one matrix.
_MATRIX_CELLS = 2**18


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return the vectors as L2-normalized matrix rows. They must be finite, non-zero and of equal dimension."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_lsh_keys(vectors: pa.ListArray, n_passes: int, seed: int) -> pa.ListArray:
    """Compute one integer key per vector and pass by packing the signs of ``KEY_BITS`` random projections."""
    keys = np.empty((len(vectors), n_passes), np.int64)
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        planes = np.random.default_rng([seed, dim]).standard_normal(
            (dim, n_passes * KEY_BITS)
        )
        row_indices = np.flatnonzero(dims == dim)
        batch_size = max(1, _MATRIX_CELLS // max(planes.shape))
        for batch_indices in np.split(
            row_indices, range(batch_size, len(row_indices), batch_size)
        ):
            keys[batch_indices] = np.packbits(
                normalize_vectors(vectors.take(batch_indices)) @ planes > 0, axis=1
            ).view(">i8")
    return to_list_array(n_passes * np.arange(len(vectors) + 1), keys.ravel())


def iter_overlapping_batches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield bounded batches of sorted rows, each with its overlap with the previous batch (up to ``window`` rows)."""
    overlap = None
    for batch in filter(len, batches):
        step = max(
            window, _MATRIX_CELLS // batch["embedding"].value_lengths().to_numpy().max()
        )
        for start in range(0, len(batch), step):
            new_rows = batch[start : start + step]
            combined = (
                new_rows if overlap is None else pa.concat_batches([overlap, new_rows])
            )
            yield combined, len(combined) - len(new_rows)
            overlap = combined[-window:]


def find_window_edges(
    batch: pa.RecordBatch, window: int, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each row with the next ``window`` rows in its ``block`` and return a spanning forest of the matches."""
    dims = batch["embedding"].value_lengths().to_numpy()
    blocks = batch["block"].to_numpy()
    boundaries = [0, *(np.flatnonzero(np.diff(dims)) + 1).tolist(), len(batch)]
    left = [np.empty(0, np.int64)]
    right = [np.empty(0, np.int64)]
    for start, end in zip(boundaries, boundaries[1:]):
        unit_vectors = normalize_vectors(batch["embedding"][start:end])
        block_ids = blocks[start:end]
        for lag in range(1, min(window + 1, len(unit_vectors))):
            is_similar = (
                np.einsum("ij,ij->i", unit_vectors[:-lag], unit_vectors[lag:])
                >= min_cosine
            )
            left.append(
                start
                + np.flatnonzero(is_similar & (block_ids[:-lag] == block_ids[lag:]))
            )
            right.append(left[-1] + lag)
    return spanning_forest_edges(
        batch["node"].to_numpy(), np.concatenate(left), np.concatenate(right)
    )
