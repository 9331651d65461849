"""Executor-side implementations of the two skipping techniques used by the Jaccard similarity join.

Both are from Wang, Qin, Lin, Zhang and Chang, 2017, "Leveraging Set Relations in Exact Set Similarity Join".
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillage.llm.arrays import lengths_to_offsets, offsets_to_row_indices

Number = TypeVar("Number", int, np.ndarray, Column)


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity of ``shared / of``, checked with integer arithmetic."""

    shared: int
    of: int

    @classmethod
    def at(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    @property
    def slack(self) -> float:
        """The maximum fraction of a set's elements that may be missing from a matching set."""
        return 1 - self.shared / self.of

    def is_met(self, overlap: Number, size_a: Number, size_b: Number) -> Number:
        return overlap * self.of >= (size_a + size_b - overlap) * self.shared

    def least_overlap(self, size_a: int, size_b: int) -> int:
        return -(-self.shared * (size_a + size_b) // (self.shared + self.of))


def probe_posting_list(
    entries: Sequence[tuple[int, int, int]], threshold: JaccardThreshold
) -> Iterator[tuple[int, int]]:
    """Yield candidate unit pairs from one shingle's posting list of sorted ``(size, position, unit)`` entries.

    Entries with the same set size form a block, ordered by the shingle's position in the set. If this is the first
    shingle two sets share, the remaining overlap must come from later positions. Entries positioned too late in
    a block are therefore skipped (positional filter), as are blocks of sets too small or too large (length filter).
    """
    blocks = [
        (size, *list(zip(*block))[1:])
        for size, block in groupby(entries, itemgetter(0))
    ]
    sizes = [size for size, _, _ in blocks]
    for size, position, unit in entries:
        min_size = -(-size * threshold.shared // threshold.of)
        for other_size, positions, units in blocks[
            bisect_left(sizes, min_size) : bisect_right(sizes, size)
        ]:
            min_overlap = threshold.least_overlap(size, other_size)
            if size - position < min_overlap:
                break
            for other_unit in units[
                : bisect_right(positions, other_size - min_overlap)
            ]:
                if other_unit != unit:
                    yield min(unit, other_unit), max(unit, other_unit)


@dataclass(frozen=True)
class DeltaEncodedSets:
    """A collection of sets, each stored as a delta from a shared ``anchor`` set.

    Attributes:
        changes: shingles that differ from the anchor. For each one, ``owners`` holds the index of its set, and
            ``signs`` holds 1 if that set adds the shingle to the anchor or -1 if it removes it.
    """

    nodes: np.ndarray
    sizes: np.ndarray
    anchor: np.ndarray
    changes: np.ndarray
    owners: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, tile: pa.StructScalar) -> DeltaEncodedSets:
        members = tile["members"].values
        added = members.field("added")
        removed = members.field("removed")
        return cls(
            members.field("node").to_numpy(),
            members.field("size").to_numpy(),
            tile["anchor"].values.to_numpy(),
            np.concatenate([delta.flatten().to_numpy() for delta in (added, removed)]),
            np.concatenate(
                [
                    offsets_to_row_indices(
                        lengths_to_offsets(delta.value_lengths().to_numpy())
                    )
                    for delta in (added, removed)
                ]
            ),
            np.repeat([1, -1], [len(added.flatten()), len(removed.flatten())]),
        )

    def overlaps(self, other: DeltaEncodedSets) -> np.ndarray:
        """Return the pairwise intersection sizes between these sets and those in ``other``.

        Only the two anchors are intersected in full. This anchor's overlaps are derived from the deltas of ``other``,
        and each set's overlaps are then derived from the anchor's overlaps and its own delta.
        """
        base_overlap = len(
            np.intersect1d(self.anchor, other.anchor, assume_unique=True)
        )
        anchor_overlaps = base_overlap + other._gains(self.anchor)
        common_changes = np.intersect1d(self.changes, other.changes)
        delta_overlaps = (
            self._signs_at(common_changes) @ other._signs_at(common_changes).T
        )
        return (
            anchor_overlaps + self._gains(other.anchor)[:, None] + delta_overlaps
        ).astype(np.int64)

    def _gains(self, target: np.ndarray) -> np.ndarray:
        """Return each set's overlap with ``target`` minus the anchor's overlap with it."""
        return np.bincount(
            self.owners, self.signs * np.isin(self.changes, target), len(self.nodes)
        )

    def _signs_at(self, shingles: np.ndarray) -> np.ndarray:
        mask = np.isin(self.changes, shingles)
        signs = np.zeros((len(self.nodes), len(shingles)))
        signs[self.owners[mask], np.searchsorted(shingles, self.changes[mask])] = (
            self.signs[mask]
        )
        return signs
