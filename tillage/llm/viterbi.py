"""Batched Viterbi decoding with a constant penalty for every label switch.

Texts are split into segments that are processed in lockstep, so a long text takes no more steps than a short one.
A segment is recomputed whenever the previous segment's final scores differ from its assumed initial scores. The
trellis quickly becomes independent of its initial state (Maleki et al., 2014, "Parallelizing Dynamic Programming
Through Rank Convergence"), so this usually converges in two passes. The result always matches sequential decoding.
"""

from __future__ import annotations

import numpy as np

from tillage.llm.arrays import to_time_major, lengths_to_offsets, ranges

SEGMENT_WORDS = 1024


def viterbi(
    scores: np.ndarray,
    offsets: np.ndarray,
    switch_penalty: float,
    segment_words: int = SEGMENT_WORDS,
) -> np.ndarray:
    """Return the best label for each word, given ``scores`` of shape (labels, words) and the text ``offsets``."""
    return _backtrack(
        _forward_pass(scores, offsets, switch_penalty, segment_words),
        offsets,
        switch_penalty,
    )


def _forward_pass(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float, segment_words: int
) -> np.ndarray:
    """Return the best path score ending at each (label, word), relative to the maximum for that word."""
    segment_counts = -(-np.diff(offsets) // segment_words)
    segment_indices = ranges(0, segment_counts)
    starts = np.repeat(offsets[:-1], segment_counts) + segment_indices * segment_words
    lengths = np.diff(starts, append=offsets[-1])
    path_scores = np.empty_like(scores)
    initial_scores = np.zeros((len(scores), len(starts)), scores.dtype)
    stale = np.arange(len(starts))
    continuations = np.flatnonzero(segment_indices)
    # Each pass finalizes at least one more segment of every text.
    for _ in range(segment_counts.max(initial=0)):
        rows, positions, steps = to_time_major(lengths_to_offsets(lengths[stale]))
        word_indices = ranges(starts[stale], lengths[stale])[positions]
        trellis = scores.take(word_indices, axis=1)
        previous = initial_scores[:, stale[rows]]
        for step in steps:
            current = trellis[:, step]
            current += np.maximum(previous[:, : current.shape[1]], -switch_penalty)
            current -= current.max(axis=0)
            previous = current
        for text_order_row, time_major_row in zip(path_scores, trellis):
            text_order_row[word_indices] = time_major_row

        boundary_scores = np.maximum(
            path_scores[:, starts[continuations] - 1], -switch_penalty
        )
        stale = continuations[
            (boundary_scores != initial_scores[:, continuations]).any(axis=0)
        ]
        if not len(stale):
            break
        initial_scores[:, continuations] = boundary_scores
    return path_scores


def _backtrack(
    path_scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Backtrack each text's best path from its last word, one same-label span at a time.

    A span extends backward as long as keeping its label scores no worse than switching to it.
    """
    n_words = path_scores.shape[1]
    within_penalty = path_scores >= -switch_penalty
    has_words = np.diff(offsets) > 0
    first_indices = offsets[:-1][has_words]
    last_indices = offsets[1:][has_words] - 1
    can_start_span = ~np.roll(within_penalty, 1, axis=1)
    can_start_span[:, first_indices] = True
    candidate_starts = np.flatnonzero(can_start_span & within_penalty)

    start_labels = np.full(n_words, -1)
    while len(last_indices):
        best_labels = path_scores[:, last_indices].argmax(axis=0)
        starts = (
            candidate_starts[
                np.searchsorted(
                    candidate_starts, best_labels * n_words + last_indices, "right"
                )
                - 1
            ]
            % n_words
        )
        start_labels[starts], has_more_spans = best_labels, starts > first_indices
        first_indices = first_indices[has_more_spans]
        last_indices = starts[has_more_spans] - 1
    starts = np.flatnonzero(start_labels >= 0)
    return np.repeat(start_labels[starts], np.diff(starts, append=n_words))
