"""Compute the set of hashed word shingles for each text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from tillage.llm.arrays import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    ranges,
    splitmix64,
    to_struct_array,
)
from tillage.llm.words import TokenizedTexts

# Leaves room for a frequency class in the high bits of a signed 64-bit integer.
HASH_BITS = 57


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the distinct hashes of all ``width``-word shingles in ascending order, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle. A null text or a text with no words has none.
    """
    return map_texts(
        text,
        lambda texts: to_list_array(*_hash_shingles(texts, width)),
        "array<bigint>",
    )


def shingle_summary(text: Column | str, width: int, probe_fraction: float) -> Column:
    """Return a struct of the shingle set's ``size``, 128-bit ``fingerprint`` and ``probes``.

    The probes are the shingle hashes that fall in the lowest ``probe_fraction`` of the hash space.
    """

    def summarize(texts: pa.Array) -> pa.StructArray:
        offsets, hashes = _hash_shingles(texts, width)
        fingerprints = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        is_probe = hashes < int(probe_fraction * 2**HASH_BITS)
        probes = to_list_array(lengths_to_offsets(is_probe)[offsets], hashes[is_probe])
        return to_struct_array(
            size=np.diff(offsets),
            fingerprint=pa.array(fingerprints, pa.binary()),
            probes=probes,
        )

    return map_texts(
        text, summarize, "size bigint, fingerprint binary, probes array<bigint>"
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]

    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], width - 1), 0)
    window_hashes = np.zeros(max(0, len(padded) - width + 1), np.uint64)
    for step in range(width):
        window_hashes = splitmix64(
            window_hashes + padded[step : step + len(window_hashes)]
        )
    word_counts = np.diff(words.offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    hashes = (
        window_hashes[ranges(starts, shingle_counts)] >> np.uint64(64 - HASH_BITS)
    ).astype(np.int64)

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.diff(hashes, prepend=-1) != 0
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return lengths_to_offsets(is_first)[offsets], hashes[is_first]
