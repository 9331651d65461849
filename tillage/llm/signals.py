"""Document-level text statistics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillage.llm.arrays import (
    to_utf8_bytes,
    factorize,
    map_texts,
    offsets_to_row_indices,
    row_sums,
    to_struct_array,
)
from tillage.llm.words import TokenizedTexts

SYMBOLS = b"#*$%&|<>"

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that are among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any three-word window that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_upper_words": "words of two or more characters whose letters are all capitals",
    "n_letterless_words": "words without a letter",
}


def text_signals(text: Column | str) -> Column:
    """Return a struct of the ``SIGNALS`` counts. All counts are 0 for a null text."""
    return map_texts(
        text,
        measure,
        ", ".join(f"{name} bigint" for name in SIGNALS),
        slice_bytes=2**20,
    )


def measure(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary)
    vocab_bytes, vocab_offsets = to_utf8_bytes(words.vocabulary)
    n_lines, n_distinct_lines = _count_lines(texts)
    return to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=words.total(word_lengths),
        n_symbols=words.total(
            pa.array(
                row_sums(
                    np.isin(np.arange(256), list(SYMBOLS))[vocab_bytes], vocab_offsets
                )
            )
        ),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(words),
        n_lines=n_lines,
        n_upper_words=words.total(
            pc.and_(pc.utf8_is_upper(words.vocabulary), pc.greater(word_lengths, 1))
        ),
        n_letterless_words=words.total(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    codes, distinct = factorize(lines.values)
    has_word = (pc.binary_length(pc.ascii_trim_whitespace(distinct)).to_numpy() > 0)[
        codes
    ]
    rows = offsets_to_row_indices(lines.offsets.to_numpy())[has_word]
    _, first_indices = np.unique(
        rows * len(distinct) + codes[has_word], return_index=True
    )
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        rows[first_indices], minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    codes = words.codes
    rows = offsets_to_row_indices(words.offsets)
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    # Prune by prefix: a trigram can repeat only if its one-word and two-word prefixes also repeat.
    prefixes = rows[starts]
    for step in range(3):
        prefixes, _ = factorize(prefixes * vocab_size + codes[starts + step])
        is_repeated = np.bincount(prefixes)[prefixes] > 1
        starts = starts[is_repeated]
        prefixes = prefixes[is_repeated]
    is_covered = np.zeros(len(codes), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return row_sums(is_covered, words.offsets)
