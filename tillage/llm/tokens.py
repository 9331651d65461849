"""Vectorized byte-level BPE tokenization and token counting.

A batch of texts is split into pre-tokens with array operations, and the distinct pre-tokens are stored in one
ragged array. Each iteration merges the lowest-ranked pair of every pre-token at once, until no mergeable
pairs are left. The remaining symbols match the ids produced by the ``tokenizers`` library.

A very long pre-token would need one iteration for each distinct rank it contains. It is therefore split at
boundaries that no merge can cross, and each segment is merged independently.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tillage.llm.arrays import (
    to_binary_array,
    to_utf8_bytes,
    to_code_points,
    factorize,
    map_texts,
    lengths_to_offsets,
    ranges,
    row_sums,
)
from tillage.llm.storage import limit_arrow_batch_size
from tillage.operators.frames import alias_columns

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Larger slices benefit more from deduplication, since each distinct pre-token is merged only once.
ENCODING_SLICE_BYTES = 2**22

# Up to this many symbols, running every merge iteration is cheaper than searching for split points.
LONG_SEQUENCE = 2048

# Suffixes that the byte-level split pattern keeps attached to their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_NO_PAIR = np.iinfo(np.uint32).max


def count_tokens(docs: DataFrame, tokenizer: ByteBpe, limit: int = 512) -> DataFrame:
    """Return each document's ``doc_id``, UTF-8 ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag.

    Texts are never truncated, and a null text is treated as empty. The output has one row per input row,
    including duplicates and rows with a null id, so empty input gives empty output. Other columns are ignored.
    Does not shuffle.
    """
    limit_arrow_batch_size(docs.sparkSession)
    n_tokens = map_texts(
        "text",
        lambda texts: pa.array(tokenizer.count(texts)),
        "bigint",
        ENCODING_SLICE_BYTES,
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    counts = docs.select("doc_id", *alias_columns(n_bytes=n_bytes, n_tokens=n_tokens))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer with an array-backed vocabulary.

    Attributes:
        byte_ids: the token id of each of the 256 byte values.
        merges: the left, right and merged id of each pair, ordered by rank.
        special_ids: the ids of special tokens, which encode as a single token wherever they occur.
        size: the largest id plus one.
    """

    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: Mapping[str, int]
    size: int

    @classmethod
    def load(cls, path: str | None = None) -> ByteBpe:
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

        The file is only needed on the driver.

        Raises:
            ValueError: if the file uses a feature that would make the ids differ from the library's.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        spec = json.loads(file.read_bytes())
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        ids = spec["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        )
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        byte_ids = np.array(
            [ids[character] for character in _byte_alphabet()], np.int32
        )
        tokenizer = cls(
            byte_ids,
            merges.reshape(-1, 3),
            special_ids,
            max([*ids.values(), *special_ids.values()]) + 1,
        )
        if not tokenizer._ranks_only_rise():
            raise ValueError(
                f"{file} has a pair that ranks before a merge which makes one of its parts"
            )
        return tokenizer

    def narrowest_dtype(self, end_id: int) -> str:
        """Return the smallest little-endian unsigned dtype (16 or 32 bits) that fits all ids."""
        return "<u2" if max(self.size, end_id + 1) <= 2**16 else "<u4"

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, offsets = self._pre_tokenize(texts)
        codes, distinct = factorize(pre_tokens)
        _, _, token_counts = self._merge(distinct)
        return row_sums(token_counts[codes], offsets)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        pre_tokens, offsets = self._pre_tokenize(texts)
        codes, distinct = factorize(pre_tokens)
        symbols, starts, token_counts = self._merge(distinct)
        lengths = token_counts[codes]
        bounds = lengths_to_offsets(lengths)[offsets]
        return np.insert(
            symbols[ranges(starts[codes], lengths)], bounds[1:], end_id
        ), bounds + np.arange(len(bounds))

    def _merge(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply BPE merges and return the final symbols, with each pre-token's start offset and token count."""
        data, offsets = to_utf8_bytes(pre_tokens)
        # Terminate each sequence with a sentinel that never merges.
        sentinel = self.size
        symbols = np.insert(self.byte_ids[data], offsets[1:], sentinel)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        active = np.arange(len(pre_tokens))
        starts, token_counts = np.zeros((2, len(pre_tokens)), np.int64)
        output_chunks = [np.array(list(self.special_ids.values()), np.int32)]
        output_size = len(self.special_ids)

        while len(active):
            ends = np.flatnonzero(symbols == sentinel) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            target_ranks = np.repeat(min_ranks, lengths)
            is_done = min_ranks == _NO_PAIR
            keep_mask = target_ranks != _NO_PAIR

            output_offsets = output_size + lengths_to_offsets(lengths[is_done])
            starts[active[is_done]], token_counts[active[is_done]] = (
                output_offsets[:-1],
                lengths[is_done] - 1,
            )
            output_chunks.append(symbols[~keep_mask])
            active = active[~is_done]
            output_size = output_offsets[-1]

            if lengths.max() > LONG_SEQUENCE:
                target_ranks = self._lowest_in_stretch(symbols, ranks)
            merge_indices = _without_overlaps(
                np.flatnonzero((ranks == target_ranks) & (ranks != _NO_PAIR))
            )
            symbols[merge_indices] = self.merges[ranks[merge_indices], 2]
            is_new = np.zeros(len(symbols), bool)
            is_new[merge_indices], keep_mask[merge_indices + 1] = True, False
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            new_indices = np.flatnonzero(is_new[keep_indices])
            for left in (new_indices - 1, new_indices):
                ranks[left] = self._ranks(symbols[left], symbols[left + 1])

        for position, special_token in enumerate(self.special_ids):
            if (index := pc.index(pre_tokens, special_token.encode()).as_py()) >= 0:
                starts[index], token_counts[index] = position, 1
        return np.concatenate(output_chunks), starts, token_counts

    def _lowest_in_stretch(self, symbols: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the minimum rank in each symbol's segment. Segments end at boundaries that no merge can cross."""
        is_last = (
            self._joinable_index.get_indexer(
                self._pair_keys(symbols, np.roll(symbols, -1))
            )
            < 0
        )
        ends = np.flatnonzero(is_last) + 1
        lengths = np.diff(ends, prepend=0)
        return np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)

    @cached_property
    def _joinable_index(self) -> pd.Index:
        """Index of adjacent symbol pairs that a merge can join, either directly or as the edges of larger tokens."""
        prefixes, suffixes = (
            [{symbol} for symbol in range(self.size)] for _ in range(2)
        )
        pairs = set()
        for left, right, merged in self.merges.tolist():
            pairs.update(product(suffixes[left], prefixes[right]))
            prefixes[merged] |= prefixes[left]
            suffixes[merged] |= suffixes[right]
        return pd.Index(
            self._pair_keys(*np.array(list(pairs), np.int64).reshape(-1, 2).T)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_index.get_indexer(self._pair_keys(left, right)).astype(
            np.uint32
        )

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.size + 1) + right

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self._pair_keys(self.merges[:, 0], self.merges[:, 1]))

    def _ranks_only_rise(self) -> bool:
        """Check that every merge ranks after the merges that produce its inputs.

        This makes merging all occurrences of a pair at once equivalent to merging them one at a time.
        """
        ranks = np.arange(len(self.merges))
        creation_ranks = np.full(self.size, -1)
        np.maximum.at(creation_ranks, self.merges[:, 2], ranks)
        return bool((creation_ranks[self.merges[:, :2]] < ranks[:, None]).all())

    def _pre_tokenize(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts and the per-text offsets."""
        code_points, offsets = to_code_points(texts)
        special_spans = self._special_spans(texts, offsets)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[offsets], is_boundary[special_spans] = True, True
        is_start = _pre_token_starts(
            code_points, self._classes(code_points), is_boundary
        )
        is_start[
            ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False

        data, byte_offsets = to_utf8_bytes(texts)
        is_split = np.append(data & 0xC0 != 0x80, True)
        is_split[is_split] = is_start
        split_offsets = np.flatnonzero(is_split)
        return to_binary_array(split_offsets, data), np.searchsorted(
            split_offsets, byte_offsets
        )

    def _special_spans(self, texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of special tokens, in code points."""
        spans = []
        if self.special_ids:
            pattern = "|".join(
                map(re.escape, sorted(self.special_ids, key=len, reverse=True))
            )
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                spans += [
                    offsets[row] + np.array(match.span())
                    for match in re.finditer(pattern, texts[row].as_py())
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _classes(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._known_classes.take(code_points)
        unseen = np.flatnonzero(classes == _UNSEEN)
        for code_point in np.unique(code_points[unseen]).tolist():
            self._known_classes[code_point] = _character_class(chr(code_point))
        classes[unseen] = self._known_classes[code_points[unseen]]
        return classes

    @cached_property
    def _known_classes(self) -> np.ndarray:
        classes = np.full(0x110000, _UNSEEN, np.uint8)
        classes[:128] = [_character_class(chr(code_point)) for code_point in range(128)]
        return classes


def _character_class(character: str) -> int:
    """Classify a character with the library's pre-tokenizer, whose Unicode version may differ from Python's."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _pre_token_starts(
    code_points: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token start positions, using a vectorized form of the byte-level split pattern.

    Args:
        is_boundary: mask of positions that the pattern must not look across, including the end of the input.
    """
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]
    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    precedes_word = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_start[:-2] |= precedes_word
    is_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def _without_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, since ``aaa`` can merge the pair ``aa`` only once."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: visible Latin-1 maps to itself, the rest to U+0100 onward."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    ]


def _is_plain_byte_bpe(spec: Mapping) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *[
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ],
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
