"""URL filtering with a bit-parallel wildcard automaton.

All globs are packed into one bit vector, with a bit for each character they must match. Each Shift-And
step (Baeza-Yates and Gonnet, 1992) advances every glob by one byte and is vectorized over a batch of
URLs. There is no backtracking, so matching time is linear in the URL length for any rule set.

A glob must match the entire ``canonical_url``, which is the lowercase bare host followed by the resolved path:

    ``*``  zero or more non-slash characters   ``**``  zero or more characters
    ``?``  one non-slash character             ``\\x``  the literal character ``x``
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.llm.arrays import (
    SLICE_BYTES,
    to_utf8_bytes,
    to_time_major,
    map_texts,
    to_struct_array,
)
from tillage.llm.canonical import TO_LOWER, canonicalize_urls
from tillage.operators.frames import alias_columns

ALLOW, BLOCK = "allow", "block"

# The automaton is sent to every executor and uses 64 bytes per glob byte, so this caps its size at 64 MiB.
MAX_GLOB_BYTES = 2**20

# Longer URLs are matched individually, so a batch does not keep iterating long after its other URLs have finished.
LONG_URL_BYTES = 1024

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_GLOB_PARTS = re.compile(r"\*+|\\?.", re.DOTALL)

_BYTE_VALUES = np.arange(256)
_IN_SEGMENT = _BYTE_VALUES != ord("/")
_IS_CONTINUATION_BYTE = _BYTE_VALUES & 0xC0 == 0x80


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns ``verdict`` to URLs matching any of the ``globs``."""

    name: str
    verdict: str
    globs: Sequence[str]


def build_site_rules(sites: Iterable[tuple[str, str]]) -> list[UrlRule]:
    """Rules from pairs such as ``("block", "example.com/en/")``, the longest first and, if equal, block first.

    Such a rule fits its host and all subdomains, where the path starts with the rule's path.
    """
    rules = []
    for verdict, site in sorted(
        sites, key=lambda pair: (-len(pair[1]), pair[0] != BLOCK)
    ):
        host, slash, path = re.sub(r"[*?\\]", r"\\\g<0>", site).partition("/")
        suffixes = [f"/{path}**"] if slash else ["", "/**"]
        globs = [
            prefix + host.translate(TO_LOWER) + suffix
            for prefix in ("", "*.")
            for suffix in suffixes
        ]
        rules.append(UrlRule(site, verdict, globs))
    return rules


def evaluate_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    otherwise: str = ALLOW,
    as_written: Sequence[UrlRule] = (),
) -> DataFrame:
    """Return each page's ``page_id``, ``host`` and ``path``, with the first matching ``rule`` and its ``verdict``.

    The reported host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII-lowercased.
    Host and path are empty if the URL is null or has no ``://``. If no rule matches, ``rule`` is null and the verdict
    is ``otherwise``. URLs are never truncated. The output has one row per input row, including duplicates and rows
    with a null id, so empty input gives empty output. Other columns are ignored. Does not shuffle.

    Args:
        rules: matched against the canonical URL, so a port, percent-encoding or ``..`` cannot bypass them.
        as_written: rules that take precedence over ``rules`` and are matched against the reported host and path.
    """
    raw, canonical = (
        GlobAutomaton.of([g for rule in rule_set for g in rule.globs])
        for rule_set in (as_written, rules)
    )
    rule_by_glob = [rule for rule in (*as_written, *rules) for _ in rule.globs]
    outcomes = to_struct_array(
        rule=pa.array([*(rule.name for rule in rule_by_glob), None], pa.string()),
        verdict=pa.array(
            [*(rule.verdict for rule in rule_by_glob), otherwise], pa.string()
        ),
    )

    def match_rules(urls: pa.Array) -> pa.StructArray:
        glob_indices = raw.first_matches(urls)
        is_unmatched = glob_indices == len(raw.final_bits)
        glob_indices[is_unmatched] += canonical.first_matches(
            canonicalize_urls(urls.filter(is_unmatched))
        )
        return outcomes.take(glob_indices)

    # Each URL in a slice needs its own state vector, so larger automata require smaller slices.
    slice_bytes = max(1, SLICE_BYTES // max(len(raw.initial), len(canonical.initial)))
    outcome = map_texts(
        F.concat("host", "path"),
        match_rules,
        "rule string, verdict string",
        slice_bytes,
    )
    parsed = pages.select(
        "page_id", *_extract_host_and_path(F.coalesce("url", F.lit("")))
    )
    return parsed.withColumn("outcome", outcome).select(*parsed.columns, "outcome.*")


def _extract_host_and_path(url: Column) -> list[Column]:
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return alias_columns(
        host=F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path=path,
    )


@dataclass(frozen=True)
class GlobAutomaton:
    """Globs compiled into bitmasks stored as arrays of 64-bit words. A set bit marks a matched glob prefix.

    Attributes:
        advances: for each byte, the bits it sets when the preceding bit is set.
        repeats: for each byte, the bits that stay set because a wildcard follows them (self-loops).
        initial: each glob's start bit. No byte advances to it, so state cannot leak in from the previous glob.
        final: each glob's accepting bit.
        final_bits: the indices of the accepting bits.
    """

    advances: np.ndarray
    repeats: np.ndarray
    initial: np.ndarray
    final: np.ndarray
    final_bits: np.ndarray

    @classmethod
    def of(cls, globs: Sequence[str]) -> GlobAutomaton:
        total_bytes = sum(len(glob.encode()) + 1 for glob in globs)
        if total_bytes > MAX_GLOB_BYTES:
            raise ValueError(
                f"the globs hold more than {MAX_GLOB_BYTES} bytes; apply the rules in several parts"
            )
        n_words = total_bytes // 64 + 1
        advances, repeats = np.zeros((2, 256, n_words), np.uint64)
        initial, final = np.zeros((2, n_words), np.uint64)
        bit, final_bits = -1, []

        def set_bit(mask: np.ndarray, *byte_selector: np.ndarray | int) -> None:
            mask[*byte_selector, bit // 64] |= np.uint64(1 << bit % 64)

        for glob in globs:
            bit += 1
            set_bit(initial)
            for part in _GLOB_PARTS.findall(glob):
                if part.startswith("*"):
                    set_bit(repeats, _IN_SEGMENT if part == "*" else _BYTE_VALUES)
                elif part == "?":
                    bit += 1
                    set_bit(advances, _IN_SEGMENT & ~_IS_CONTINUATION_BYTE)
                    set_bit(repeats, _IS_CONTINUATION_BYTE)
                else:
                    for byte in part[-1].encode():
                        bit += 1
                        set_bit(advances, byte)
            set_bit(final)
            final_bits.append(bit)
        return cls(advances, repeats, initial, final, np.array(final_bits, np.int64))

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or the number of globs if none does."""
        is_long = pc.greater(pc.binary_length(texts), LONG_URL_BYTES)
        states = self._run_together(pc.if_else(is_long, "", texts))
        for row in pc.indices_nonzero(is_long).to_pylist():
            states[row] = self._run_alone(texts[row].as_py().encode())

        accepted = states & self.final
        first_word = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(texts)), first_word]
        first_bit = 64 * first_word + np.bitwise_count(~word & (word - np.uint64(1)))
        return np.where(
            word != 0, np.searchsorted(self.final_bits, first_bit), len(self.final_bits)
        )

    def _run_together(self, texts: pa.Array) -> np.ndarray:
        """Run the automaton on a batch of texts and return the final state for each."""
        data, offsets = to_utf8_bytes(texts)
        rows, positions, steps = to_time_major(offsets)
        time_major_bytes = data[positions]
        states = np.tile(self.initial, (len(texts), 1))
        for step in steps:
            step_bytes = time_major_bytes[step]
            state = states[: len(step_bytes)]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state &= self.repeats[step_bytes]
            state |= shifted & self.advances[step_bytes]
        return states[np.argsort(rows)]

    def _run_alone(self, text: bytes) -> np.ndarray:
        """Run the automaton on a single text, with each mask packed into one Python integer."""
        (advances, repeats), state = self._whole_masks, _words_to_int(self.initial)
        for byte in text:
            state = (state << 1) & advances[byte] | state & repeats[byte]
        return np.frombuffer(state.to_bytes(self.initial.nbytes, "little"), "<u8")

    @cached_property
    def _whole_masks(self) -> list[list[int]]:
        return [
            list(map(_words_to_int, masks)) for masks in (self.advances, self.repeats)
        ]


def _words_to_int(words: np.ndarray) -> int:
    return int.from_bytes(words.astype("<u8").tobytes(), "little")
