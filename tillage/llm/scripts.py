"""Unicode script lookup and segmentation of text into single-script letter runs."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillage.llm.arrays import to_code_points, lengths_to_offsets

# Unicode blocks of the most common scripts. All other letters map to ``OTHER_SCRIPT``.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x0870, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

NO_LETTER = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_MARK = 255


@cache
def script_table() -> np.ndarray:
    """Build a lookup table from code point to script id, numbering ``SCRIPT_RANGES`` from 1."""
    categories = np.frombuffer(
        "".join(unicodedata.category(chr(cp))[0] for cp in range(0x110000)).encode(),
        "S1",
    )
    table = np.full(len(categories), OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    table[categories != b"L"] = NO_LETTER
    table[categories == b"M"] = _MARK
    return table


@dataclass(frozen=True)
class LetterRuns:
    """The words in a batch of texts, defined as runs of same-script letters and their combining marks.

    Attributes:
        letters: lowercased code points of all runs, as a ragged array indexed by ``letter_offsets``.
        scripts: script id of each run.
        starts: start position of each run within its text, in code points.
        offsets: index of each text's first run.
    """

    letters: np.ndarray
    letter_offsets: np.ndarray
    scripts: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, script_lookup: np.ndarray) -> LetterRuns:
        code_points, text_offsets = to_code_points(pc.utf8_lower(texts))
        # Pad each text with a space on both sides so runs cannot cross text boundaries.
        code_points = np.insert(code_points, text_offsets, ord(" "))
        text_offsets = text_offsets + np.arange(len(text_offsets)) + 1
        scripts = script_lookup.take(code_points)
        if (is_mark := scripts == _MARK).any():
            scripts = scripts[
                np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(code_points))))
            ]
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        run_indices = np.flatnonzero(scripts[boundaries] != NO_LETTER)
        starts = boundaries[run_indices]
        ends = boundaries[run_indices + 1]
        offsets = np.searchsorted(starts, text_offsets)
        relative_starts = starts - np.repeat(text_offsets[:-1], np.diff(offsets))
        return cls(
            code_points[scripts != NO_LETTER],
            lengths_to_offsets(ends - starts),
            scripts[starts],
            relative_starts,
            offsets,
        )
