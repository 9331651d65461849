"""Word tokenization and counting, splitting on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillage.llm.arrays import factorize, lengths_to_offsets, row_sums

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count words in the JVM, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("bigint")


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, stored as a ragged array of ``codes`` that index a shared ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts)
        codes, vocabulary = factorize(tokens.values)
        # Leading or trailing whitespace produces an empty token.
        is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
        return cls(
            codes[is_word],
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
            vocabulary,
        )

    def total(self, values: pa.Array) -> np.ndarray:
        """Sum ``values`` (one number or flag per vocabulary entry) over the words of each text."""
        return row_sums(values.to_numpy(zero_copy_only=False)[self.codes], self.offsets)
