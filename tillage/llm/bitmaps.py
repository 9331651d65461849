"""Bitmap filters that drop non-matching rows before a join shuffles them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.llm.arrays import to_list_array

BITS_PER_KEY = 32

# Cap the bitmap sent to each executor at 32 MiB. Extra keys only raise the false positive rate.
MAX_WORDS = 2**22


def build_membership_filter(df: DataFrame, key: Column | str) -> Column:
    """Build a Bloom-style predicate that matches every ``key`` value in ``df``, with few false positives.

    With more keys than bits most rows would pass, so this returns a literal true, which the optimiser removes.
    """
    num_keys = df.count()
    if num_keys > 64 * MAX_WORDS:
        return F.lit(True)
    num_words = min(MAX_WORDS, 1 + num_keys * BITS_PER_KEY // 64)
    word_index = F.pmod(F.xxhash64(key), num_words).cast("int")
    bit_index = F.pmod(F.hash(key), 64)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    nonzero_words = df.groupBy(word_index).agg(F.bit_or(mask)).toArrow()
    words = np.zeros(num_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    bitmap = df.sparkSession.createDataFrame(
        pa.table({"words": to_list_array(np.array([0, num_words]), words)})
    )
    return F.getbit(F.get(bitmap.scalar(), word_index), bit_index) == 1
