"""Skew-aware equi-joins between large tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.operators.frames import union_all
from tillage.operators.scratch import materialize, materialize_if_large
from tillage.operators.sizing import HotKeys, is_broadcastable, is_stored
from tillage.operators.uuids import with_packed_uuids

_SALT, _RANGE = "_salt", "_range"
_LEFT_ONLY_JOIN_TYPES = ("left_semi", "left_anti")

# Bloom filter size, in 64-bit words. At the maximum size, extra keys only raise the false positive rate.
MAX_FILTER_WORDS = 2**20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    condition: Column | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, without sending a hot key to a single task.

    A lookup within the session's broadcast threshold is broadcast. Spark greatly overestimates derived
    tables, so a lookup that appears large is materialized and measured first. If it is still too large,
    the hot keys of ``rows`` are salted and only their lookup rows are replicated. These steps are
    skipped when ``rows`` is small.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        null_safe: whether null keys match each other.
        condition: an additional join predicate.
        hot_keys: the hot keys of ``rows``, if already known or cheaper to sample from another table.
    """
    if how not in ("inner", "left", *_LEFT_ONLY_JOIN_TYPES):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    join = partial(equi_join, how=how, null_safe=null_safe, condition=condition)
    if not is_broadcastable(lookup):
        if is_broadcastable(rows):
            return join(rows, lookup, keys)
        lookup = materialize_if_large(lookup)
    if is_broadcastable(lookup):
        return join(rows, F.broadcast(lookup), keys)
    num_salts = (hot_keys or HotKeys(rows)).ways(*keys)
    if num_salts is None:
        return join(rows, lookup, keys)
    salted = rows.withColumn(
        _SALT,
        F.when(num_salts > 1, F.pmod(_deterministic_salt(rows), num_salts)).otherwise(
            0
        ),
    )
    replicated = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join(salted, replicated, [*keys, _SALT]).drop(_SALT)


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Run a ``lookup_join`` where few rows match. Rows rejected by a Bloom filter are rescanned but not shuffled."""
    lookup = materialize_if_large(lookup)
    if is_broadcastable(lookup) or is_broadcastable(rows):
        return lookup_join(rows, lookup, keys, how, null_safe)
    candidates, unmatched = split_by_bloom_filter(rows, lookup, keys)
    joined = lookup_join(
        candidates, lookup, keys, how, null_safe, hot_keys=HotKeys(rows)
    )
    return union_all([joined, unmatched]) if how in ("left", "left_anti") else joined


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches against ``lookup``.

    ``lookup`` is scanned twice, and key types must match on both sides. Null is treated as a regular key.
    """
    key_hash = F.xxhash64(*keys)
    num_words = min(MAX_FILTER_WORDS, lookup.count() // _KEYS_PER_WORD + 1)
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions],
    )
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    bloom_filter = materialize(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).drop("_word", "_bits"), probed.filter(
        ~may_match
    ).drop("_word", "_bits")


def range_partitioned_join(
    rows: DataFrame, lookup: DataFrame, key: str, boundaries: Sequence[str]
) -> DataFrame:
    """Left join on a string key, with one partition per range defined by the ascending ``boundaries``.

    The result is clustered by key without a second shuffle. A key equal to one or more boundaries is
    distributed across the adjacent ranges. Each task holds its range of ``lookup`` in memory.
    """
    key_value = F.coalesce(key, F.lit(""))

    def bisect_boundaries(
        is_after: Callable[[str], Column], low: int = 0, high: int = len(boundaries)
    ) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        upper = bisect_boundaries(is_after, middle + 1, high)
        lower = bisect_boundaries(is_after, low, middle)
        return F.when(is_after(boundaries[middle]), upper).otherwise(lower)

    def partition_by_range(df: DataFrame) -> DataFrame:
        return df.repartitionById(len(boundaries) + 1, F.col(_RANGE))

    first = bisect_boundaries(lambda bound: key_value > bound)
    last = bisect_boundaries(lambda bound: key_value >= bound)
    bounded = rows.withColumns(
        {"_first": first, "_last": last, _SALT: _deterministic_salt(rows)}
    )
    bucketed = bounded.select(
        *rows.columns,
        F.expr(f"_first + pmod({_SALT}, _last - _first + 1)").alias(_RANGE),
    )
    replicated = lookup.withColumn(_RANGE, F.explode(F.sequence(first, last)))
    joined = equi_join(
        with_packed_uuids(bucketed, partition_by_range),
        partition_by_range(replicated).hint("shuffle_hash"),
        [_RANGE, key],
    )
    return joined.drop(_RANGE)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Left join two tables that may have hot keys on either side.

    The join sides are swapped for keys that are hot in ``right``, so those rows are also distributed across tasks.
    """
    right = materialize_if_large(right)
    num_salts = None if is_broadcastable(right) else HotKeys(right).ways(*keys)
    if num_salts is None:
        return lookup_join(left, right, keys, condition=condition)
    regular_joined = lookup_join(
        left.filter(num_salts == 1),
        right.filter(num_salts == 1),
        keys,
        condition=condition,
    )
    hot_left = materialize(left.filter(num_salts > 1))
    hot_joined = lookup_join(
        right.filter(num_salts > 1), hot_left, keys, "inner", condition=condition
    )
    matched_left = hot_joined.select(*left.columns).distinct()
    return union_all(
        [
            regular_joined,
            hot_joined,
            lookup_join(
                hot_left, matched_left, left.columns, "left_anti", null_safe=True
            ),
        ]
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Run an inner or left (outer, semi, anti) join on same-named columns, keeping the left key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    predicates = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(right.withColumnsRenamed(aliases), predicates, how)
    return joined if how in _LEFT_ONLY_JOIN_TYPES else joined.drop(*aliases.values())


def _deterministic_salt(rows: DataFrame) -> Column:
    """Return a per-row salt that is stable across task retries, so a shuffle cannot lose or duplicate rows.

    Rows read directly from files have a stable order and are salted by position. Other rows are hashed
    by value, excluding double columns because floating-point sums can differ between attempts.
    """
    if is_stored(rows, or_filtered=True):
        return F.hash(F.monotonically_increasing_id())
    stable_cols = [name for name, data_type in rows.dtypes if "double" not in data_type]
    return F.hash(F.spark_partition_id(), *stable_cols)
