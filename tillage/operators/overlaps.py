"""Exact set-similarity self-join that avoids pair explosion on high-frequency items (hubs)."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.operators import timelines
from tillage.operators.frames import alias_columns, sum_columns, union_all
from tillage.operators.joins import lookup_join, many_to_many_join
from tillage.operators.scratch import (
    materialize,
    materialize_counted,
    materialize_if_large,
)
from tillage.operators.sizing import HotKeys

# An item in more sets than this is a hub. Non-hub items generate fewer than this many pairs per row.
HUB_SET_THRESHOLD = 32

# Sets with at most this many hubs have few hub pairs, so they are joined to each other on those pairs.
FEW_HUBS = 16

_PAIR_COLUMNS = ["set_a", "set_b"]
_SIZE_COLUMNS = ["size_a", "size_b"]


@dataclass(frozen=True)
class _OverlapThreshold:
    min_shared: int
    min_jaccard: Decimal

    def is_met(self, shared: Column, size_a: Column, size_b: Column) -> Column:
        return (shared >= self.min_shared) & (
            shared >= (size_a + size_b - shared) * self.min_jaccard
        )


def find_overlapping_sets(
    memberships: DataFrame,
    set_col: str,
    item_col: str,
    min_shared: int,
    min_jaccard: float = 0.0,
) -> DataFrame:
    """Find all pairs of sets with at least ``min_shared`` common items and ``min_jaccard`` Jaccard similarity.

    Candidate pairs are generated from shared non-hub items. Hubs generate only the pairs that could
    qualify on hubs alone, and shared hubs are then counted for candidates only. This avoids a cross
    join of each hub's sets without missing any qualifying pair.

    Args:
        memberships: a materialized table of distinct (set, item) rows.

    Returns:
        ``set_a`` < ``set_b``, their sizes ``size_a`` and ``size_b``, and the ``shared`` count.
    """
    threshold = _OverlapThreshold(min_shared, Decimal(str(min_jaccard)))
    rows = memberships.select(*alias_columns(set=F.col(set_col), item=F.col(item_col)))
    sizes = materialize_if_large(rows.groupBy("set").agg(F.count("*").alias("size")))
    hubs, hub_count = materialize_counted(
        rows.groupBy("item").count().filter(F.col("count") > HUB_SET_THRESHOLD)
    )
    if hub_count:
        on_hubs = _get_hub_memberships(rows, hubs, sizes)
        non_hub_rows = materialize(lookup_join(rows, hubs, ["item"], "left_anti"))
        candidates = union_all(
            [
                _find_cooccurrences(non_hub_rows),
                _find_hub_candidates(on_hubs, threshold),
            ]
        )
        pairs = _count_hubs(
            _with_sizes(
                candidates.groupBy(*_PAIR_COLUMNS).agg(*sum_columns("shared")), sizes
            ),
            on_hubs,
        )
    else:
        pair_counts = (
            _find_cooccurrences(rows)
            .groupBy(*_PAIR_COLUMNS)
            .agg(*sum_columns("shared"))
        )
        pairs = _with_sizes(pair_counts.filter(F.col("shared") >= min_shared), sizes)
    return pairs.filter(
        threshold.is_met(F.col("shared"), *map(F.col, _SIZE_COLUMNS))
    ).select(*_PAIR_COLUMNS, *_SIZE_COLUMNS, "shared")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair from ``find_overlapping_sets`` in both orders."""
    swapped = pairs.select("set_b", "set_a", "size_b", "size_a", "shared")
    return pairs.union(swapped)


def _find_cooccurrences(rows: DataFrame) -> DataFrame:
    """Return one row per set pair and shared item. The input must not contain hubs."""
    left, right = (rows.toDF(name, "item") for name in _PAIR_COLUMNS)
    return (
        left.join(right, "item")
        .filter("set_a < set_b")
        .select(*_PAIR_COLUMNS, F.lit(1).alias("shared"))
    )


def _with_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    pairs = materialize(pairs)
    hot_keys = HotKeys(pairs)
    for set_col, size_col in zip(_PAIR_COLUMNS, _SIZE_COLUMNS):
        pairs = lookup_join(
            pairs, sizes.toDF(set_col, size_col), [set_col], hot_keys=hot_keys
        )
    return pairs


def _get_hub_memberships(
    rows: DataFrame, hubs: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return each set's hubs with the set ``size``, hub count (``hubs``) and rank (``place``), most frequent first."""
    on_hubs = lookup_join(
        rows, hubs.select("item", (-F.col("count")).alias("rarity")), ["item"], "inner"
    )
    on_hubs = materialize_if_large(
        lookup_join(on_hubs, sizes, ["set"], hot_keys=HotKeys(rows))
    )
    measures = {
        "place": timelines.position(),
        "hubs": timelines.overall(F.sum, F.lit(1)),
    }
    ranked = timelines.with_window_measures(
        on_hubs, ["set"], ["rarity", "item"], **measures
    )
    return materialize(ranked.select("item", "set", "size", *measures))


def _find_hub_candidates(on_hubs: DataFrame, threshold: _OverlapThreshold) -> DataFrame:
    """Find pairs that could qualify on hubs alone, using prefix and positional filtering (Xiao et al., 2008).

    The rank of two sets' rarest common hub is an upper bound on the hubs they share. This bound must meet
    the threshold for the smaller set against one of equal size, and for the larger set against a subset.

    When ``min_shared`` is at least 2, sets with few hubs are paired with each other only if they share two hubs.
    """
    rank = F.col("place")
    size = F.col("size")
    item = F.col("item")

    def generate_pairs(
        rows: DataFrame, keys: list[str], condition: Column
    ) -> DataFrame:
        def build_join_side(suffix: str, could_qualify: Column) -> DataFrame:
            suffixed_cols = [
                F.col(name).alias(f"{name}_{suffix}")
                for name in ("set", "size", "place", "is_few")
            ]
            return rows.filter(could_qualify).select(*keys, *suffixed_cols)

        smaller = build_join_side("a", threshold.is_met(rank, size, size))
        larger = build_join_side("b", threshold.is_met(rank, size, rank))
        is_ordered = F.expr("size_a < size_b OR size_a = size_b AND set_a < set_b")
        could_qualify = threshold.is_met(
            F.least("place_a", "place_b"), *map(F.col, _SIZE_COLUMNS)
        )
        joined = lookup_join(
            larger,
            smaller,
            keys,
            "inner",
            condition=is_ordered & could_qualify & condition,
        )
        return joined.select(
            *alias_columns(
                set_a=F.least(*_PAIR_COLUMNS), set_b=F.greatest(*_PAIR_COLUMNS)
            )
        )

    on_hubs = on_hubs.withColumn(
        "is_few", (F.col("hubs") <= FEW_HUBS) & F.lit(threshold.min_shared > 1)
    )
    few_hub_rows = on_hubs.filter("is_few")
    other_hubs = few_hub_rows.select(
        "set", *alias_columns(wider_item=item, wider_place=rank)
    )
    hub_pairs = materialize(
        few_hub_rows.join(other_hubs, "set").filter("wider_place < place")
    )
    return union_all(
        [
            generate_pairs(hub_pairs, ["item", "wider_item"], F.lit(True)),
            generate_pairs(on_hubs, ["item"], F.expr("NOT is_few_a")),
            generate_pairs(on_hubs, ["item"], F.expr("is_few_a AND NOT is_few_b")),
        ]
    )


def _count_hubs(candidates: DataFrame, on_hubs: DataFrame) -> DataFrame:
    """Add each pair's common hub count to ``shared`` by looking up the smaller set's hubs in the larger set."""
    candidates = materialize(candidates)
    memberships = on_hubs.select("set", "item")
    a_is_smaller = F.col("size_a") <= F.col("size_b")
    smaller = F.when(a_is_smaller, F.col("set_a")).otherwise(F.col("set_b"))
    larger = F.when(a_is_smaller, F.col("set_b")).otherwise(F.col("set_a"))
    probes = many_to_many_join(
        candidates.select(*_PAIR_COLUMNS, *alias_columns(set=smaller, partner=larger)),
        memberships,
        ["set"],
    )
    probes = materialize(
        probes.select(*_PAIR_COLUMNS, F.col("partner").alias("set"), "item")
    )
    shared_hubs = lookup_join(probes, memberships, ["set", "item"], "left_semi")
    pair_counts = candidates.join(
        shared_hubs.groupBy(*_PAIR_COLUMNS).count(), _PAIR_COLUMNS, "left"
    )
    return pair_counts.withColumn("shared", F.col("shared") + F.zeroifnull("count"))
