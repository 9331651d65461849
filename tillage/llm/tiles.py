"""Tiled pairwise comparison of arbitrarily large groups.

The members of a group (a *unit*) are hash-partitioned into *tiles* of bounded size, one row per tile. A task
compares two tiles as matrices, which avoids loading a whole unit or producing a row for each pair of members.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.operators.joins import lookup_join
from tillage.operators.scratch import materialize
from tillage.operators.sizing import HotKeys


def split_into_tiles(members: DataFrame, tile_fraction: Column) -> DataFrame:
    """Return one row per ``unit`` and ``tile``, with the other columns collected into a ``members`` array.

    Args:
        members: a materialized DataFrame with a ``unit`` and a unique ``node`` in each row.
        tile_fraction: the fraction of a tile's capacity that each member uses.
    """
    counts = members.groupBy("unit").agg(
        F.ceil(F.sum(tile_fraction.cast("decimal(20,9)"))).cast("int").alias("tiles")
    )
    member = F.struct(*[name for name in members.columns if name != "unit"])
    return (
        lookup_join(members, counts.filter("tiles > 1"), ["unit"])
        .groupBy(
            "unit", F.zeroifnull(F.pmod(F.xxhash64("node"), "tiles")).alias("tile")
        )
        .agg(F.collect_list(member).alias("members"))
    )


def pair_tiles(tiles: DataFrame, unit_pairs: DataFrame) -> DataFrame:
    """Expand each ``unit_a`` and ``unit_b`` pair into all pairs of their tiles, as structs ``a`` and ``b``.

    For a unit paired with itself, each unordered tile pair appears once, including each tile paired with itself.
    """
    tiles = materialize(tiles)
    last_tiles = tiles.filter("tile > 0").groupBy("unit").agg(F.max("tile"))
    pairs = unit_pairs
    for side in "ab":
        pairs = lookup_join(
            pairs, last_tiles.toDF(f"unit_{side}", "last"), [f"unit_{side}"]
        )
        pairs = pairs.withColumn(
            f"tile_{side}", F.explode(F.sequence(F.lit(0), F.zeroifnull("last")))
        ).drop("last")
        pairs = pairs.repartition(*pairs.columns)
    pairs = materialize(pairs.filter("unit_a != unit_b OR tile_a <= tile_b"))
    hot_keys = HotKeys(pairs)
    for side in "ab":
        join_keys = [f"unit_{side}", f"tile_{side}"]
        contents = tiles.select("unit", "tile", F.struct("*")).toDF(*join_keys, side)
        pairs = lookup_join(pairs, contents, join_keys, "inner", hot_keys=hot_keys)
    return pairs.select(
        "a", "b", F.expr("unit_a = unit_b AND tile_a = tile_b").alias("is_same")
    )


def iter_tile_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.StructScalar, pa.StructScalar, bool]]:
    """Iterate over a batch of ``pair_tiles`` rows, yielding both tiles and whether they are the same tile."""
    return zip(batch["a"], batch["b"], batch["is_same"].to_pylist())
