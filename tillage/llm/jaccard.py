"""Exact Jaccard similarity self-join on word shingles, using set-relation skipping.

1. Collapse documents with identical sets into one *node*. Prune nodes with too many unshared shingles to match.
2. Count the shingles of the remaining nodes and order them globally, rarest first.
3. Cluster highly similar nodes into families and delta-encode each node against its family's *anchor*. Split
   each family into *units* according to whether the nodes match the anchor.
4. Build an inverted index of unit prefixes. Probe each posting list with block skipping to get candidate unit pairs.
5. For each candidate pair, intersect the anchors and derive the overlaps of all their nodes from that result.

Steps 1 to 3 are only optimizations: any choice of families produces the same matches. There is no capping or
sampling, so the result is exact except for hash collisions.

When computing groups, duplicates and near-duplicates that match their anchor take linear time. Family members that
do not match the anchor are compared with the other members that could have matches the anchor lacks. These
comparisons are split into tiles and distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.llm.arrays import spanning_forest_edges
from tillage.llm.bitmaps import build_membership_filter
from tillage.llm.set_relations import (
    DeltaEncodedSets,
    JaccardThreshold,
    probe_posting_list,
)
from tillage.llm.shingles import HASH_BITS, shingle_set, shingle_summary
from tillage.llm.storage import workspace
from tillage.llm.tiles import split_into_tiles, iter_tile_pairs, pair_tiles
from tillage.operators.frames import alias_columns
from tillage.operators.graphs import connected_components
from tillage.operators.joins import lookup_join
from tillage.operators.scratch import materialize, release
from tillage.operators.sizing import HotKeys

# Extra fraction of each set to probe for unshared shingles, beyond the fraction a matching set may lack.
PROBE_MARGIN = 0.15

# Longer posting lists are split into chunks of about this size, which are probed pairwise.
LIST_ENTRIES = 512

# Tile capacity, in nodes and in delta (added or removed) shingles.
TILE_NODES, TILE_CHANGES = 256, 2**15

# A unit id encodes its anchor and kind. Two nodes in a _DISTANT unit cannot match each other.
_LINKED, _LOOSE, _DISTANT = range(3)
_NUM_UNIT_KINDS = 3

_EDGES_SCHEMA = "node_a bigint, node_b bigint"


def find_similarity_groups(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its connected component).

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``similarity``. Texts are not truncated. A text shorter than ``width`` words is a single shingle. A text that is
    null or has no words has an empty set and matches nothing. Each input row produces one output row based on its
    own text, even if its id is duplicated. Null ids sort last. Empty input produces empty output. Other columns
    are ignored.
    """
    with workspace(docs.sparkSession) as scope:
        grouped = _SimilarityJoin.of(docs, width, similarity).grouped_rows()
        return scope.keep(
            grouped.select(
                "doc_id",
                *alias_columns(
                    n_shingles=F.col("size"), component_id=F.col("head.doc_id")
                ),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_similarity_groups``, with all columns unchanged.

    Rows with the same id and text are deduplicated, even if they have no words. If their other columns differ,
    an arbitrary one is kept. Rows that the bitmap filter rules out as duplicates bypass the shuffle.
    """
    with workspace(docs.sparkSession) as scope:
        grouped = _SimilarityJoin.of(docs, width, similarity).grouped_rows()
        keys = grouped.groupBy("row_key").agg(
            *alias_columns(
                n=F.count("*"), stays=F.expr("bool_or(row_key = head.row_key)")
            )
        )
        duplicate_keys = scope.keep(keys.filter("n > 1 OR NOT stays").drop("n"))
    rows = docs.select(_row_key(), F.struct("*").alias("row"))
    is_candidate = build_membership_filter(duplicate_keys, "row_key")
    deduplicated = (
        rows.filter(is_candidate)
        .dropDuplicates(["row_key"])
        .join(duplicate_keys.filter("NOT stays"), "row_key", "anti")
    )
    return rows.filter(~is_candidate).union(deduplicated).select("row.*")


def find_similar_pairs(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs underlying ``find_similarity_groups``, with one representative per distinct set.

    Returns:
        Two DataFrames: pairs of representatives (``id_a`` <= ``id_b``) with their ``jaccard`` similarity, and a mapping
        from ``doc_id`` to ``representative_id`` (the smallest id with the same non-empty set, otherwise its own id).
    """
    with workspace(docs.sparkSession) as scope:
        join = _SimilarityJoin.of(docs, width, similarity)
        pairs = edges = materialize(join.links(every_link=True))
        for side in "ab":
            ids = join.nodes.select("node", "head.doc_id").toDF(f"node_{side}", side)
            pairs = lookup_join(
                pairs, ids, [f"node_{side}"], "inner", hot_keys=HotKeys(edges)
            )
        sorted_ids = F.array_sort(F.array("a", "b"))
        members = join.with_heads(join.nodes).select(
            "doc_id", F.col("head.doc_id").alias("representative_id")
        )
        return scope.keep(
            pairs.select(
                *alias_columns(id_a=sorted_ids[0], id_b=sorted_ids[1]), "jaccard"
            )
        ), scope.keep(members)


@dataclass(frozen=True)
class _SimilarityJoin:
    """Intermediate state of a similarity self-join.

    Attributes:
        rows: each document's ``doc_id``, ``row_key`` and shingle summary.
        nodes: each distinct non-empty set's ``node`` id, ``fingerprint``, ``size`` and representative row (``head``).
    """

    docs: DataFrame
    rows: DataFrame
    nodes: DataFrame
    width: int
    threshold: JaccardThreshold

    @classmethod
    def of(cls, docs: DataFrame, width: int, similarity: float) -> _SimilarityJoin:
        threshold = JaccardThreshold.at(similarity)
        summary = shingle_summary("text", width, threshold.slack + PROBE_MARGIN).alias(
            "summary"
        )
        rows = materialize(
            docs.select("doc_id", _row_key(), summary).select(
                "doc_id", "row_key", "summary.*"
            )
        )
        sets = (
            rows.filter("size > 0")
            .groupBy("fingerprint", "size")
            .agg(F.min(_dedup_order()).alias("head"))
        )
        return cls(
            docs,
            rows,
            materialize(sets.withColumn("node", F.monotonically_increasing_id())),
            width,
            threshold,
        )

    def grouped_rows(self) -> DataFrame:
        """Return ``rows`` with each group's representative row added as ``head``."""
        components = materialize(connected_components(self.links(every_link=False)))
        members = lookup_join(self.nodes, components, ["node"]).withColumn(
            "component", F.coalesce("component", "node")
        )
        members = materialize(members)
        representatives = members.groupBy("component").agg(F.min("head").alias("head"))
        return self.with_heads(
            lookup_join(members.drop("head"), representatives, ["component"], "inner")
        )

    def with_heads(self, nodes: DataFrame) -> DataFrame:
        joined = lookup_join(
            self.rows.drop("probes"),
            nodes.select("fingerprint", "head"),
            ["fingerprint"],
        )
        return joined.withColumn("head", F.coalesce("head", _dedup_order()))

    def links(self, every_link: bool) -> DataFrame:
        """Return edges (``node_a``, ``node_b``): all of them with their ``jaccard``, or only enough to connect each group."""
        sets = _rank_shingles(self._open_sets(), self.threshold)
        deltas = materialize(_diff_against_anchors(sets, self.threshold))
        matches_anchor = F.col("unit") % _NUM_UNIT_KINDS == _LINKED
        members = (
            deltas
            if every_link
            else deltas.filter(~(matches_anchor & F.col("is_covered")))
        )
        kinds = [_LINKED, _LOOSE] if every_link else [_LOOSE]
        self_join_units = (
            members.filter((F.col("unit") % _NUM_UNIT_KINDS).isin(kinds))
            .groupBy("unit")
            .count()
            .filter("count > 1")
        )
        unit_pairs = materialize(
            _find_candidate_pairs(members, self.threshold).union(
                self_join_units.select("unit", "unit")
            )
        )
        edges = _verify_candidate_pairs(
            members, sets, unit_pairs, self.threshold, every_link
        )
        if every_link:
            return edges
        return edges.union(deltas.filter(matches_anchor).select("node", _anchor_node()))

    def _open_sets(self) -> DataFrame:
        """Return the ``shingles`` of candidate nodes, pruning those with too many unshared probes to have a match."""
        set_hash = F.xxhash64("fingerprint").alias("holder")
        probes = self.rows.select(set_hash, "probes").select(
            "holder", F.explode("probes").alias("probe")
        )
        probe_owners = probes.groupBy("probe").agg(
            *alias_columns(holder=F.min("holder"), last=F.max("holder"))
        )
        unshared_counts = probe_owners.filter("holder = last").groupBy("holder").count()
        size = F.col("size")
        max_overlap = F.col("size") - F.zeroifnull("count")
        stats = self.nodes.select("node", "size", "head.row_key", set_hash).join(
            unshared_counts, "holder", "left"
        )
        candidates = materialize(
            stats.filter(self.threshold.is_met(max_overlap, size, max_overlap)).select(
                "row_key", "node", "size"
            )
        )

        keyed_docs = self.docs.select(_row_key(), "text").filter(
            build_membership_filter(candidates, "row_key")
        )
        texts = lookup_join(
            keyed_docs, candidates, ["row_key"], "inner", hot_keys=HotKeys(self.rows)
        )
        shingles = shingle_set("text", self.width).alias("shingles")
        return materialize(
            texts.dropDuplicates(["row_key"]).select("node", "size", shingles)
        )


def _row_key() -> Column:
    """Hash the id and text into a key that distinguishes rows even when ids are null or duplicated."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat_ws(":", doc_id, "text"))).alias("row_key")


def _dedup_order() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "row_key")


def _anchor_node() -> Column:
    return F.expr(f"unit DIV {_NUM_UNIT_KINDS}")


def _rank_shingles(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Reduce each set to its shared ``shingles`` in global order and a count of its unshared shingles (``own``).

    Each shingle's frequency bucket is stored in the bits above its hash, so a numeric sort gives the global order.
    Unshared shingles would sort first, and can be dropped because they never contribute to an overlap.
    """
    exploded = sets.select("node", F.explode("shingles").alias("hash"))
    frequency = F.shiftleft(F.floor(F.log2("count")), HASH_BITS).alias("frequency")
    shared = materialize(
        exploded.groupBy("hash").count().filter("count > 1").select("hash", frequency)
    )
    shingles = F.sort_array(F.collect_list(F.col("frequency") + F.col("hash"))).alias(
        "shingles"
    )
    ranked = (
        lookup_join(exploded, shared, ["hash"], "inner").groupBy("node").agg(shingles)
    )
    size = F.col("size")
    max_overlap = F.size("shingles").cast("bigint")
    ranked = ranked.join(sets.select("node", "size"), "node").filter(
        threshold.is_met(max_overlap, size, max_overlap)
    )
    ranked = materialize(ranked.withColumn("own", size - max_overlap))
    release(sets, shared)
    return ranked


def _diff_against_anchors(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return each node's ``unit``, ``prefix``, and the shingles ``added`` and ``removed`` relative to its anchor.

    Near-duplicates share most of their shingles, and these are more frequent than their edits but rarer than
    boilerplate. The family key is therefore the minimum hash in a frequency bucket well past the prefix. The anchor
    is the member with the fewest unshared shingles. A node too different from that anchor becomes its own anchor.

    ``is_covered`` marks nodes that add so few shingles that anything matching them must also match their anchor.
    """
    size = F.col("size")
    shingles = F.col("shingles")
    num_unshared = F.col("own")
    pivot = F.get(
        shingles,
        F.greatest(
            F.floor(size * min(2 * threshold.slack, 0.5)) - num_unshared, F.lit(0)
        ).cast("int"),
    )
    sets = sets.withColumn(
        "floor", F.shiftleft(F.shiftright(pivot, HASH_BITS), HASH_BITS)
    )
    sets = sets.withColumn(
        "family", F.filter(shingles, lambda shingle: shingle >= F.col("floor"))[0]
    )
    anchors = sets.groupBy("family").agg(
        F.min(F.struct("own", "node", "size", "shingles")).alias("anchor")
    )
    anchor = F.col("anchor")
    deltas = lookup_join(sets, anchors, ["family"], "inner").withColumns(
        {
            "added": F.array_except(shingles, anchor.shingles),
            "removed": F.array_except(anchor.shingles, shingles),
        }
    )

    use_delta = (F.col("node") != anchor.node) & (
        2 * (F.size("added") + F.size("removed")) <= size
    )
    max_gain = F.size("added").cast("bigint") * (threshold.of + threshold.shared)
    is_covered = use_delta & (max_gain <= (size - anchor["size"]) * threshold.shared)
    kind = (
        F.when(
            threshold.is_met(
                size - num_unshared - F.size("added"), size, anchor["size"]
            ),
            _LINKED,
        )
        .when(threshold.is_met(size - num_unshared, size, size) & ~is_covered, _LOOSE)
        .otherwise(_DISTANT)
    )
    prefix_length = F.expr(
        f"size * {threshold.of - threshold.shared} DIV {threshold.of} + 1"
    )
    return deltas.select(
        F.when(use_delta, anchor.node * _NUM_UNIT_KINDS + kind)
        .otherwise(F.col("node") * _NUM_UNIT_KINDS + _LINKED)
        .alias("unit"),
        "node",
        "size",
        "own",
        is_covered.alias("is_covered"),
        F.slice(shingles, 1, (prefix_length - num_unshared).cast("int")).alias(
            "prefix"
        ),
        *[
            F.when(use_delta, F.col(name)).otherwise(F.array()).alias(name)
            for name in ("added", "removed")
        ],
    )


def _find_candidate_pairs(members: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return pairs of distinct units (``unit_a``, ``unit_b``) whose nodes may match."""
    postings = members.select(
        "unit", "size", "own", F.posexplode("prefix").alias("place", "shingle")
    )
    entries = postings.groupBy("shingle", "size", "unit").agg(
        F.min(F.col("own") + F.col("place")).alias("position")
    )
    entries = materialize(entries)
    posting_stats = entries.groupBy("shingle").agg(
        *alias_columns(
            parts=F.ceil(F.count("*") / LIST_ENTRIES),
            is_mixed=F.min("unit") < F.max("unit"),
        )
    )
    chunk = F.pmod(F.xxhash64("unit", "size"), "parts")
    other_chunk = F.col("other_part")
    chunk_pairs = (
        lookup_join(entries, posting_stats.filter("is_mixed"), ["shingle"], "inner")
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("shingle", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk))
        .agg(
            F.sort_array(F.collect_list(F.array("size", "position", "unit"))).alias(
                "entries"
            )
        )
    )

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = set()
            for row_number, entries in enumerate(batch["entries"], 1):
                pairs.update(
                    probe_posting_list(
                        entries.values.flatten().to_numpy().reshape(-1, 3).tolist(),
                        threshold,
                    )
                )
                if pairs and (len(pairs) > LIST_ENTRIES**2 or row_number == len(batch)):
                    yield pa.record_batch(
                        list(map(list, zip(*pairs))), ["unit_a", "unit_b"]
                    )
                    pairs = set()

    return (
        chunk_pairs.select("entries")
        .mapInArrow(probe_partition, "unit_a bigint, unit_b bigint")
        .distinct()
    )


def _verify_candidate_pairs(
    members: DataFrame,
    sets: DataFrame,
    unit_pairs: DataFrame,
    threshold: JaccardThreshold,
    every_link: bool,
) -> DataFrame:
    candidate_units = unit_pairs.select(
        F.explode(F.array("unit_a", "unit_b")).alias("unit")
    ).distinct()
    candidate_nodes = materialize(
        lookup_join(
            members.drop("own", "is_covered", "prefix"),
            candidate_units,
            ["unit"],
            "left_semi",
        )
    )
    tile_fraction = F.least(
        F.lit(1.0),
        1 / TILE_NODES + (F.size("added") + F.size("removed")) / TILE_CHANGES,
    )
    tiles = materialize(
        split_into_tiles(candidate_nodes, tile_fraction).withColumn(
            "node", _anchor_node()
        )
    )
    tiles = lookup_join(
        tiles, sets.select("node", F.col("shingles").alias("anchor")), ["node"], "inner"
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_a, tile_b, is_same_tile in (
            pair for batch in batches for pair in iter_tile_pairs(batch)
        ):
            a = DeltaEncodedSets.of(tile_a)
            b = DeltaEncodedSets.of(tile_b)
            overlaps = a.overlaps(b)
            is_match = threshold.is_met(overlaps, a.sizes[:, None], b.sizes)
            left, right = np.nonzero(np.triu(is_match, 1) if is_same_tile else is_match)
            if len(left) and every_link:
                jaccard = overlaps[left, right] / (
                    a.sizes[left] + b.sizes[right] - overlaps[left, right]
                )
                yield pa.record_batch(
                    [a.nodes[left], b.nodes[right], jaccard],
                    ["node_a", "node_b", "jaccard"],
                )
            elif len(left):
                endpoints = spanning_forest_edges(
                    np.concatenate([a.nodes, b.nodes]), left, len(a.nodes) + right
                )
                yield pa.record_batch(list(endpoints), ["node_a", "node_b"])

    return pair_tiles(tiles, unit_pairs).mapInArrow(
        compare_tiles,
        f"{_EDGES_SCHEMA}, jaccard double" if every_link else _EDGES_SCHEMA,
    )
