"""Near-duplicate detection for embeddings using multi-pass sorted LSH (based on Charikar, 2002).

Identical vectors are collapsed into one *node*. Each pass sorts the nodes by an LSH key of concatenated
random-hyperplane bits and compares them within a sliding window. Pairs as similar as two near-duplicates of the same
original are merged into candidate *groups*, so a large cluster is found even if few members are compared with the
original.

The estimate of the number of passes assumes that all nodes in a *bucket* (same key prefix) are compared. Buckets
larger than the window are therefore compared exhaustively, and their edges also merge groups.

The edges within each group are then computed exactly, one pair of tiles at a time, and only these edges define the
final components. Vectors within half the threshold angle of their group's centroid all match each other and are
counted without pairwise comparison, so a tight cluster of any size takes linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.llm.arrays import spanning_forest_edges
from tillage.llm.projections import (
    KEY_BITS,
    iter_overlapping_batches,
    compute_lsh_keys,
    normalize_vectors,
    find_window_edges,
)
from tillage.llm.storage import workspace
from tillage.llm.tiles import split_into_tiles, iter_tile_pairs, pair_tiles
from tillage.operators.frames import alias_columns, sum_columns, union_all
from tillage.operators.graphs import connected_components
from tillage.operators.joins import lookup_join
from tillage.operators.scratch import materialize, materialize_counted
from tillage.operators.sizing import HotKeys

# Number of passes sorted in one shuffle. Each pass writes a full copy of the vectors to disk.
PASSES_PER_BATCH = 3

# Real embeddings are clustered, so assume a pair needs this many more matching bits than uniform vectors would.
EXTRA_BUCKET_BITS = 4

# Brute-force comparison of a dense block has no false negatives, which justifies this multiple of the per-bucket cost.
BRUTE_FORCE_WORK_FACTOR = 8

TILE_NODES = 256

# Minimum rows per task, measured in windows, so that no window spans an entire partition.
_WINDOWS_PER_TASK = 64


def find_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    window: int = 32,
    miss_rate: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Return each ``vec_id`` with its ``n_links``, ``component_id`` (smallest id in its component) and ``kept`` flag.

    Two rows match only if they have the same non-null ``label`` and equal-length ``embedding``s whose cosine
    similarity, in double precision, is at least ``min_cosine``. There are no false positives. A match is missed only
    if the rows share no bucket in any pass and no chain of similar vectors puts them in the same group.

    Null, empty and zero vectors, and vectors with a null or non-finite element, match nothing. Each input row
    produces one output row and counts as a separate vector, so duplicate rows match each other. Null ids are
    ignored when choosing the smallest id. Empty input produces empty output. Other columns are ignored.

    Args:
        miss_rate: acceptable probability of missing a single pair exactly at the threshold, regardless of local
            density. Together with the size of the largest label, it determines the number of passes.
    """
    if not 0 < min_cosine < 1 or window < 1:
        raise ValueError(
            "min_cosine must lie between 0 and 1, and window must be positive"
        )
    fingerprint = F.when(
        _is_comparable(),
        F.array(*[F.xxhash64(F.lit(salt), "label", "embedding") for salt in (0, 1)]),
    )
    rows = vectors.select(
        "vec_id", "label", "embedding", fingerprint.alias("fingerprint")
    )
    with workspace(vectors.sparkSession) as scope:
        nodes = materialize(
            rows.filter("fingerprint IS NOT NULL")
            .groupBy("fingerprint", "label")
            .agg(
                *alias_columns(
                    embedding=F.first("embedding"),
                    copies=F.count("*"),
                    first_id=F.min("vec_id"),
                )
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        max_label_size = (
            nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
        )
        num_passes = estimate_num_passes(max_label_size, min_cosine, window, miss_rate)
        keyed_nodes, num_nodes = _with_sort_keys(nodes, num_passes, seed)
        # Two vectors at the threshold from the same original, in orthogonal directions, have cosine min_cosine**2.
        groups = materialize(
            connected_components(
                _run_sorted_passes(
                    keyed_nodes, num_nodes, num_passes, min_cosine**2, window
                )
            )
        )
        if max_label_size > window + 1:
            groups = _merge_bucket_components(
                keyed_nodes,
                groups,
                int(_bucket_bits(max_label_size, window)),
                min_cosine,
                window,
            )
        edges = _compare_within_groups(
            materialize(lookup_join(nodes, groups, ["node"], "inner")), min_cosine
        )
        components = materialize(connected_components(edges.select("node", "partner")))
        members = materialize(
            lookup_join(nodes.select("node", "first_id"), components, ["node"], "inner")
        )

        min_ids = members.groupBy("component").agg(
            F.min("first_id").alias("smallest_id")
        )
        matched = lookup_join(
            members.select("node", "component"), min_ids, ["component"], "inner"
        )
        matched = matched.join(
            edges.groupBy("node").agg(*sum_columns("others")), "node", "left"
        )
        n_links = F.col("copies") - 1 + F.zeroifnull("others")
        component_id = F.coalesce("smallest_id", "first_id")
        lookup = nodes.join(matched, "node", "left").select(
            "fingerprint", *alias_columns(n_links=n_links, found_id=component_id)
        )
        ids = materialize(rows.select("vec_id", "fingerprint"))
        result = lookup_join(ids, lookup, ["fingerprint"]).select(
            "vec_id",
            *alias_columns(
                n_links=F.zeroifnull("n_links"),
                component_id=F.coalesce("found_id", "vec_id"),
            ),
        )
        return scope.keep(
            result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        )


def estimate_num_passes(
    num_vectors: int, min_cosine: float, window: int, miss_rate: float
) -> int:
    """Estimate the passes needed for a pair to match on enough leading bits to share a window at least once."""
    if num_vectors <= window + 1:
        return 1
    recall_per_pass = (1 - math.acos(min_cosine) / math.pi) ** _bucket_bits(
        num_vectors, window
    )
    return max(1, math.ceil(math.log(miss_rate) / math.log1p(-recall_per_pass)))


def _bucket_bits(num_vectors: int, window: int) -> float:
    return math.log2(num_vectors / window) + EXTRA_BUCKET_BITS


def _is_comparable() -> Column:
    # Spark orders NaN above infinity.
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _with_sort_keys(
    nodes: DataFrame, num_passes: int, seed: int
) -> tuple[DataFrame, int]:
    """Add a ``keys`` column with one LSH sort key per pass, and return the result with its row count."""

    @F.arrow_udf("array<bigint>")
    def lsh_keys_udf(vectors: pa.Array) -> pa.Array:
        return compute_lsh_keys(vectors, num_passes, seed)

    return materialize_counted(nodes.withColumn("keys", lsh_keys_udf("embedding")))


def _run_sorted_passes(
    keyed_nodes: DataFrame, count: int, num_passes: int, min_cosine: float, window: int
) -> DataFrame:
    """Return enough edges to connect all matching pairs found by the sliding window.

    Rows are range-partitioned, one partition per task. A second step compares the rows on either side of each
    partition boundary, so the result is equivalent to scanning one globally sorted list.
    """
    shuffle_partitions = int(
        keyed_nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = max(1, min(shuffle_partitions, count // (_WINDOWS_PER_TASK * window)))
    sort_cols = ["length", "block", "key", "fingerprint"]
    scan_results = []
    for start in range(0, num_passes, PASSES_PER_BATCH):
        rows = keyed_nodes.select(
            "*",
            F.posexplode(F.slice("keys", start + 1, PASSES_PER_BATCH)).alias(
                "pass", "key"
            ),
        )
        rows = rows.withColumns(
            {"length": F.size("embedding"), "block": F.xxhash64("pass", "label")}
        )
        sorted_rows = rows.repartitionByRange(
            num_tasks, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        scan_results.append(
            materialize(
                _scan_sliding_window(sorted_rows, min_cosine, window)
            ).withColumn("first_pass", F.lit(start))
        )
    scanned = union_all(scan_results)
    boundary_rows = scanned.filter("seam IS NOT NULL").withColumn(
        "block", F.xxhash64("first_pass", "seam", "block")
    )
    boundary_rows = boundary_rows.repartition(
        "first_pass", "seam"
    ).sortWithinPartitions("first_pass", "seam", "place")
    combined = union_all(
        [scanned, _scan_sliding_window(boundary_rows, min_cosine, window)]
    )
    return combined.filter("seam IS NULL").select("node", "partner")


def _scan_sliding_window(
    sorted_rows: DataFrame, min_cosine: float, window: int
) -> DataFrame:
    """Compare rows within a sliding window over each sorted partition.

    Returns:
        Edges as ``node`` and ``partner``, plus the rows at both ends of each partition. For those rows, ``seam`` is
        the partition boundary's index and ``place`` is the offset from it (negative before the boundary).
    """
    vector_type = sorted_rows.schema["embedding"].dataType.simpleString()
    bigint_cols = ["node", "partner", "block", "seam", "place"]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pad_to_schema(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
            types = dict.fromkeys(bigint_cols, pa.int64()) | {
                "embedding": batch["embedding"].type
            }
            nulls = {
                name: pa.nulls(len(columns["node"]), dtype)
                for name, dtype in types.items()
            }
            return pa.record_batch(nulls | columns)

        def build_boundary_batch(
            boundary_id: int, rows: pa.RecordBatch, start_offset: int
        ) -> pa.RecordBatch:
            boundary_cols = {
                "seam": np.full(len(rows), boundary_id),
                "place": start_offset + np.arange(len(rows)),
            }
            return pad_to_schema(
                **dict(zip(rows.column_names, rows.columns)), **boundary_cols
            )

        partition_id = TaskContext.get().partitionId()
        rows_seen = 0
        for batch, overlap in iter_overlapping_batches(batches, window):
            yield pad_to_schema(
                **dict(
                    zip(
                        ("node", "partner"),
                        find_window_edges(batch, window, min_cosine),
                    )
                )
            )
            if rows_seen < window:
                yield build_boundary_batch(
                    partition_id, batch[overlap:][: window - rows_seen], rows_seen
                )
            rows_seen += len(batch) - overlap
        if rows_seen:
            yield build_boundary_batch(
                partition_id + 1, batch[-window:], -min(rows_seen, window)
            )

    schema = ", ".join(
        [*(f"{name} bigint" for name in bigint_cols), f"embedding {vector_type}"]
    )
    return sorted_rows.select("node", "block", "embedding").mapInArrow(
        scan_partition, schema
    )


def _merge_bucket_components(
    keyed_nodes: DataFrame,
    groups: DataFrame,
    prefix_bits: int,
    min_cosine: float,
    window: int,
) -> DataFrame:
    """Merge ``groups`` using the edges found in buckets too large for the sliding window."""
    rows = keyed_nodes.select(
        "node", "keys", _outer_unit_id("label", F.size("embedding")).alias("block")
    )
    rows = lookup_join(rows, groups, ["node"]).select(
        "*", F.posexplode("keys").alias("pass", "key")
    )
    bucket = _outer_unit_id(
        "pass", "block", F.shiftrightunsigned("key", KEY_BITS - prefix_bits)
    )
    rows = rows.select(
        "node",
        "block",
        *alias_columns(component=F.coalesce("component", "node"), bucket=bucket),
    )

    # The largest group in a bucket is already connected, so use it as the bucket's core.
    counts_by_bucket = (
        rows.groupBy("block", "bucket", "component").count().groupBy("block", "bucket")
    )
    buckets = counts_by_bucket.agg(
        *alias_columns(nodes=F.sum("count"), core=F.max(F.struct("count", "component")))
    )
    buckets = buckets.withColumn("work", F.pow("nodes", 2) - F.pow("core.count", 2))
    oversized_buckets, count = materialize_counted(
        buckets.filter((F.col("nodes") > window + 1) & (F.col("work") > 0))
    )
    if not count:
        return groups
    rows = materialize(
        lookup_join(
            rows, oversized_buckets.select("bucket", "core"), ["bucket"], "inner"
        )
    )

    # Pairs in a dense block share the same hyperplanes, so a few bad splits could miss many pairs at once.
    block_sizes = rows.groupBy("block").agg(F.count_distinct("node").alias("nodes"))
    dense_blocks = block_sizes.join(
        oversized_buckets.groupBy("block").agg(*sum_columns("work")), "block"
    )
    dense_blocks = dense_blocks.filter(
        F.pow("nodes", 2) <= BRUTE_FORCE_WORK_FACTOR * F.col("work")
    )
    rows = lookup_join(
        rows, materialize(dense_blocks.selectExpr("block", "block AS cloud")), ["block"]
    )
    unit_members = rows.selectExpr(
        "node", "coalesce(cloud, bucket + int(component = core.component)) AS unit"
    ).distinct()
    unit_members = materialize(
        unit_members.join(keyed_nodes.select("node", "copies", "embedding"), "node")
    )
    edges, count = materialize_counted(
        _compare_outer_units(unit_members, min_cosine)
        .filter("node != partner")
        .drop("others")
    )
    return materialize(connected_components(groups.union(edges))) if count else groups


def _outer_unit_id(*keys: Column | str) -> Column:
    return F.xxhash64(*keys).bitwiseAND(2**63 - 2)


def _compare_within_groups(members: DataFrame, min_cosine: float) -> DataFrame:
    """Find all matches within each group, in the output format of ``_compare_outer_units``."""
    unit_members = _with_core_flag(members, min_cosine).withColumn(
        "unit", 2 * F.col("component") + F.col("is_core").cast("int")
    )
    unit_members = materialize(
        unit_members.select("unit", "node", "copies", "embedding")
    )
    core_nodes = unit_members.filter("unit % 2 = 1").drop("embedding")
    core_totals = core_nodes.groupBy("unit").agg(
        *alias_columns(rows=F.sum("copies"), partner=F.min("node"))
    )
    core_edges = lookup_join(core_nodes, core_totals, ["unit"], "inner").selectExpr(
        "node", "partner", "rows - copies AS others"
    )
    return materialize(_compare_outer_units(unit_members, min_cosine).union(core_edges))


def _compare_outer_units(unit_members: DataFrame, min_cosine: float) -> DataFrame:
    """Compare each *outer* unit (even ``unit`` id) with itself and with its *core* unit (``unit + 1``).

    Returns:
        Edges (``node``, ``partner``) that connect all matching nodes. Summing ``others`` per node gives the number
        of rows that the node matches.
    """
    outer_nodes = unit_members.filter("unit % 2 = 0")
    unit_pairs = (
        outer_nodes.select("unit")
        .distinct()
        .selectExpr("unit AS unit_a", "explode(array(unit, unit + 1)) AS unit_b")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_a, tile_b, is_same_tile in (
            pair for batch in batches for pair in iter_tile_pairs(batch)
        ):
            a = tile_a["members"].values
            b = tile_b["members"].values
            is_match = (
                normalize_vectors(a.field("embedding"))
                @ normalize_vectors(b.field("embedding")).T
                >= min_cosine
            )
            is_match = np.triu(is_match, 1) if is_same_tile else is_match
            left, right = np.nonzero(is_match)
            if not len(left):
                continue
            degrees = np.concatenate(
                [
                    is_match @ b.field("copies").to_numpy(),
                    a.field("copies").to_numpy() @ is_match,
                ]
            )
            nodes = pa.concat_arrays([a.field("node"), b.field("node")]).to_numpy()
            matched, (src, dst) = nodes[degrees > 0], spanning_forest_edges(
                nodes, left, len(a) + right
            )
            columns = (
                [matched, src],
                [matched, dst],
                [degrees[degrees > 0], np.zeros_like(src)],
            )
            yield pa.record_batch(
                [np.concatenate(parts) for parts in columns],
                ["node", "partner", "others"],
            )

    tiles = split_into_tiles(unit_members, F.lit(1 / TILE_NODES))
    return pair_tiles(tiles, unit_pairs).mapInArrow(
        compare_tiles, "node bigint, partner bigint, others bigint"
    )


def _with_core_flag(members: DataFrame, min_cosine: float) -> DataFrame:
    """In groups larger than a tile, flag nodes within half the threshold angle of the centroid as ``is_core``."""
    hot_keys = HotKeys(members)
    large_groups = (
        members.groupBy("component").count().filter(F.col("count") > TILE_NODES)
    )
    large_group_nodes = lookup_join(
        members, large_groups, ["component"], "left_semi", hot_keys=hot_keys
    )
    means = (
        large_group_nodes.select("component", F.posexplode("embedding"))
        .groupBy("component", "pos")
        .agg(F.avg("col"))
    )
    centroid = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
        "centre"
    )
    centroids = materialize(
        means.toDF("component", "pos", "mean").groupBy("component").agg(centroid)
    )
    min_core_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9

    @F.arrow_udf("boolean")
    def is_core_udf(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        mask = np.zeros(len(vectors), bool)
        lengths = centroids.value_lengths().fill_null(0).to_numpy()
        for length in np.unique(lengths[lengths > 0]):
            idx = np.flatnonzero(lengths == length)
            mask[idx] = (
                normalize_vectors(vectors.take(idx))
                * normalize_vectors(centroids.take(idx))
            ).sum(axis=1) >= min_core_cosine
        return pa.array(mask)

    with_centroids = lookup_join(members, centroids, ["component"], hot_keys=hot_keys)
    return with_centroids.withColumn("is_core", is_core_udf("embedding", "centre"))
