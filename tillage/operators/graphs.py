"""Iterative graph algorithms. Each iteration is written to the checkpoint directory to truncate
lineage, and is deleted once the next iteration completes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.operators.frames import alias_columns, union_all
from tillage.operators.joins import lookup_join
from tillage.operators.scratch import (
    materialize,
    materialize_counted,
    release,
    scratch_scope,
)
from tillage.operators.sizing import HotKeys, is_broadcastable


def find_linked_groups(
    df: DataFrame, node_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Group nodes that are transitively connected by shared ``link_cols`` values.

    Returns each node that is linked to another, with the smallest node in its group as
    ``component``. Nodes that share a value are connected to the smallest of them rather than
    pairwise, so even a very common value adds only one edge per node.
    """
    centres = (
        df.groupBy(*link_cols)
        .agg(*alias_columns(centre=F.min(node_col), last=F.max(node_col)))
        .filter("centre < last")
    )
    edges = lookup_join(df, centres.drop("last"), link_cols, "inner").select(
        node_col, "centre"
    )
    return connected_components(edges).toDF(node_col, "component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with the smallest node in its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled with the
    lowest-hash node among itself and its neighbours. Each iteration removes a constant fraction of the
    nodes regardless of topology, so even a long chain converges in a logarithmic number of iterations.
    """
    with scratch_scope() as scope:
        graph, edge_count = materialize_counted(_normalize_edges(edges.toDF("a", "b")))
        mappings = []
        while edge_count:
            mappings.append(
                mapping := materialize(
                    _choose_representatives(graph, seed=len(mappings))
                )
            )
            previous, relabelled = graph, _relabel_nodes(
                _relabel_nodes(graph, "a", mapping), "b", mapping, HotKeys(graph)
            )
            graph, edge_count = materialize_counted(_normalize_edges(relabelled))
            release(previous)
        labels = scope.keep(
            _compose_mappings(mappings) if mappings else graph.toDF("node", "leader")
        )
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, ["leader"], "inner").select(
        "node", "component"
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its representative in ``mapping``, if it has one."""
    joined = lookup_join(
        df, mapping.toDF(column, "new_name"), [column], hot_keys=hot_keys
    )
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")


def _compose_mappings(mappings: Sequence[DataFrame]) -> DataFrame:
    """Map each original node to its final representative.

    The mappings shrink with each iteration. Large ones are composed smallest first, so each is
    shuffled only once. Small ones are all broadcast and applied in a single scan.
    """
    labels, *remaining = mappings
    if remaining and not is_broadcastable(remaining[0]):
        remaining = [_compose_mappings(remaining)]
    for mapping in remaining:
        labels = _relabel_nodes(labels, "leader", mapping)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        *alias_columns(a=F.least("a", "b"), b=F.greatest("a", "b"))
    ).distinct()


def _choose_representatives(graph: DataFrame, seed: int) -> DataFrame:
    """Choose each node's representative. Seed 0 uses node ID alone, to contract the star graphs from ``find_linked_groups``."""
    priorities = {
        endpoint: F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        for endpoint in "ab"
    }
    sort_keys = [
        F.struct(*alias_columns(lot=priority, node=F.col(endpoint)))
        for endpoint, priority in priorities.items()
    ]
    candidates = graph.select(
        F.least(*sort_keys).alias("offer"), F.explode(F.array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def bipartite_core(edges: DataFrame, min_links: int) -> DataFrame:
    """Return the k-core: the largest subset of ``edges`` in which every node has degree at least ``min_links``.

    ``edges`` must be distinct and have two columns of the same type. Edges are pruned directly only while each
    iteration halves them. After that, pruning tracks node degrees, so a long cascade writes only the affected nodes.
    """
    remaining = edges
    edge_count = edges.count()
    hot_keys = HotKeys(edges)
    while True:
        with scratch_scope() as scope:
            pruned = remaining
            for side in edges.columns:
                low_degree_nodes = (
                    pruned.groupBy(side)
                    .count()
                    .filter(F.col("count") < min_links)
                    .select(side)
                )
                pruned = lookup_join(
                    pruned, low_degree_nodes, [side], "left_anti", hot_keys=hot_keys
                )
            pruned, new_edge_count = materialize_counted(pruned)
            scope.keep(pruned)
        if remaining is not edges:
            release(remaining)
        if new_edge_count in (0, edge_count):
            return pruned
        if 2 * new_edge_count > edge_count:
            break
        remaining, edge_count = pruned, new_edge_count

    nodes_to_prune = _find_nodes_to_prune(pruned, min_links)
    for side_index, side in enumerate(edges.columns):
        side_nodes = nodes_to_prune.filter(F.col("side") == side_index).select(
            F.col("end").alias(side)
        )
        pruned = lookup_join(pruned, side_nodes, [side], "left_anti", hot_keys=hot_keys)
    return materialize(pruned)


def _find_nodes_to_prune(edges: DataFrame, min_links: int) -> DataFrame:
    """Return the nodes (``side``, ``end``) whose degree is below ``min_links``, initially or as neighbours are pruned."""
    node_key = ["side", "end"]
    endpoints = F.array(*edges.columns)
    arcs = edges.select(
        F.posexplode(endpoints).alias(*node_key), endpoints.alias("ends")
    )
    degrees = materialize(arcs.groupBy(*node_key).agg(F.count("*").alias("degree")))
    hot_keys = HotKeys(arcs)
    is_low_degree = F.col("degree") < min_links
    visited = materialize(
        degrees.filter(is_low_degree).withColumn("just_fell", F.lit(True))
    )
    while not visited.filter("just_fell").isEmpty():
        with scratch_scope() as scope:
            removed_arcs = lookup_join(
                arcs,
                visited.filter("just_fell").select(*node_key),
                node_key,
                "left_semi",
                hot_keys=hot_keys,
            )
            decrements = (
                removed_arcs.selectExpr("1 - side AS side", "ends[1 - side] AS end")
                .groupBy(*node_key)
                .count()
            )
            affected = lookup_join(
                degrees.withColumnRenamed("degree", "at_first"),
                decrements,
                node_key,
                "inner",
            )
            old_degree = F.coalesce("degree", "at_first")
            new_degree = old_degree - F.zeroifnull("count")
            updates = alias_columns(
                degree=new_degree,
                just_fell=(old_degree >= min_links) & (new_degree < min_links),
            )
            previous, visited = visited, scope.keep(
                visited.join(affected, node_key, "full").select(*node_key, *updates)
            )
        release(previous)
    release(degrees)
    return visited.filter(is_low_degree)


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Add ``root_id`` and ``depth`` to a table with one ``parent_id`` per ``id``. Both are null if the path has a cycle.

    Uses pointer jumping: each iteration doubles the length of every unresolved path. Depths along a
    chain are consecutive, so once an iteration resolves no rows, all unresolved rows lead into a cycle.
    """
    children = parents.select(
        F.col("id").alias("parent_id"), F.lit(True).alias("goes_on")
    )
    initial_paths = lookup_join(parents, children, ["parent_id"]).select(
        "id",
        "parent_id",
        *alias_columns(
            reached=F.col("parent_id"),
            steps=F.lit(1).cast("bigint"),
            is_open=F.col("goes_on").isNotNull(),
        ),
    )
    paths = materialize(initial_paths)
    is_open = F.col("is_open")
    previous_open_count = None
    while (open_count := paths.filter(is_open).count()) not in (0, previous_open_count):
        next_hops = paths.drop("parent_id").toDF(
            "reached", "further", "more_steps", "still_open"
        )
        updates = alias_columns(
            reached=F.col("further"),
            steps=F.col("steps") + F.col("more_steps"),
            is_open=F.col("still_open"),
        )
        with scratch_scope() as scope:
            extended = lookup_join(
                paths.filter(is_open), next_hops, ["reached"], "inner"
            ).select("id", "parent_id", *updates)
            previous, paths = paths, scope.keep(
                union_all([paths.filter(~is_open), extended])
            )
        release(previous)
        previous_open_count = open_count
    root_cols = alias_columns(
        root_id=F.when(~is_open, F.col("reached")),
        depth=F.when(~is_open, F.col("steps").cast("int")),
    )
    return paths.select("id", "parent_id", *root_cols)
