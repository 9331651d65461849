"""Test the graph jobs against pure Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import query_rows, values
from tests.rows import create_source_df
from tillage.networks.corrections import resolve_correction_chains
from tillage.networks.fraud import dense_entry_rings, retailer_risk_spread
from tillage.networks.retailers import retailer_duplicate_groups, retailer_trade_areas
from tillage.operators.graphs import (
    bipartite_core,
    connected_components,
    find_linked_groups,
)
from tillage.operators.scratch import materialize


@pytest.fixture(
    params=[("spark", "medium_dir"), ("spark_at_scale", "awkward_dir")],
    ids=["sample", "awkward"],
)
def setup(request):
    return tuple(map(request.getfixturevalue, request.param))


def build_adjacency(edges):
    """Build the adjacency sets of a bipartite graph, tagging left nodes with 0 and right nodes with 1."""
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[0, left].add((1, right))
        neighbours[1, right].add((0, left))
    return neighbours


def expected_components(accounts, edges):
    """Yield each account with the accounts and right-side nodes in its connected component."""
    neighbours = build_adjacency(edges)
    for account in accounts:
        visited, frontier = set(), {(0, account)}
        while frontier:
            visited |= frontier
            frontier = set().union(*[neighbours[node] for node in frontier]) - visited
        yield account, *[
            [name for side, name in visited if side == target_side]
            for target_side in (0, 1)
        ]


def test_trade_areas(setup):
    spark, source_dir = setup
    sellers = query_rows(
        "SELECT DISTINCT retailer_account_id FROM tickets WHERE retailer_account_id IS NOT NULL",
        source_dir,
    )
    groups = expected_components(
        [account for (account,) in sellers], query_rows("FROM links", source_dir)
    )
    expected = [
        (account, min(accounts), len(accounts), len(farmers))
        for account, accounts, farmers in groups
    ]
    assert values(retailer_trade_areas(spark, source_dir)) == sorted(expected)


def test_duplicate_groups(setup):
    spark, source_dir = setup
    retailers = query_rows(
        "SELECT buyer_account_id, phone_number, erp_code FROM retailers", source_dir
    )
    retailers_with_account = [row for row in retailers if row[0] is not None]
    edges = [
        (account, match_key)
        for account, *identifiers in retailers_with_account
        for match_key in enumerate(identifiers)
        if match_key[1] not in (None, "0000000000") and match_key[1].strip(" ")
    ]
    sales = Counter(
        dict(
            query_rows(
                "SELECT retailer_account_id, count(*) FROM tickets GROUP BY 1",
                source_dir,
            )
        )
    )
    groups = expected_components({row[0] for row in retailers_with_account}, edges)
    expected = [
        (account, min(group), len(group), sum(sales[member] for member in group))
        for account, group, _ in groups
    ]
    assert values(retailer_duplicate_groups(spark, source_dir)) == sorted(expected)


def test_entry_rings(setup):
    spark, source_dir = setup
    neighbours = build_adjacency(query_rows("FROM links", source_dir))
    core = set(neighbours)
    while low_degree_nodes := {
        node for node in core if len(neighbours[node] & core) < 3
    }:
        core -= low_degree_nodes
    expected = [
        (
            ("retailer", "farmer")[side],
            name,
            len(neighbours[side, name] & core),
            len(neighbours[side, name]),
        )
        for side, name in core
    ]
    assert expected
    assert values(dense_entry_rings(spark, source_dir)) == sorted(expected)


def test_risk_spread(setup):
    spark, source_dir = setup
    edges = set(query_rows("FROM links", source_dir))
    retailer_phone_numbers = set(
        query_rows("SELECT buyer_account_id, phone_number FROM retailers", source_dir)
    )
    neighbours = build_adjacency(edges)
    seeds = {account for account, _ in edges & retailer_phone_numbers}
    scores = {account: float(account in seeds) for account, _ in edges}
    for _ in range(10):
        farmer_scores = {
            farmer: fmean(scores[account] for _, account in neighbours[1, farmer])
            for _, farmer in edges
        }
        for account in scores:
            propagated_score = fmean(
                farmer_scores[farmer] for _, farmer in neighbours[0, account]
            )
            scores[account] = 0.15 * (account in seeds) + 0.85 * propagated_score
    assert seeds
    expected = [
        (account, account in seeds, pytest.approx(score, abs=1e-12))
        for account, score in scores.items()
    ]
    assert values(retailer_risk_spread(spark, source_dir)) == sorted(expected)


def test_connected_components_handles_long_chain_and_ignores_self_loops(spark):
    edges = [(node, node + 1) for node in range(300)] + [
        (500, 501),
        (501, 500),
        (700, 700),
    ]
    components = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert values(components) == [(node, 0) for node in range(301)] + [
        (500, 500),
        (501, 500),
    ]


def test_linked_groups_handles_hot_key_without_pairwise_join(spark_at_scale):
    df = materialize(
        spark_at_scale.range(200_000).selectExpr(
            "id", "if(id % 3 = 0, -1, id) AS phone"
        )
    )
    assert values(
        find_linked_groups(df, "id", ["phone"]).groupBy("component").count()
    ) == [(0, 66_667)]


def test_bipartite_core_prunes_chain_without_rewriting_edges_each_iteration(
    any_spark, monkeypatch
):
    core_edges = [(left, right) for left in (0, 1) for right in (0, 1)]
    chain_edges = [(left, right) for left in range(2, 7) for right in (left - 1, left)]
    edges = materialize(
        any_spark.createDataFrame(core_edges + chain_edges, "left int, right int")
    )
    written_columns = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_columns.append(writer._df.columns)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    assert values(bipartite_core(edges, min_links=2)) == core_edges
    assert written_columns.count(edges.columns) == 2


def test_resolves_long_correction_chains_and_detects_cycles(any_spark):
    parents = {f"m{depth:02}": f"m{depth - 1:02}" for depth in range(1, 21)} | {
        "m00": "invoice"
    }
    cyclic_parents = {"self": "self", "x": "y", "y": "x", "tail": "x"}
    rows = [
        {"id": child, "reference_id": parent}
        for child, parent in (parents | cyclic_parents).items()
    ]
    chains = resolve_correction_chains(
        create_source_df(any_spark, "retailer_ledger", rows)
    )
    expected = [(f"m{depth:02}", "m00", depth, False) for depth in range(1, 21)]
    assert values(chains, "id", "root_id", "depth", "is_looped") == expected + [
        (name, None, None, True) for name in sorted(cyclic_parents)
    ]
