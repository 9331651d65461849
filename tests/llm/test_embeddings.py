"""Tests for sorted-projection embedding deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.samples import collect_row_counts, expected_component_ids, table
from tillage.llm import embeddings
from tillage.llm.embeddings import find_duplicate_vectors, estimate_num_passes

VECTORS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_clustered_vectors():
    """Generate pairs above and below the threshold, a cluster much larger than the window, and exact duplicates."""
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(500, 32))
    perturbed = originals + rng.normal(size=(500, 32)) * rng.uniform(
        0.05, 0.3, size=(500, 1)
    )
    cluster = originals[0] + rng.normal(size=(300, 32)) * rng.uniform(
        0.02, 0.15, size=(300, 1)
    )
    matrix = np.concatenate(
        [originals, perturbed, cluster, cluster[:20], originals[:20]]
    ).astype(np.float32)
    return matrix, np.where(np.arange(len(matrix)) % 7 == 6, 1, 0)


def make_near_duplicates(rng, originals, cosine):
    """Generate a random unit vector for each row of ``originals`` with exactly the given cosine similarity to it."""
    originals = originals / np.linalg.norm(originals, axis=1, keepdims=True)
    noise = rng.normal(size=originals.shape)
    noise -= (noise * originals).sum(axis=1, keepdims=True) * originals
    return cosine * originals + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )


def create_vectors_df(spark, matrix, labels):
    return table(
        spark, VECTORS_SCHEMA, zip(range(len(matrix)), matrix.tolist(), labels.tolist())
    )


def test_edges_and_components_match_brute_force(any_spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_NODES", 32)
    matrix, labels = make_clustered_vectors()
    unit_vectors = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(matrix), dtype=bool)
    )
    component_ids = expected_component_ids(
        range(len(matrix)), zip(*np.nonzero(adjacency))
    )
    expected = Counter(
        (n, adjacency[n].sum(), min_id, n == min_id)
        for n, min_id in enumerate(component_ids)
    )
    assert (
        collect_row_counts(
            find_duplicate_vectors(
                create_vectors_df(any_spark, matrix, labels), window=8
            )
        )
        == expected
    )


def test_large_star_graph_of_near_duplicates_forms_one_component(spark):
    rng = np.random.default_rng(1)
    original = rng.normal(size=(1, 64))
    matrix = np.concatenate(
        [original, make_near_duplicates(rng, original.repeat(5000, axis=0), 0.982)]
    )
    result_df = find_duplicate_vectors(
        create_vectors_df(spark, matrix, np.zeros(len(matrix), int))
    )
    assert result_df.filter("kept").count() == 1
    assert (
        collect_row_counts(result_df, "component_id") == {(0,): 5001}
        and result_df.filter("vec_id = 0").first().n_links == 5000
    )


def test_miss_rate_for_isolated_pairs_in_dense_cluster_is_within_limit(spark):
    rng = np.random.default_rng(2)
    cluster = make_near_duplicates(
        rng, rng.normal(size=(1, 64)).repeat(3000, axis=0), 0.95
    )
    matrix = np.concatenate([cluster, make_near_duplicates(rng, cluster, 0.982)])
    result_df = find_duplicate_vectors(
        create_vectors_df(spark, matrix, np.zeros(len(matrix), int))
    )
    assert (
        result_df.filter("vec_id >= 3000 AND component_id != vec_id - 3000").count()
        <= 1e-3 * 3000
    )


def test_single_pass_with_small_window_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "_WINDOWS_PER_TASK", 30)
    results = []
    for num_partitions in (1, 12):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        results.append(
            collect_row_counts(
                find_duplicate_vectors(
                    create_vectors_df(session, *make_clustered_vectors()),
                    window=2,
                    miss_rate=0.9,
                )
            )
        )
    assert results[0] == results[1]


def test_invalid_vectors_are_unmatched_and_duplicates_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)] + [
        (12, [1, 2], None),
        (13, [1, 2], None),
    ]
    unmatched = [(20, [1, 2], 1), (21, [1, 2, 0], 0), (22, [-1, -2], 0)]
    matched = [
        (31, [1, 2], 0),
        (31, [1, 2], 0),
        (30, [1e-30, 2e-30], 0),
        (None, [1e30, 2.1e30], 0),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows + unmatched] + [
        (row[0], 3, 30, row[0] == 30) for row in matched
    ]
    assert collect_row_counts(
        find_duplicate_vectors(table(spark, VECTORS_SCHEMA, rows + unmatched + matched))
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_vectors(table(spark, VECTORS_SCHEMA, [])).collect() == []


def test_num_passes_grows_with_label_group_size():
    assert [
        estimate_num_passes(size, 0.98, 32, 1e-3) for size in (33, 10**4, 10**9)
    ] == [1, 12, 43]
