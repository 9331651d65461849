"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.samples import (
    WORD_PATTERN,
    documents,
    edited,
    make_edge_case_documents,
    prose,
    collect_row_counts,
    expected_component_ids,
)
from tillage.llm import bitmaps, jaccard
from tillage.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from tillage.llm.set_relations import JaccardThreshold, probe_posting_list


def shingles(text, width):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def all_links(sets, threshold):
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    scores = {
        (a, b): Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in pairs
        if overlap
    }
    return {
        pair: score
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


def make_near_duplicate_corpus():
    """Generate clusters straddling the threshold, a chain of edits, nested texts, shared passages and tiny sets."""
    rng, chain_text = random.Random(0), prose(1, 150)
    texts = [
        edited(prose(seed, 150), rng.random(), rng.randrange(6))
        for seed in (2, 3)
        for _ in range(50)
    ]
    texts += [
        chain_text := edited(chain_text, step, 1 + step % 3) for step in range(50)
    ]
    texts += [
        edited(prose(3, rng.randrange(135, 165)), n % 7, n % 4) for n in range(40)
    ]
    texts += [prose(4, num_words) for num_words in range(10, 140, 3)]
    texts += [f"{prose(5, 100)} {prose(100 + n, n)}" for n in range(30)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 25))) for _ in range(80)]
    texts += [
        "One  two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        prose(1009),
        edited(prose(-5, 30_000), 0, 100),
    ]
    rng.shuffle(texts)
    return [*make_edge_case_documents(), *enumerate(texts)]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_NODES", 8)
    monkeypatch.setattr(jaccard, "LIST_ENTRIES", 6)


def expected_groups(rows, width, threshold):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], width) for row in rows]
    return Counter(
        zip(
            ids,
            map(len, shingle_sets),
            expected_component_ids(ids, all_links(shingle_sets, threshold)),
        )
    )


def test_similarity_groups_match_brute_force(any_spark, small_tiles):
    rows = make_near_duplicate_corpus()
    assert collect_row_counts(
        find_similarity_groups(documents(any_spark, rows), 3, 0.9)
    ) == expected_groups(rows, 3, 0.9)


@pytest.mark.parametrize("width, similarity", [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, small_tiles, width, similarity
):
    rows = [(n, row[1]) for n, row in enumerate(make_near_duplicate_corpus())]
    shingle_sets = [shingles(text, width) for _, text in rows]
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(shingle_sets)
    ]
    edges = all_links(shingle_sets, similarity)
    pairs_df, members_df = find_similar_pairs(documents(spark, rows), width, similarity)
    assert collect_row_counts(members_df) == Counter(enumerate(canonical_ids))
    assert collect_row_counts(pairs_df) == Counter(
        (a, b, float(edges[a, b]))
        for a, b in edges
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    )


@pytest.mark.parametrize(
    "bitmap_words, more_copies", [(bitmaps.MAX_WORDS, 0), (1, 55), (1, 70)]
)
def test_keeps_one_complete_row_per_group_regardless_of_bitmap_saturation(
    spark, monkeypatch, bitmap_words, more_copies
):
    monkeypatch.setattr(bitmaps, "MAX_WORDS", bitmap_words)
    duplicates = [
        (3, prose(7, 200)),
        (2, edited(prose(7, 200), 0, 2)),
        (4, prose(7, 200).upper()),
        (5, prose(1009)),
    ]
    duplicates += [(10 + n, prose(7, 200)) for n in range(more_copies)]
    edge_cases = make_edge_case_documents()
    expected = [
        *dict.fromkeys(row for row in edge_cases if row[1] != prose(1009)),
        duplicates[1],
        duplicates[3],
    ]
    assert collect_row_counts(
        drop_near_duplicates(documents(spark, edge_cases + duplicates))
    ) == collect_row_counts(documents(spark, expected))


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    comparison_counts = []
    original_pair_tiles = jaccard.pair_tiles

    def spy_pair_tiles(*args):
        pairs_df = original_pair_tiles(*args)
        comparison_counts.append(
            pairs_df.selectExpr(
                "zeroifnull(sum(size(a.members) * size(b.members)))"
            ).first()[0]
        )
        return pairs_df

    monkeypatch.setattr(jaccard, "pair_tiles", spy_pair_tiles)
    texts = [
        edited(prose(8, 300), n, 1 if n < 2000 else 7).replace("edit", f"edit{n}-")
        for n in range(2500)
    ]
    groups = dict(
        find_similarity_groups(documents(spark, enumerate(texts)), 3, 0.9)
        .drop("n_shingles")
        .collect()
    )
    assert {groups[n] for n in range(2000)} == {0} and len(set(groups.values())) > 450
    assert sum(comparison_counts) < 2000**2 / 50


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_groups(documents(spark, [])).collect() == []


def test_positional_filter_prunes_posting_list_entries():
    # At threshold 0.8, two sets of size 100 need an overlap of 89, so the first shared element is at position <= 11.
    entries = [
        (50, 0, 1),
        (100, 0, 2),
        (100, 11, 3),
        (100, 12, 4),
        (125, 25, 5),
        (126, 0, 6),
    ]
    assert set(probe_posting_list(entries, JaccardThreshold.at(0.8))) == {
        (2, 3),
        (2, 5),
    }
