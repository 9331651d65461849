"""Tests for water-filling allocation against exact rational arithmetic, and for sampling to per-source targets."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from tests.llm.samples import (
    WORD_PATTERN,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    prose,
    collect_row_counts,
)
from tillage.llm.mixing import weights_by_name, plan_mix, round_robin_weights
from tillage.llm.queries import plan_training_mix

SOURCES = ["hot", "hot", "hot", "a", "Z", "é", "\uffff", "\U0001f600", None]
ROWS = [
    *make_edge_case_documents(),
    *[(n, prose(n, 1 + n % 40), "aa", SOURCES[n % 9]) for n in range(900)],
    (900, "", "aa", "0"),
]


def expected_source_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets = {}
    while True:
        target_per_weight = (
            Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            name
            for name, weight in weights.items()
            if weight * target_per_weight > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * target_per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def test_sampled_size_per_source_is_close_to_capped_target(any_spark):
    report_df = plan_training_mix(documents(any_spark, ROWS)).report()
    doc_sizes = [
        (doc_id, source, len(WORD_PATTERN.findall(text or "")))
        for doc_id, text, _, source in ROWS
    ]
    assert collect_row_counts(report_df, "doc_id", "source", "size") == Counter(
        doc_sizes
    )
    assert "Python" not in get_physical_plan(report_df)

    sizes = {
        name: sum(size for _, source, size in doc_sizes if source == name)
        for _, name, _ in doc_sizes
    }
    report_rows = report_df.collect()
    for source, target in expected_source_targets(sizes).items():
        source_rows = [row for row in report_rows if row.source == source]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size * source_rows.count(row) for row in source_rows) / 2 + 1
        )


def test_sample_replicates_rows_as_reported_regardless_of_partitioning(spark):
    docs = documents(spark, ROWS)
    sample_df = plan_training_mix(docs).sample(docs)
    report_rows = (
        plan_training_mix(documents(spark, ROWS[::-1]).repartition(5))
        .report()
        .collect()
    )
    assert collect_row_counts(sample_df, "doc_id") == Counter(
        (row.doc_id,) for row in report_rows for _ in range(row.copies)
    )
    assert sample_df.columns == docs.columns and set(
        collect_row_counts(sample_df)
    ) <= set(collect_row_counts(docs))


def test_weighted_sources_are_capped_when_budget_exceeds_all_caps(spark):
    docs = documents(
        spark, [(n, "one two", None, source) for n, source in enumerate("aabbbbc")]
    )
    mix = plan_mix(docs, weights_by_name({"a": 1, "b": 9}), budget=10, max_epochs=2.5)
    assert dict(mix.sources.select("source", "target").collect()) == {
        "a": 10,
        "b": 20,
        "c": 0,
    }
    assert dict(mix.report().groupBy("source").sum("taken").collect()) == {
        "a": 10,
        "b": 20,
        "c": 0,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_input_without_words_returns_empty_sample(spark, rows):
    docs = documents(spark, rows)
    mix = plan_training_mix(docs)
    assert [(row.target, row.taken) for row in mix.report().collect()] == [
        (0, 0)
    ] * len(rows)
    assert mix.sample(docs).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        round_robin_weights([1, -1])
