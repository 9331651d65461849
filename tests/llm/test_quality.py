"""Test quality signals against plain Python, the risk bound against exact sums, and calibration on simulated data."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    WORD_PATTERN,
    documents,
    make_edge_case_documents,
    prose,
    collect_row_counts,
    table,
)
from tillage.llm.binomial import clopper_pearson_upper_bound
from tillage.llm.quality import (
    QualityPolicy,
    calibrate,
    evaluate_quality,
    filter_by_quality,
)
from tillage.llm.signals import measure

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
BASE_SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TEXTS = st.lists(
    st.sampled_from([*"aAé#| \n\n\r\x0b\x1c\xa0", "a b ", "a b c\n"]), max_size=30
).map("".join)


def base_signals(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_base_signals_match_python_reference(texts):
    actual = measure(pa.array(["skipped", *texts])[1:]).to_pylist()
    assert [tuple(row[name] for name in BASE_SIGNALS) for row in actual] == list(
        map(base_signals, texts)
    )


@pytest.mark.parametrize(
    "events, trials", [(0, 1), (0, 59), (1, 100), (17, 400), (399, 400)]
)
def test_binomial_tail_at_upper_bound_equals_alpha(events, trials):
    rate = clopper_pearson_upper_bound(events, trials, 0.05)
    tail = sum(
        math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
        for n in range(events + 1)
    )
    assert tail == pytest.approx(0.05)


def test_upper_bound_handles_degenerate_and_large_samples():
    assert (
        clopper_pearson_upper_bound(0, 0, 0.05)
        == clopper_pearson_upper_bound(3, 3, 0.05)
        == 1
    )
    assert clopper_pearson_upper_bound(10**7, 10**9, 0.05) == pytest.approx(
        0.01 + 1.645 * math.sqrt(0.0099 / 10**9), rel=1e-6
    )


def test_calibration_bounds_false_rejection_rate_in_every_stratum(spark):
    # Severity of good documents is exponentially distributed, so leniency x has a true false rejection rate of exp(-x).
    strata = np.arange(160_000) // 4000
    is_good = np.arange(160_000) % 4 == 0
    severity = np.random.default_rng(0).exponential(np.where(is_good, 1, 3))
    holdout_df = spark.createDataFrame(
        pa.table({"stratum": strata, "severity": severity, "is_good": is_good})
    )
    thresholds = calibrate(
        holdout_df, QualityPolicy(leniencies=np.arange(2, 6, 0.1))
    ).collect()
    assert len(thresholds) == 40 and all(
        0.01 < math.exp(-row.leniency) <= 0.05 for row in thresholds
    )
    for row in thresholds:
        false_rejections = (
            severity[is_good & (strata == row.stratum)] > row.leniency
        ).sum()
        assert row.risk_bound == pytest.approx(
            clopper_pearson_upper_bound(false_rejections, 1000, 0.05 / 40)
        )


def test_calibrates_threshold_per_stratum_and_pools_small_strata(any_spark):
    # Tabular text is high quality in one stratum and low quality in the others.
    def make_tabular_text(seed):
        return prose(seed, 200).replace(" ", "| ", 110)

    rows = [(n, prose(n), "prose") for n in range(100)] + [
        (n, make_tabular_text(n), "tables") for n in range(100, 200)
    ]
    rows += [(n, prose(n), [None, "rare"][n % 2]) for n in range(200, 300)]
    bad_rows = [
        (300, make_tabular_text(300), "prose"),
        (301, make_tabular_text(301), "rare"),
        (302, make_tabular_text(302), None),
    ]
    labels_df = table(
        any_spark, LABELS_SCHEMA, [*[(n, 1) for n in range(300)], (300, 0), (301, 0)]
    )
    results = {
        row.doc_id: row
        for row in evaluate_quality(
            documents(any_spark, rows + bad_rows), labels_df
        ).collect()
    }
    failed_rules = {
        doc_id: row.failed_rule for doc_id, row in results.items() if not row.kept
    }
    assert failed_rules == dict.fromkeys([300, 301, 302], "symbols")
    assert [results[n].leniency for n in (0, 100, 200, 201)] == [5, 8, 5, 5]


def test_falls_back_to_base_rules_given_only_duplicates_and_edge_case_labels(spark):
    words = [f"w{n}" for n in range(60)]
    boundary_cases = [
        words[:49],
        words[:50],
        words[:45] + words[:15],
        words[:45] + words[:16],
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(map(" ".join, boundary_cases)),
        (4, "# ".join(words)),
    ]
    rows += [(n, prose(0)) for n in range(5, 200)]
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [
            (None, 1),
            (-5, None),
            (-6, 0),
            (-6, 1),
            (4, 0),
            *[(n, 1) for n in range(5, 200)],
        ],
    )
    signals = [(row[0], *base_signals(row[1] or "")) for row in rows]
    pass_flags = [row[1] >= 50 and 2 * row[5] <= row[1] for row in signals]
    docs_df = documents(spark, rows)
    actual = collect_row_counts(
        evaluate_quality(docs_df, labels_df),
        "doc_id",
        *BASE_SIGNALS,
        "base_failed",
        "kept",
        "leniency",
    )
    assert actual == Counter(
        (*row, not passed, passed, None) for row, passed in zip(signals, pass_flags)
    )
    expected_df = documents(
        spark, [row for row, passed in zip(rows, pass_flags) if passed]
    )
    assert collect_row_counts(
        filter_by_quality(docs_df, labels_df)
    ) == collect_row_counts(expected_df)


def test_empty_tables(spark):
    assert (
        evaluate_quality(
            documents(spark, []), table(spark, LABELS_SCHEMA, [])
        ).collect()
        == []
    )
