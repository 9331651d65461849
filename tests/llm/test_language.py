"""Tests for Viterbi decoding against exhaustive search, and for language and span prediction on unseen text."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.samples import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    prose,
    collect_row_counts,
)
from tillage.llm.arrays import lengths_to_offsets
from tillage.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tillage.llm.viterbi import SEGMENT_WORDS, viterbi


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, prose(n, lang=lang), lang) for lang in SYLLABLES for n in range(40)]
    return fit_language_model(
        documents(spark, [*rows, *make_edge_case_documents()]), docs_per_language=30
    )


def predict(spark, model, *texts):
    return (
        identify_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("penalty", [0.0, 0.7, 3.0])
@pytest.mark.parametrize("segment_words", [1, 3, SEGMENT_WORDS])
def test_viterbi_matches_exhaustive_search(penalty, segment_words):
    offsets = lengths_to_offsets(np.array([3, 0, 1, 7, 2, 7, 5, 0]))
    scores = np.random.default_rng(0).normal(size=(3, offsets[-1]))
    labels = viterbi(scores, offsets, penalty, segment_words)
    for start, end in zip(offsets, offsets[1:]):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        path_scores = scores[paths, np.arange(start, end)].sum(axis=1) - penalty * (
            np.diff(paths) != 0
        ).sum(axis=1)
        assert labels[start:end].tolist() == paths[path_scores.argmax()].tolist()


@pytest.mark.parametrize("penalty", [0.0, 4.0, 1000.0])
def test_labels_are_independent_of_segment_size_even_with_ties(penalty):
    offsets = lengths_to_offsets(np.array([900, 0, 16, 17, 300]))
    scores = (
        np.random.default_rng(1).integers(-2, 1, (4, offsets[-1])).astype(np.float32)
    )
    assert (
        viterbi(scores, offsets, penalty, 16).tolist()
        == viterbi(scores, offsets, penalty, 900).tolist()
    )


def test_first_word_label_propagates_across_segments_when_other_scores_tie():
    scores = np.zeros((2, 500))
    scores[0, 0] = -1
    assert set(viterbi(scores, np.array([0, 500]), 10.0, segment_words=8)) == {1}


def test_spans_match_language_boundaries(spark, model):
    text_by_lang = {
        "bb": prose(101, 20, "bb").upper(),
        "aa": prose(102, 90),
        "cc": prose(103, 1, "cc"),
    }
    text = " \U0001f600 ".join(text_by_lang.values()) + "."
    [prediction] = predict(spark, model, text)
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == list(text_by_lang.items())
    letter_fraction = sum(map(str.isalpha, text_by_lang["aa"])) / sum(
        map(str.isalpha, text)
    )
    assert prediction.lang_pred == "aa" and prediction.score == pytest.approx(
        letter_fraction
    )


def test_single_foreign_word_in_same_script_does_not_start_new_span(spark, model):
    [prediction] = predict(spark, model, f"{prose(104)} schberunglich {prose(105)}")
    assert [span.lang for span in prediction.spans] == ["aa"]


def test_prediction_uses_full_text(spark, model):
    [prediction] = predict(spark, model, f"{prose(106, 5000)} {prose(107, 9000, 'bb')}")
    assert prediction.lang_pred == "bb"


def test_text_without_letters_or_in_unknown_script_scores_zero(spark, model):
    *non_alphabetic, unknown = predict(
        spark, model, None, "", "12 ?! ²", "\u0301", "किताब 中文"
    )
    assert [(row.lang_pred, row.score, row.spans) for row in non_alphabetic] == [
        ("und", 0, [])
    ] * 4
    assert (unknown.lang_pred, unknown.score, list(map(tuple, unknown.spans))) == (
        "aa",
        0,
        [(0, 8, "und")],
    )


def test_filter_drops_unseen_languages_and_gibberish_in_known_script(spark, model):
    # Synthetic inputs: random letters, a Polish sentence, and known-language text with substituted letters.
    gibberish = "".join(
        np.random.default_rng(0).choice(list("abcdefghijklmnopqrstuvwxyz    "), 600)
    )
    polish = (
        "Wczoraj wieczorem poszliśmy z przyjaciółmi do małej restauracji przy rynku. "
        * 5
    )
    unknown_lang_texts = [
        gibberish,
        polish,
        prose(108).translate(str.maketrans("ktnm", "pdlg")),
    ]
    known_lang_texts = [
        prose(109),
        prose(110, 5, "bb"),
        f"{prose(111)} Xavier Fjeldby",
        f"{prose(112)} {prose(113, 30, 'bb')}",
    ]
    assert all(row.score >= 0.3 for row in predict(spark, model, *unknown_lang_texts))
    filtered_df = filter_by_language(
        documents(spark, enumerate(unknown_lang_texts + known_lang_texts)), model
    )
    assert collect_row_counts(filtered_df, "text") == {
        (text,): 1 for text in known_lang_texts
    }


def test_edge_case_rows_are_predicted_and_filtered_without_shuffle(spark, model):
    docs = documents(spark, make_edge_case_documents())
    predictions_df = identify_languages(docs, model)
    expected = zip(
        [row[0] for row in make_edge_case_documents()],
        "und und und und aa aa aa aa bb aa und".split(),
    )
    assert collect_row_counts(predictions_df, "doc_id", "lang_pred") == Counter(
        expected
    )
    filtered_df = filter_by_language(docs, model, ["aa"])
    assert (
        collect_row_counts(filtered_df, "doc_id")
        == {(-5,): 1, (-6,): 2, (-7,): 1, (None,): 1}
        and filtered_df.columns == docs.columns
    )
    assert (
        "Exchange" not in get_physical_plan(predictions_df)
        and get_physical_plan(filtered_df).count("from_texts") == 1
    )


def test_model_fit_without_labels_predicts_undetermined(spark):
    docs = documents(spark, [(1, "kakiko")])
    empty_model = fit_language_model(docs)
    assert collect_row_counts(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == {("und", 0): 1}
    assert (
        filter_by_language(docs, empty_model).collect()
        == identify_languages(documents(spark, []), empty_model).collect()
        == []
    )
