"""Integration tests for the jobs on the sample tables, the corpus pipeline and the CLI."""

from __future__ import annotations

import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from tests.llm.samples import (
    documents,
    edited,
    make_edge_case_documents,
    prose,
    collect_row_counts,
    table,
)
from tests.llm.test_quality import LABELS_SCHEMA
from tillage.llm import queries
from tillage.llm.__main__ import main


@pytest.mark.parametrize("job", [queries.url_verdicts, queries.near_duplicate_groups])
def test_job_matches_sql_definition(spark, medium_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(queries.load_sql_definition(job.__name__))
        result_df = job(spark, medium_dir)
        assert result_df.columns == expected.columns and collect_row_counts(
            result_df
        ) == Counter(expected.fetchall())


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions_df = queries.language_predictions(spark, medium_dir).filter("held_out")
    rows = predictions_df.join(
        queries.read_table(spark, medium_dir, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    assert all(0 <= row.score <= 1 for row in rows)


def test_calibrated_rules_reject_low_quality_documents_missed_by_base_rules(
    spark, large_dir
):
    quality_df = queries.quality_verdicts(spark, large_dir).filter("NOT base_failed")
    counts = collect_row_counts(
        quality_df.join(queries.read_table(spark, large_dir, "labels"), "doc_id"),
        "quality",
        "kept",
    )
    assert (
        counts[1, False] < 0.01 * counts[1, True]
        and counts[0, True] < 0.1 * counts[0, False]
    )


def test_packed_chunk_checksums_match_reference_tokenizer(
    spark, small_dir, library_ids
):
    docs = queries.read_table(spark, small_dir, "documents").collect()
    tokens_by_doc = {row.doc_id: [*library_ids(row.text), 1] for row in docs}
    chunks = queries.packed_pieces(spark, small_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    for chunk in chunks:
        tokens = np.array(tokens_by_doc[chunk.doc_id], "<u4")
        assert chunk.ids_crc32 == zlib.crc32(
            tokens[chunk.start :][: chunk.length]
        ) and chunk.doc_tokens == len(tokens)


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    main(
        [
            "training_shards",
            "--source",
            small_dir,
            "--folder",
            f"{tmp_path}/shards",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert set(
        collect_row_counts(spark.read.parquet(f"{tmp_path}/out"), "is_intact")
    ) == {(True,)}


def write_sources(spark, source_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{source_dir}/documents.parquet")
    table(spark, LABELS_SCHEMA, labels).write.parquet(f"{source_dir}/labels.parquet")
    return str(source_dir)


def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, library_ids, monkeypatch
):
    clean = [
        (n, prose(n + 10, 150, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["aa", "aa", "bb"] * 60)
    ]
    low_quality = (200, prose(200).replace(" ", "### "), "aa", "s0")
    unknown_script = (
        201,
        prose(201).translate(str.maketrans("kaiotnm", "καιοτνμ")),
        None,
        "s0",
    )
    duplicates = [
        (202, clean[0][1], "aa", "s1"),
        (203, edited(clean[1][1], 0, 1), "aa", "s2"),
    ]
    labels = [*[(row[0], 1) for row in clean], (200, 0)]
    source_dir = write_sources(
        spark,
        tmp_path,
        [*make_edge_case_documents(), *clean, low_quality, unknown_script, *duplicates],
        labels,
    )
    inputs = []

    def capture_input(stage):
        return lambda session, docs, sf_dir: inputs.append(
            collect_row_counts(docs)
        ) or stage(session, docs, sf_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, source_dir).collect()

    dropped = [
        Counter(row[0] for row in (before - after).elements())
        for before, after in zip(inputs, inputs[1:4])
    ]
    assert dropped == [
        Counter([-1, -2, -3, -4, None, 200]),
        Counter([201]),
        Counter([-6, 202, 203]),
    ]
    deduplicated, mixed = inputs[3:]
    assert (
        set(mixed) <= set(deduplicated) <= set(inputs[0]) and max(mixed.values()) == 2
    )
    token_counts = Counter(
        (chunk.doc_id, token)
        for chunk in chunks
        for token in np.frombuffer(chunk.ids, "<u2").tolist()
    )
    assert token_counts == Counter(
        (row[0], token)
        for row in mixed.elements()
        for token in [*library_ids(row[1]), 1]
    )


def test_language_filter_keeps_all_rows_of_unlabeled_corpus(spark, tmp_path):
    docs = documents(spark, [(n, prose(n), None, "s0") for n in range(3)])
    assert collect_row_counts(
        corpus_pipeline.filter_language(spark, docs, str(tmp_path))
    ) == collect_row_counts(docs)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_sources(spark, tmp_path, [], [])).collect()
        == []
    )
