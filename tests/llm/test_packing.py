"""Tests for splitting documents into power-of-two token chunks and bucketing them by length."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    prose,
    collect_row_counts,
)
from tillage.llm.packing import bucket_chunks, chunk_documents

ROWS = [
    *make_edge_case_documents(),
    *[(n, prose(n, 3 * n)) for n in range(40)],
    (50, " a" * 2047),
    (51, " a" * 2048),
]


def expected_chunks(doc_id, token_ids):
    start = 0
    while start < len(token_ids):
        length = min(2048, 2 ** ((len(token_ids) - start).bit_length() - 1))
        yield doc_id, start, length, len(token_ids), np.array(
            token_ids[start : start + length], "<u4"
        ).tobytes()
        start += length


def test_every_token_belongs_to_exactly_one_chunk(spark, tokenizer, library_ids):
    expected = Counter(
        chunk
        for row in ROWS
        for chunk in expected_chunks(row[0], [*library_ids(row[1]), 1])
    )
    assert (
        collect_row_counts(
            chunk_documents(documents(spark, ROWS), tokenizer, end_id=1, dtype="<u4")
        )
        == expected
    )


def test_bucket_numbering_is_contiguous_regardless_of_query_plan(
    spark, spark_at_scale, tokenizer
):
    default_df, at_scale_df = (
        bucket_chunks(
            chunk_documents(documents(session, rows), tokenizer, 1, max_length=64),
            batch_tokens=128,
        )
        for session, rows in ((spark, ROWS), (spark_at_scale, ROWS[::-1]))
    )
    assert collect_row_counts(default_df) == collect_row_counts(at_scale_df)
    chunks = default_df.orderBy("sequence_id").collect()
    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    assert [chunk.length for chunk in chunks] == sorted(
        (chunk.length for chunk in chunks), reverse=True
    )
    batch_sizes = Counter((chunk.length, chunk.batch) for chunk in chunks)
    assert all(
        n * length == 128
        for (length, batch), n in batch_sizes.items()
        if (length, batch + 1) in batch_sizes
    )


def test_empty_input_returns_no_chunks(spark, tokenizer):
    assert (
        bucket_chunks(chunk_documents(documents(spark, []), tokenizer, 1)).collect()
        == []
    )


def test_max_length_must_be_power_of_two(spark, tokenizer):
    with pytest.raises(ValueError, match="power of two"):
        chunk_documents(documents(spark, []), tokenizer, 1, max_length=1000)
