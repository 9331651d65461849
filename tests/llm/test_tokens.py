"""Test the vectorized BPE tokenizer against the ``tokenizers`` library."""

from __future__ import annotations

import os
import random
import string
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    get_physical_plan,
    collect_row_counts,
)
from tillage.llm import tokens
from tillage.llm.tokens import ByteBpe, count_tokens

EDGE_CASE_FRAGMENTS = [
    *"'stmdlrveS1! \n\t\r\x0b\x1c\x85\xa0\u2003é\u0301中²\0",
    "'ll",
    "'re",
    "  ",
    "aaa",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
)


def assert_matches_reference_tokenizer(tokenizer, library_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(["skipped", *texts])[1:], end_id=1)
    expected = [library_ids(text) for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == [
        [*part, 1] for part in expected
    ]
    assert tokenizer.count(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


@settings(max_examples=600, deadline=None)
@given(texts=st.lists(TEXTS, max_size=8))
def test_token_ids_match_reference_tokenizer(tokenizer, library_ids, texts):
    assert_matches_reference_tokenizer(tokenizer, library_ids, texts)


def test_encodes_long_runs_and_code_points_across_unicode_planes(
    tokenizer, library_ids
):
    rng = random.Random(0)
    code_points = [cp for cp in range(0, 0x32000, 7) if not 0xD800 <= cp <= 0xDFFF]
    runs = [
        "a" * 9999,
        " " * 5001,
        "=-" * 3000,
        "".join(rng.choices("abcdefghij", k=20_000)),
    ]
    assert_matches_reference_tokenizer(
        tokenizer, library_ids, [*runs, "".join(f"a{chr(cp)}1 " for cp in code_points)]
    )


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.one_of(
            TEXTS, st.text("aehinrst", max_size=60), st.text("=-_.", max_size=60)
        ),
        max_size=8,
    )
)
def test_splitting_sequences_preserves_token_ids(tokenizer, library_ids, texts):
    with mock.patch.object(tokens, "LONG_SEQUENCE", 0):
        assert_matches_reference_tokenizer(tokenizer, library_ids, texts)


def test_long_word_needs_few_merge_iterations(tokenizer, library_ids):
    word = "".join(random.Random(0).choices(string.ascii_letters, k=100_000))
    assert_matches_reference_tokenizer(
        tokenizer, library_ids, [word, f"a few short words and {word[::-1]}"]
    )
    with mock.patch.object(
        tokens, "_without_overlaps", wraps=tokens._without_overlaps
    ) as merge_spy:
        tokenizer.count(pa.array([word]))
    assert merge_spy.call_count < 100 < 1000 < len(set(library_ids(word)))


def test_count_tokens_handles_edge_cases_without_shuffle(spark, tokenizer, library_ids):
    rows = [
        *make_edge_case_documents(),
        (1, "é<|endoftext|>"),
        (2, " a" * 512),
        (3, " a" * 513),
    ]
    counts_df = count_tokens(documents(spark, rows), tokenizer)
    expected_sizes = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text, *_ in rows
    ]
    assert collect_row_counts(counts_df) == Counter(
        (*size, size[2] > 512) for size in expected_sizes
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(documents(spark, []), tokenizer).collect() == []


def test_load_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
