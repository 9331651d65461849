"""Test shuffled training shards by reading them back and restoring the token stream order."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import documents, make_edge_case_documents, prose
from tillage.llm.shards import (
    feistel_permute,
    read_sequences,
    verify_shards,
    write_shards,
)

EOS_TOKEN_ID = 50256
ROWS = [*make_edge_case_documents(), *[(n, prose(n, 5 * n)) for n in range(30)]]


def write(docs_df, folder, tokenizer, **options):
    return write_shards(
        docs_df,
        str(folder),
        tokenizer,
        EOS_TOKEN_ID,
        sequence_length=64,
        shard_sequences=100,
        **options,
    )


def read_shard_bytes(folder):
    return {file.name: file.read_bytes() for file in folder.glob("*.bin")}


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shards") / "first epoch"
    return folder, write(documents(spark, ROWS), folder, tokenizer)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_feistel_permute_returns_a_permutation(size):
    assert sorted(feistel_permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_is_pseudorandom_and_depends_on_key():
    indices = np.arange(5000)
    slots_a, slots_b = (feistel_permute(indices, len(indices), key) for key in "ab")
    assert all(
        abs(np.corrcoef(slots_a, other)[0, 1]) < 0.05
        for other in (indices, slots_b, np.roll(slots_a, 1))
    )
    assert 10**14 < feistel_permute(indices, 10**15, "a").max() < 10**15


def test_shards_round_trip_every_document(spark, written, library_ids):
    folder, layout = written
    sequences = np.array(list(read_sequences(str(folder))))
    slots = feistel_permute(np.arange(layout.sequences), layout.sequences, layout.key)
    stream, padding = np.split(sequences[slots].ravel(), [layout.tokens])
    actual = Counter(
        tuple(ids[:-1])
        for ids in np.split(stream, np.flatnonzero(stream == EOS_TOKEN_ID) + 1)[:-1]
    )
    assert actual == Counter(tuple(library_ids(row[1])) for row in ROWS)
    assert len(padding) < 64 and set(padding) <= {EOS_TOKEN_ID}

    index = verify_shards(spark, str(folder)).orderBy("sequence_id").collect()
    assert [(row.slot, row.shard, row.byte_offset) for row in index] == [
        (n, n // 100, n % 100 * 128) for n in slots
    ]
    assert (
        all(row.is_intact for row in index)
        and sum(row.n_tokens for row in index) == layout.tokens
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        row[0] for row in ROWS
    }


def test_reading_resumes_at_any_slot(written):
    folder, layout = written
    all_sequences = [sequence.tolist() for sequence in read_sequences(str(folder))]
    for slot in (
        1,
        99,
        100,
        257,
        layout.sequences - 1,
        layout.sequences,
        layout.sequences + 1,
    ):
        assert [
            sequence.tolist() for sequence in read_sequences(str(folder), slot)
        ] == all_sequences[slot:]


def test_shards_are_deterministic_and_corruption_is_detected(
    spark, written, tokenizer, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write(documents(session, ROWS[::-1]), tmp_path, tokenizer, waves=1)
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])

    # Simulate a corrupted shard.
    with open(tmp_path / "shard-00000001.bin", "r+b") as shard:
        shard.write(b"\xff\xff")
    assert [
        row.slot
        for row in verify_shards(spark, str(tmp_path)).filter("NOT is_intact").collect()
    ] == [100]


def test_empty_input_writes_no_shards_and_existing_output_raises(
    spark, tokenizer, tmp_path
):
    assert write(documents(spark, []), tmp_path, tokenizer).shards == 0
    assert (
        list(read_sequences(str(tmp_path)))
        == verify_shards(spark, str(tmp_path)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write(documents(spark, ROWS), tmp_path, tokenizer)
