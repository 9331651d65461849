"""Write and read token shards stored in training order.

The documents' token ids are concatenated into one stream, which is split into fixed-length sequences. A keyed
permutation maps each sequence id to its *slot*, its position in the training order. Each shard stores a range of
slots at a fixed stride, so a trainer reads the files sequentially and can resume at any slot with one seek.

A complete output folder contains ``shard-*.bin``, a Parquet ``index`` and ``layout.json``, which is written last.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillage.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    clean_text,
    iter_rows,
    lengths_to_offsets,
    splitmix64,
    slice_by_bytes,
)
from tillage.llm.storage import (
    resolve_filesystem,
    resolve_output_folder,
    whole_file,
    workspace,
)
from tillage.llm.tokens import ENCODING_SLICE_BYTES, ByteBpe
from tillage.operators.frames import alias_columns
from tillage.operators.scratch import materialize

FEISTEL_ROUNDS = 8

_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(["slot", "sequence_id", "n_tokens", "ids_crc32"], pa.int64())
    | {"doc_ids": pa.list_(pa.int64())}
)


def feistel_permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` through a keyed permutation of ``range(size)``.

    A Feistel network permutes a domain rounded up to the next power of four. Out-of-range values are brought
    back in range by cycle walking (Black and Rogaway, 2002), which takes fewer than four iterations on average.
    """
    half_bits = np.uint64(((size - 1).bit_length() + 1) // 2)
    mask = np.uint64(2 ** int(half_bits) - 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64(right + round_key) & mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """The metadata a reader needs to locate a slot in the shard files."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: str

    @classmethod
    def load(cls, folder: str) -> ShardLayout:
        fs, path = resolve_filesystem(f"{folder}/layout.json")
        with fs.open_input_file(path) as file:
            return cls(**json.loads(file.read()))

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def blocks(self, folder: str, shard: int, skip: int = 0) -> Iterator[np.ndarray]:
        """Yield a shard's sequences as matrices of bounded size, skipping the first ``skip`` sequences."""
        fs, path = resolve_filesystem(_shard_uri(folder, shard))
        with fs.open_input_file(path) as file:
            if file.size() != self.stride * min(
                self.shard_sequences, self.sequences - shard * self.shard_sequences
            ):
                raise OSError(f"{path} does not have the size that the layout gives")
            file.seek(skip * self.stride)
            while block := file.read(self.stride * max(1, SLICE_BYTES // self.stride)):
                yield np.frombuffer(block, self.dtype).reshape(-1, self.sequence_length)


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: ByteBpe,
    end_id: int,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    key: str = "epoch-0",
    waves: int = 4,
) -> ShardLayout:
    """Tokenize all documents and write them to an empty ``folder`` in training order.

    The output is deterministic for the given rows and ``key``, regardless of row order or partitioning. Texts are
    never truncated, so a long text spans multiple sequences. A null or empty text produces only ``end_id``.
    Duplicate rows and rows with a null id are written like any other. Empty input produces a layout with no shards.
    Other columns are ignored.

    Args:
        end_id: token id appended to each document and used to pad the last sequence of the stream.
        waves: number of slot ranges to shuffle one after another, to reduce peak disk usage.
    """
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, folder)
    dtype = tokenizer.narrowest_dtype(end_id)
    with workspace(spark):
        stream, total_tokens = _build_token_stream(docs, tokenizer, end_id, dtype, key)
        layout = ShardLayout(
            total_tokens, sequence_length, shard_sequences, dtype, end_id, key
        )
        chunks = _split_into_slots(stream, layout)
        shards_per_wave = max(1, -(-layout.shards // waves))
        for first_shard in range(0, max(1, layout.shards), shards_per_wave):
            _write_shard_range(
                chunks,
                folder,
                layout,
                range(first_shard, first_shard + shards_per_wave),
            )
    with whole_file(f"{folder}/layout.json") as file:
        file.write(json.dumps(asdict(layout)).encode())
    return layout


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Does not require a Spark session."""
    layout = ShardLayout.load(folder)
    if first_slot < layout.sequences:
        first_shard, skip = divmod(first_slot, layout.shard_sequences)
        for shard in range(first_shard, layout.shards):
            for block in layout.blocks(
                folder, shard, skip if shard == first_shard else 0
            ):
                yield from block


def verify_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read all shards and validate their checksums against the index.

    Returns:
        One row per ``slot`` with its ``shard`` and ``byte_offset``, its ``sequence_id`` in the stream, ``n_tokens``
        before padding, ordered ``doc_ids``, ``ids_crc32``, and ``is_intact`` (the stored bytes match that checksum).
    """
    layout = ShardLayout.load(folder)

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            crcs = np.array(
                [
                    zlib.crc32(row)
                    for block in layout.blocks(folder, shard)
                    for row in block
                ],
                np.int64,
            )
            yield pa.record_batch(
                {
                    "slot": shard * layout.shard_sequences + np.arange(len(crcs)),
                    "found": crcs,
                }
            )

    actual_checksums = spark.range(layout.shards).mapInArrow(
        compute_checksums, "slot bigint, found bigint"
    )
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )
    return index.join(actual_checksums.hint("merge"), "slot", "left").select(
        "slot",
        F.expr(f"slot DIV {layout.shard_sequences}").alias("shard"),
        (F.col("slot") % layout.shard_sequences * layout.stride).alias("byte_offset"),
        *index.columns[1:],
        F.col("ids_crc32").eqNullSafe(F.col("found")).alias("is_intact"),
    )


def _shard_uri(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _build_token_stream(
    docs: DataFrame, tokenizer: ByteBpe, end_id: int, dtype: str, key: str
) -> tuple[DataFrame, int]:
    """Return each document's ``ids`` with their ``start`` and ``end`` stream offsets, and the total token count."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        base = 0
        for rows in (
            batch[span]
            for batch in batches
            for span in slice_by_bytes(batch["text"], ENCODING_SLICE_BYTES)
        ):
            ids, offsets = tokenizer.encode(rows["text"], end_id)
            bounds = {
                "part": np.full(len(rows), partition_id),
                "start": base + offsets[:-1],
                "end": base + offsets[1:],
            }
            yield pa.record_batch(
                {
                    **bounds,
                    "doc_id": rows["doc_id"],
                    "ids": to_binary_array(offsets, ids.astype(dtype)),
                }
            )
            base += offsets[-1]

    rows = docs.select(F.col("doc_id").cast("bigint"), clean_text("text").alias("text"))
    # Duplicate rows are interchangeable, so it is safe to salt them with their source partition id.
    hashed = rows.select(
        "*",
        *alias_columns(
            draw=F.xxhash64(F.lit(key), "doc_id", "text"), origin=F.spark_partition_id()
        ),
    )
    ordered = hashed.repartitionByRange(
        "draw", "doc_id", "origin"
    ).sortWithinPartitions("draw", "doc_id")
    encoded = ordered.mapInArrow(
        encode, "part bigint, start bigint, end bigint, doc_id bigint, ids binary"
    )
    materialized = materialize(encoded, codec="zstd")

    # Collects only one token count per shuffle partition.
    lengths = dict(materialized.groupBy("part").agg(F.max("end")).collect())
    starts = lengths_to_offsets(
        np.array([lengths.get(part, 0) for part in range(max(lengths, default=0) + 1)])
    ).tolist()
    partition_offset = F.get(
        F.from_json(F.lit(json.dumps(starts)), "array<bigint>"),
        F.col("part").cast("int"),
    )
    return (
        materialized.withColumns(
            {name: partition_offset + F.col(name) for name in ("start", "end")}
        ),
        starts[-1],
    )


def _split_into_slots(stream: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries and assign each chunk the ``slot`` of its sequence."""

    @F.arrow_udf("bigint")
    def compute_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(
            feistel_permute(sequence_ids.to_numpy(), layout.sequences, layout.key)
        )

    length = layout.sequence_length
    itemsize = np.dtype(layout.dtype).itemsize
    sequence_id = F.col("sequence_id")
    spanned = F.explode(F.expr(f"sequence(start DIV {length}, (end - 1) DIV {length})"))
    start = F.greatest("start", sequence_id * length)
    end = F.least("end", (sequence_id + 1) * length)
    ids = F.substring(
        "ids",
        ((start - F.col("start")) * itemsize + 1).cast("int"),
        ((end - start) * itemsize).cast("int"),
    )
    chunks = stream.withColumn("sequence_id", spanned).select(
        "sequence_id", "doc_id", *alias_columns(start=start, ids=ids)
    )
    # Nondeterministic so that Spark does not copy the UDF into a filter on the slot and start a second Python worker.
    return chunks.withColumn("slot", compute_slots.asNondeterministic()(sequence_id))


def _write_shard_range(
    chunks: DataFrame, folder: str, layout: ShardLayout, shards: range
) -> None:
    """Write a contiguous range of shards and append their sequences to the index."""
    padding = np.array(layout.end_id, layout.dtype).tobytes()

    def write_shard(shard: int, rows: Iterable[dict]) -> pa.RecordBatch:
        index_rows = []
        with whole_file(_shard_uri(folder, shard)) as file:
            for group_key, slot_rows in groupby(
                rows, lambda row: (row["slot"], row["sequence_id"])
            ):
                doc_ids, parts = zip(
                    *[(row["doc_id"], row["ids"]) for row in slot_rows]
                )
                n_tokens = sum(map(len, parts)) // len(padding)
                sequence = b"".join(parts) + padding * (
                    layout.sequence_length - n_tokens
                )
                file.write(sequence)
                index_rows.append(
                    dict(
                        zip(
                            _INDEX_SCHEMA.names,
                            (*group_key, n_tokens, zlib.crc32(sequence), doc_ids),
                        )
                    )
                )
        return pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_rows in groupby(
            iter_rows(batches), lambda row: row["slot"] // layout.shard_sequences
        ):
            yield write_shard(shard, shard_rows)

    # Slots are uniformly distributed, so partition boundaries can be computed without sampling.
    n_partitions = min(
        len(shards), int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    shard_offset = F.expr(f"slot DIV {layout.shard_sequences}") - shards.start
    in_range = chunks.where(shard_offset.between(0, len(shards) - 1))
    in_range = in_range.repartitionById(
        n_partitions, F.floor(shard_offset * n_partitions / len(shards)).cast("int")
    )
    index = in_range.sortWithinPartitions("slot", "start").mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index", mode="append")
