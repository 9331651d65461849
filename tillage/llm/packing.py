"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024, "Dataset Decomposition").

Each document is split into chunks according to the binary representation of its length. Every chunk is a separate
training sequence, so sequences never cross document boundaries or need padding. Chunks are bucketed by length,
and a trainer reads batches with a constant token count from each bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillage.llm.arrays import (
    to_binary_array,
    clean_text,
    lengths_to_offsets,
    slice_by_bytes,
)
from tillage.llm.storage import limit_arrow_batch_size
from tillage.llm.tokens import ENCODING_SLICE_BYTES, ByteBpe
from tillage.operators.frames import alias_columns
from tillage.operators.joins import lookup_join
from tillage.operators.scratch import materialize
from tillage.operators.timelines import with_window_measures, position

CHUNKS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

_STRIPE = ["length", "stripe"]
_STRIPES_PER_TASK = 8

# Shuffle size of a chunk row excluding its token ids, measured in tokens.
_ROW_OVERHEAD_TOKENS = 64


def chunk_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    end_id: int,
    max_length: int = 2048,
    dtype: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the token ids into chunks of power-of-two length.

    Texts are encoded without truncation. Null or empty text produces one chunk containing ``end_id``. Duplicate
    rows and rows with a null id are chunked normally, and empty input produces no chunks. Other columns are
    ignored. Does not shuffle.

    Returns:
        One row per chunk, longest first within a document: ``doc_id``, ``start``, ``length``, the document's
        ``doc_tokens``, and the ``ids`` as bytes of ``dtype``, which defaults to the tokenizer's narrowest dtype.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    chunk_sizes = max_length >> np.arange(max_length.bit_length())

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, doc_offsets = tokenizer.encode(batch["text"], end_id)
        doc_lengths = np.diff(doc_offsets)
        chunk_counts = doc_lengths[:, None] // chunk_sizes
        chunk_counts[:, 1:] &= 1
        lengths = np.repeat(
            np.tile(chunk_sizes, len(doc_lengths)), chunk_counts.ravel()
        )
        doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts.sum(axis=1))
        chunk_offsets = lengths_to_offsets(lengths)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": chunk_offsets[:-1] - doc_offsets[doc_indices],
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary_array(
                    chunk_offsets,
                    token_ids.astype(dtype or tokenizer.narrowest_dtype(end_id)),
                ),
            }
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                chunk_batch(batch[row_slice])
                for row_slice in slice_by_bytes(batch["text"], ENCODING_SLICE_BYTES)
            )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("bigint"), clean_text("text").alias("text")
    ).mapInArrow(chunk_partition, CHUNKS_SCHEMA)


def bucket_chunks(
    chunks: DataFrame, batch_tokens: int = 2**19, seed: int = 0
) -> DataFrame:
    """Bucket chunks by length, order each bucket by a seeded hash, and assign sequence and batch ids.

    The ids do not depend on partitioning. Identical chunks from duplicate rows get distinct sequence ids. One
    bucket may hold most of the chunks, so buckets are split into hash ranges (stripes) that are sorted in
    parallel. Existing ``sequence_id`` and ``batch`` columns are overwritten.

    Returns:
        ``chunks`` with a zero-based ``sequence_id`` across all buckets, longest chunks first, and the ``batch``
        index within the bucket. Every batch except a bucket's last contains ``batch_tokens`` tokens.
    """
    sort_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "*"), 1)
    hashed = materialize(
        chunks.select("length", *alias_columns(draw=sort_hash, piece=F.struct("*"))),
        codec="zstd",
    )
    striped = hashed.withColumn(
        "stripe", F.floor(F.col("draw") / 2.0**63 * _ranges_per_bucket(hashed))
    )

    # The global window stays small: the stripe count scales with shuffle partitions, not data size.
    count = F.col("count")
    stripe_window = Window.orderBy(F.desc("length"), "stripe")
    offset_cols = alias_columns(
        in_all=F.sum(count).over(stripe_window) - count,
        in_bucket=F.sum(count).over(stripe_window.partitionBy("length")) - count,
    )
    stripe_offsets = materialize(
        striped.groupBy(*_STRIPE).count().select(*_STRIPE, *offset_cols)
    )
    ranked = lookup_join(
        with_window_measures(striped, _STRIPE, ["draw"], place=position()),
        stripe_offsets,
        _STRIPE,
        "inner",
    )
    chunk = F.col("piece").withField("sequence_id", F.expr("in_all + place - 1"))
    chunk = chunk.withField(
        "batch", F.expr(f"(in_bucket + place - 1) * length DIV {batch_tokens}")
    )
    return ranked.select(chunk.alias("piece")).select("piece.*")


def _ranges_per_bucket(chunks: DataFrame) -> Column:
    """Return the number of hash ranges for each row's bucket, chosen to balance shuffle size across stripes."""
    # Safe to collect: there is only one row per power of two.
    weights = {
        length: count * (length + _ROW_OVERHEAD_TOKENS)
        for length, count in chunks.groupBy("length").count().collect()
    }
    n_stripes = _STRIPES_PER_TASK * int(
        chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    range_counts = {
        length: math.ceil(n_stripes * weight / sum(weights.values()))
        for length, weight in weights.items()
    }
    return F.coalesce(
        *[
            F.when(F.col("length") == length, n_ranges)
            for length, n_ranges in range_counts.items()
        ],
        F.lit(1),
    )
