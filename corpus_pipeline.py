"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
source table directory. Every stage but the last returns rows of ``docs`` with all columns preserved, regardless
of their names. Empty input produces empty output at every stage, and no stage truncates text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillage.llm.jaccard import drop_near_duplicates
from tillage.llm.language import fit_language_model, filter_by_language
from tillage.llm.packing import bucket_chunks, chunk_documents
from tillage.llm.quality import filter_by_quality
from tillage.llm.queries import EOS_TOKEN_ID, read_table, plan_training_mix
from tillage.llm.storage import workspace
from tillage.llm.tokens import ByteBpe
from tillage.operators.scratch import release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (including null or empty text) or the rules calibrated on ``labels``."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages learned from the ``lang`` column.

    ``lang`` may be null. If it is null in every row, there is no training data and no documents are dropped.
    """
    model = fit_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates (Jaccard >= 0.8 on five-word shingles), keeping one lowest-ID row per group."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, preserving its ID, to meet per-source targets. Null counts as a source."""
    return plan_training_mix(docs).sample(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into numbered token ID sequences with power-of-two lengths."""
    return bucket_chunks(chunk_documents(docs, ByteBpe.load(), EOS_TOKEN_ID))


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is materialized as Parquet and kept until the next completes."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with workspace(spark) as scope:
            result = scope.keep(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs
