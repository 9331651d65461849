"""Chains of returns and corrections in the stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.jobs import job
from tillage.operators.frames import filter_not_null
from tillage.operators.graphs import resolve_roots
from tillage.operators.joins import lookup_join
from tillage.operators.scratch import materialize
from tillage.sources.folder import SourceFolder


def resolve_correction_chains(ledger: DataFrame) -> DataFrame:
    """Resolve each movement that reverses another to the root movement of its chain.

    A ``reference_id`` that is not a ledger id, such as an invoice, ends the chain. If rows with the
    same id reference several movements, the smallest referenced id is used.
    """
    references = filter_not_null(ledger, "reference_id").select("id", "reference_id")
    ledger_ids = ledger.select(F.col("id").alias("reference_id"))
    matched_ids = lookup_join(
        ledger_ids,
        references.select("reference_id").distinct(),
        ["reference_id"],
        "left_semi",
    ).distinct()
    reversals = lookup_join(references, matched_ids, ["reference_id"], "left_semi")
    parents = materialize(
        reversals.groupBy("id").agg(F.min("reference_id").alias("parent_id"))
    )
    return resolve_roots(parents).withColumn("is_looped", F.col("root_id").isNull())


@job
def ledger_correction_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace every return or correction back to the original stock movement."""
    return resolve_correction_chains(SourceFolder(spark, source_dir).ledger)
