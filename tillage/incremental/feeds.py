"""Shared helpers for applying change feeds.

Each stored row records the ``change_id`` that wrote it, or null if it was loaded from the source. This
makes results independent of batch boundaries, batch order and replays.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.operators.frames import filter_not_null
from tillage.operators.joins import lookup_join, sparse_join
from tillage.operators.ranking import greatest_per_key
from tillage.operators.scratch import materialize, materialize_if_large
from tillage.schemas import LONG, columns
from tillage.sources.revisions import RevisionedTable
from tillage.sources.tables import TableSpec


def with_change_id(spec: TableSpec) -> TableSpec:
    """Return ``spec`` with a ``change_id`` column, which reads as null from files written without it."""
    return replace(spec, schema=columns(spec.schema, change_id=LONG))


def get_pending_changes(
    stored: DataFrame, feed: DataFrame, source_rows_are_final: bool
) -> DataFrame:
    """Return the latest change per id, unless ``stored`` already contains that change or a later one.

    Args:
        source_rows_are_final: whether to skip changes to ids that were loaded from the source.
    """
    latest = materialize_if_large(greatest_per_key(feed, ["id"], ["change_id"]))
    existing = stored if source_rows_are_final else filter_not_null(stored, "change_id")
    stored_change_ids = existing.select("id", F.col("change_id").alias("held"))
    matched = sparse_join(
        stored_change_ids, latest.select("id", "change_id"), ["id"], "inner"
    )
    up_to_date = matched.filter(
        F.col("held").isNull() | (F.col("held") >= F.col("change_id"))
    )
    return sparse_join(latest, up_to_date.select("id").distinct(), ["id"], "left_anti")


def upsert_latest(
    table: RevisionedTable, incoming: DataFrame, order_by: Sequence[str]
) -> None:
    """Upsert ``incoming`` into ``table``, keeping the latest row per key according to ``order_by``.

    A stored row takes precedence over an identical incoming row, so a replay writes nothing.
    """
    keys = table.spec.keys
    candidates = incoming.select(
        *table.spec.schema.names, F.lit(False).alias("is_stored")
    )
    if table.exists():
        stored = table.matching(incoming.select(*keys))
        candidates = candidates.unionByName(stored.withColumn("is_stored", F.lit(True)))
    latest = greatest_per_key(candidates, keys, order_by)
    table.revise(materialize(latest.filter(~F.col("is_stored"))))


def apply_diff(table: RevisionedTable, stored: DataFrame, desired: DataFrame) -> None:
    """Replace the ``stored`` subset of ``table`` with ``desired``, writing only the keys whose rows differ.

    Neither DataFrame may contain duplicate rows.
    """
    column_names = table.spec.schema.names
    keys = table.spec.keys
    desired = materialize(desired.select(*column_names))
    diff = (
        desired.union(stored.select(*column_names))
        .groupBy(*column_names)
        .count()
        .filter(F.col("count") == 1)
    )
    changed_keys = materialize(diff.select(*keys).distinct())
    table.revise(
        lookup_join(desired, changed_keys, keys, "left_semi"), outdated=changed_keys
    )
