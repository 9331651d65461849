"""Preview the effect of the change feeds before they are applied."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.functions.times import utc_month
from tillage.jobs import job
from tillage.operators.frames import prepend_literals, alias_columns, union_all
from tillage.operators.joins import sparse_join
from tillage.operators.scratch import materialize_if_large
from tillage.sources.folder import SourceFolder


@dataclass(frozen=True)
class Feed:
    """The rules that jobs follow to merge a change feed into its target ``table`` by id.

    Attributes:
        newest_by: the timestamp column that orders versions. If unset, or on a tie, the highest ``change_id`` wins.
        stored_is_final: whether the merge is insert-only, so existing ids are never updated.
    """

    name: str
    table: str
    newest_by: str | None = None
    stored_is_final: bool = False


FEEDS = (
    Feed("retailer_changes", "retailers", newest_by="updated_at"),
    Feed("entry_changes", "draw_entries"),
    Feed("ledger_changes", "retailer_ledger", stored_is_final=True),
)


def preview_feed(feed: Feed, changes: DataFrame, target: DataFrame) -> DataFrame:
    """Count a feed's ids by the month of their latest version and by its effect on ``target``.

    The ``kind`` is ``new`` for an unknown id, ``replay`` if all its target rows equal that version, and ``ignored``
    if a target row takes precedence. Otherwise it is ``moved`` if a target row is in another month, or else ``edited``.
    """
    row = F.struct(*target.columns)
    latest_version = F.max_by(
        row, F.struct(*filter(None, [feed.newest_by, "change_id"]))
    )
    latest_changes = changes.groupBy("id").agg(
        *alias_columns(version=latest_version, feed_rows=F.count("*"))
    )
    latest_changes = materialize_if_large(
        latest_changes.withColumn("year_month", utc_month("version.created_at"))
    )
    keep_existing = F.lit(feed.stored_is_final)
    if feed.newest_by:
        # Compare as structs so that null sorts lowest.
        keep_existing |= F.struct(feed.newest_by) > F.struct(
            f"version.{feed.newest_by}"
        )
    change_kind = (
        F.when(F.bool_and(row == F.col("version")), "replay")
        .when(F.bool_or(keep_existing), "ignored")
        .when(
            F.bool_and(utc_month("created_at").eqNullSafe(F.col("year_month"))),
            "edited",
        )
    )
    matched = (
        sparse_join(target, latest_changes, ["id"], "inner")
        .groupBy("id")
        .agg(change_kind.otherwise("moved").alias("kind"))
    )
    return (
        latest_changes.join(matched, "id", "left")
        .fillna("new", ["kind"])
        .groupBy("year_month", "kind")
        .agg(*alias_columns(ids=F.count("*"), feed_rows=F.sum("feed_rows")))
    )


@job
def change_feed_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the new, replayed, ignored, edited and moved ids in each change feed by month."""
    source = SourceFolder(spark, source_dir)
    return union_all(
        prepend_literals(
            preview_feed(feed, source.read(feed.name), source.read(feed.table)),
            table_name=feed.table,
        )
        for feed in FEEDS
    )
