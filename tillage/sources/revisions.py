"""Keyed merge-on-read tables, where the cost of an update is proportional to the data changed.

Changed keys are written as a numbered *revision* alongside the base files, and reads resolve each key to
the latest revision that contains it. Accumulated revisions are compacted into one to limit the directories read.
Once the revisions outgrow the base table, they are compacted into a new version of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.operators.frames import union_all
from tillage.operators.joins import equi_join, lookup_join
from tillage.operators.scratch import materialize_if_large
from tillage.schemas import FLAG, INT, columns
from tillage.settings import Settings
from tillage.sources.files import SharedPath
from tillage.sources.tables import StoredTable

MAX_OPEN_REVISIONS = 16

# A revision is committed by a marker with its number and one of these suffixes. A merged one supersedes all prior ones.
_PLAIN, _MERGED = ".done", ".merged"


class RevisionedTable(StoredTable):
    """A table whose spec has ``keys``. A key may have several rows, which are always replaced together."""

    def revise(self, rows: DataFrame, outdated: DataFrame | None = None) -> None:
        """Atomically upsert ``rows`` by key. An empty change set writes no revision.

        Both arguments are scanned more than once.

        Args:
            outdated: additional keys whose stored rows are deleted.
        """
        if not self.exists():
            self.replace(rows)
            return
        changes = self._conform(rows).withColumn("_is_kept", F.lit(True))
        if outdated is not None:
            changes = union_all([changes, outdated.select(*self.spec.keys)])
        if changes.isEmpty():
            return
        self._add(changes, _PLAIN)
        revision_bytes = self._revisions().size()
        base_bytes = self._copies().current().size() - revision_bytes
        if revision_bytes > max(base_bytes, Settings.of(self.spark).target_file_bytes):
            self.replace(self._in_sized_files(self.read()))
        elif len(self._open_numbers()) > MAX_OPEN_REVISIONS:
            self._add(self._newest_changes(), _MERGED)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching ``keys_df`` on its subset of the key columns, filtering before revisions are merged."""
        keys_df = materialize_if_large(keys_df.distinct())
        return self._revised(
            lambda df: lookup_join(
                df, keys_df, keys_df.columns, "left_semi", null_safe=True
            )
        )

    def _all_rows(self) -> DataFrame:
        return self._revised(lambda df: df)

    def _revised(self, prefilter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        base_df = prefilter(super()._all_rows())
        if not self._open_numbers():
            return base_df
        changes = prefilter(self._newest_changes())
        keys = self.spec.keys
        unchanged_df = equi_join(
            base_df, changes.select(*keys), keys, "left_anti", null_safe=True
        )
        return unchanged_df.union(changes.filter("_is_kept").select(*base_df.columns))

    def _newest_changes(self) -> DataFrame:
        paths = [
            str(self._revisions() / f"{revision:09}")
            for revision in self._open_numbers()
        ]
        changes = self.spark.read.schema(
            columns(self.spec.schema, _is_kept=FLAG, _revision=INT)
        ).parquet(*paths)
        if len(paths) == 1:
            return changes
        latest_revisions = changes.groupBy(*self.spec.keys).agg(
            F.max("_revision").alias("_revision")
        )
        return equi_join(
            changes,
            latest_revisions,
            latest_revisions.columns,
            "left_semi",
            null_safe=True,
        )

    def _add(self, changes: DataFrame, marker_suffix: str) -> None:
        revision = max(self._open_numbers(), default=0) + 1
        revision_df = changes.withColumn("_revision", F.lit(revision)).hint("rebalance")
        self._save(revision_df, self._revisions() / f"{revision:09}", partitioned=False)
        (self._revisions() / f"{revision:09}{marker_suffix}").touch()

    def _open_numbers(self) -> list[int]:
        markers = self._revisions().names(f"*{{{_PLAIN},{_MERGED}}}")
        start_index = max(
            (index for index, marker in enumerate(markers) if marker.endswith(_MERGED)),
            default=0,
        )
        return [int(marker.partition(".")[0]) for marker in markers[start_index:]]

    def _revisions(self) -> SharedPath:
        return self._copies().current() / "_revisions"
