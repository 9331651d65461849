"""Lake tables, stored as plain Parquet directories that any tool can read.

A table is always fully readable, even after an interrupted job:

* A full overwrite writes a new version alongside the old one, and then activates it.
* Partition overwrites and appends are staged first. Once a staging directory is marked ready, reads
  include it, and ``recover`` can always finish applying it.

There is no transaction log. A table supports one writer at a time, and a query that is running
while partitions are overwritten must be retried.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillage.operators.joins import sparse_join
from tillage.operators.scratch import observe_row_count, materialize_if_large
from tillage.schemas import is_high_cardinality
from tillage.settings import Settings
from tillage.sources.files import SharedPath, DoubleBufferedFolder

log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Staging metadata: a manifest of what to overwrite, a write-complete marker, and a marker set after recovery.
_INTENT = "_INTENT.json"
_READY = "_READY"
_APPLIED = "_APPLIED"

# Table subdirectory with an empty marker file for each labelled append.
_LABELS = "_labels"

Layout = Callable[[DataFrame], DataFrame]


def compression(df: DataFrame) -> dict[str, str]:
    """Return Parquet writer options. Snappy cannot compress UUIDs, whereas zstd halves them even at its fastest level.

    Dictionary encoding is disabled for high-cardinality columns, where Parquet would build and discard one per file.
    """
    encoding = {
        f"parquet.enable.dictionary#{field.name}": "false"
        for field in df.schema
        if is_high_cardinality(field)
    }
    codec = Settings.of(df.sparkSession).table_codec
    return {
        "compression": codec,
        "parquet.compression.codec.zstd.level": "1",
        **encoding,
    }


class IncompleteTableError(RuntimeError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class TableSpec:
    """A table's location, schema and partitioning. Tables with ``keys`` are updated through revisions."""

    layer: str
    name: str
    schema: StructType
    partition_by: str | None = None
    keys: tuple[str, ...] = ()


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table under one root directory. Every write is validated against the declared schema."""

    spark: SparkSession
    root: str
    spec: TableSpec

    @property
    def path(self) -> str:
        """The directory of the active version."""
        if active_dir := self._copies().current():
            return str(active_dir)
        raise IncompleteTableError(
            f"{self.root} is missing; run the job that writes it"
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._copies().current() is not None

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        df = self._all_rows()
        return df if partitions is None else df.filter(self.is_in(partitions))

    def replace(self, df: DataFrame, file_rows: int | None = None) -> int:
        """Overwrite the table's data and schema, and return the row count. ``df`` may read from the old version.

        Args:
            file_rows: the maximum number of rows per output file.
        """
        self.recover()
        observed_df, observation = observe_row_count(self._conform(df))
        buffer = self._copies()
        self._save(observed_df, buffer.idle(), file_rows=file_rows)
        buffer.switch()
        row_count = observation.get["rows"]
        log.info("%s.%s: %d rows", self.spec.layer, self.spec.name, row_count)
        return row_count

    def create_if_missing(self, build: Callable[[], DataFrame]) -> None:
        """Recover any interrupted update, then create the table from ``build`` if it has no committed version."""
        self.recover()
        if not self.exists():
            self.replace(build())

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Atomically append ``df`` to the table.

        Args:
            label: an idempotency key. The append is skipped if this version of the table has already recorded it.
        """
        self.create_if_missing(lambda: df.limit(0))
        if label and (self._copies().current() / _LABELS / label).exists():
            return
        with self._staging(df, [], label) as staging_dir:
            self._apply(staging_dir, [])

    def rewrite(
        self, df: DataFrame, partitions: Sequence, layout: Layout | None = None
    ) -> None:
        """Overwrite ``partitions`` with rows that may be derived from them.

        Args:
            df: the complete new contents of the overwritten partitions.
            layout: controls the file layout of the staged rows without changing the data.
        """
        if partitions:
            with self._staging(df, partitions) as staging_dir:
                self._apply(staging_dir, partitions, layout)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` into a partitioned table, replacing rows that match on ``keys`` and inserting the rest.

        Only partitions that gain or lose a row are rewritten. ``df`` is scanned more than once.
        """
        self.recover()
        if df.isEmpty():
            return
        keys_df = materialize_if_large(df.select(*keys).distinct())
        partition_col = self.spec.partition_by
        matched_df = sparse_join(
            self.read().select(*keys, partition_col),
            keys_df,
            keys,
            "left_semi",
            null_safe=True,
        )
        affected_partitions = self.partitions_of(
            matched_df.select(partition_col).union(df.select(partition_col))
        )
        unchanged_df = sparse_join(
            self.read(affected_partitions), keys_df, keys, "left_anti", null_safe=True
        )
        self.rewrite(
            unchanged_df.unionByName(self._in_sized_files(self._conform(df))),
            affected_partitions,
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values in ``df``, expected to be a short list of months."""
        return [
            row[0] for row in df.select(self.spec.partition_by).distinct().collect()
        ]

    def is_in(self, partitions: Collection) -> Column:
        """Build a filter for the given partition values, which may include None."""
        partition_col = F.col(self.spec.partition_by)
        predicate = partition_col.isin(
            [value for value in partitions if value is not None]
        )
        return predicate | partition_col.isNull() if None in partitions else predicate

    def recover(self) -> None:
        """Finish applying any update that an earlier run staged but did not complete.

        Uses the schema and partitioning in the manifest, since that run may have had more columns than this one.
        """
        for staging_dir in self._pending_stages():
            log.warning(
                "finishing the interrupted update in %s, which can then be deleted",
                staging_dir,
            )
            manifest = json.loads((staging_dir / _INTENT).read_text())
            spec = replace(
                self.spec,
                schema=StructType.fromJson(manifest["schema"]),
                partition_by=manifest["partition_by"],
            )
            replace(self, spec=spec)._apply(staging_dir, manifest["only"])
            (staging_dir / _APPLIED).touch()

    def _copies(self) -> DoubleBufferedFolder:
        return DoubleBufferedFolder(SharedPath(self.spark, self.root))

    def _all_rows(self) -> DataFrame:
        df = self._scan(self.path)
        for staging_dir in self._pending_stages():
            if overwritten_partitions := json.loads(
                (staging_dir / _INTENT).read_text()
            )["only"]:
                df = df.filter(~self.is_in(overwritten_partitions).eqNullSafe(True))
            df = df.union(self._scan(str(staging_dir)))
        return df

    @contextmanager
    def _staging(
        self, df: DataFrame, partitions: Sequence, label: str | None = None
    ) -> Iterator[SharedPath]:
        """Stage ``df`` and yield the ready staging directory, which is removed only if the block succeeds."""
        staging_dir = self._stages() / uuid.uuid4().hex
        self._save(self._conform(df), staging_dir)
        if label:
            (staging_dir / _LABELS / label).touch()
        manifest = {
            "schema": self.spec.schema.jsonValue(),
            "partition_by": self.spec.partition_by,
            "only": partitions,
        }
        (staging_dir / _INTENT).write_text(json.dumps(manifest))
        (staging_dir / _READY).touch()
        yield staging_dir
        # Delete the marker first so that a partially deleted staging directory never appears ready.
        (staging_dir / _READY).remove()
        staging_dir.remove()

    def _stages(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/staged")

    def _pending_stages(self) -> list[SharedPath]:
        staging_root = self._stages()
        staging_dirs = [staging_root / name for name in staging_root.names()]
        return [
            path
            for path in staging_dirs
            if (path / _READY).exists() and not (path / _APPLIED).exists()
        ]

    def _apply(
        self,
        staging_dir: SharedPath,
        partitions: Sequence,
        layout: Layout | None = None,
    ) -> None:
        active_dir = self._copies().current()
        if not partitions:
            for name in [*staging_dir.names("[!_]*"), *staging_dir.names(_LABELS)]:
                (staging_dir / name).move_into(active_dir)
            return
        staged_df = self._scan(str(staging_dir))
        self._save(layout(staged_df) if layout else staged_df, active_dir, partial=True)
        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        for dir_name in set(map(self._partition_folder, partitions)) - set(
            staging_dir.names()
        ):
            self._save(
                staged_df.drop(self.spec.partition_by).limit(0),
                active_dir / dir_name,
                partitioned=False,
            )

    def _partition_folder(self, value: object) -> str:
        return f"{self.spec.partition_by}={_NULL_PARTITION if value is None else value}"

    def _scan(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.spec.schema)
            .parquet(path)
            .selectExpr(*self.spec.schema.names)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        projected_df = df.selectExpr(*self.spec.schema.names)
        for actual, expected in zip(projected_df.schema, self.spec.schema):
            if actual.dataType != expected.dataType:
                raise TypeError(
                    f"{self.spec.name}.{actual.name} must be {expected.dataType}, not {actual.dataType}"
                )
        return projected_df

    def _in_sized_files(self, df: DataFrame) -> DataFrame:
        """Add a rebalance hint so that adaptive query execution coalesces small partitions and splits skewed ones."""
        return df.hint("rebalance", *filter(None, [self.spec.partition_by]))

    def _save(
        self,
        df: DataFrame,
        path: SharedPath,
        partitioned: bool = True,
        partial: bool = False,
        file_rows: int | None = None,
    ) -> None:
        options = compression(df)
        writer = df.write.options(
            partitionOverwriteMode="dynamic" if partial else "static", **options
        )
        if file_rows:
            writer = writer.option("maxRecordsPerFile", file_rows)
        writer.parquet(
            str(path),
            mode="overwrite",
            partitionBy=self.spec.partition_by if partitioned else None,
        )
