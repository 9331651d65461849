"""Storage locations of the data lake layers, and table publishing for SQL clients."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillage.operators.parallel import run_concurrently
from tillage.operators.scratch import new_scratch_path
from tillage.sources.files import SharedPath, DoubleBufferedFolder
from tillage.sources.revisions import RevisionedTable
from tillage.sources.tables import StoredTable, TableSpec, compression

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """A data lake with one directory per layer under ``root``.

    Attributes:
        database: the catalog database under which tables are published.
        folders: per-layer location overrides, such as ``{"bronze": "s3a://raw/campaign"}``.
    """

    spark: SparkSession
    root: str
    database: str = "campaign"
    folders: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the checkpoint directory, with a unique database name."""
        lake = cls(
            spark, new_scratch_path(spark, "lake"), f"campaign_{uuid.uuid4().hex[:12]}"
        )
        log.info("no lake given; writing to %s", lake.root)
        return lake

    def path(self, layer: str, name: str = "") -> str:
        layer_dir = self.folders.get(layer, f"{self.root.rstrip('/')}/{layer}")
        return f"{layer_dir.rstrip('/')}/{name}"

    def table(self, spec: TableSpec) -> StoredTable:
        return (RevisionedTable if spec.keys else StoredTable)(
            self.spark, self.path(spec.layer, spec.name), spec
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table, log its row count and read it back."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str | None] | None = None,
    ) -> None:
        """Write tables to the serving layer and register them in the catalog, replacing any previous versions.

        Each table is exposed as a view over one of two backing tables. The views are switched only after all writes
        succeed, so dashboards keep working during a rebuild and after a failed one.
        """
        # The catalog would resolve a relative path against its own warehouse directory.
        serving_dir = SharedPath(self.spark, self.path("serving")).absolute()
        escaped_location = serving_dir.replace("\\", "\\\\").replace("'", "\\'")
        statement = f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION '{escaped_location}'"
        self.spark.sql(statement, args={"name": self.database})

        buffers = {
            name: DoubleBufferedFolder(SharedPath(self.spark, f"{serving_dir}/{name}"))
            for name in tables
        }

        def write_backing_table(name: str) -> None:
            # A run interrupted mid-switch can leave the view pointing at the table that is about to be overwritten.
            self._point(name, buffers[name].current(), tables[name].columns)
            target = buffers[name].idle()
            options = compression(tables[name])
            writer = tables[name].write.options(
                path=str(target), partitionOverwriteMode="static", **options
            )
            writer.saveAsTable(
                self._copy_name(name, target),
                "parquet",
                "overwrite",
                (partition_by or {}).get(name),
            )

        run_concurrently(
            self.spark, *[partial(write_backing_table, name) for name in tables]
        )
        for buffer in buffers.values():
            buffer.switch()
        for name, buffer in buffers.items():
            self._point(name, buffer.current(), tables[name].columns)

    def is_published(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def published(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def _copy_name(self, name: str, buffer_dir: SharedPath) -> str:
        return f"{self.database}.{name}__{buffer_dir.name}"

    def _point(
        self, name: str, buffer_dir: SharedPath | None, columns: Sequence[str]
    ) -> None:
        """Point the view at a backing table, using the order of ``columns`` if the column names match."""
        if buffer_dir is None or not self.spark.catalog.tableExists(
            self._copy_name(name, buffer_dir)
        ):
            return
        view = f"{self.database}.{name}"
        backing_table = self._copy_name(name, buffer_dir)
        if (
            self.is_published(name)
            and self.spark.catalog.getTable(view).tableType != "VIEW"
        ):
            self.spark.sql(f"DROP TABLE {view}")
        # Restore the column order, since the catalog puts the partition column last.
        select_list = (
            ", ".join(columns)
            if set(columns) == set(self.spark.table(backing_table).columns)
            else "*"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {select_list} FROM {backing_table}"
        )
