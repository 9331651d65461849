"""Source tables stored as Parquet, with one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillage import schemas
from tillage.settings import Settings


class Source(Protocol):
    """Interface for reading the operational tables by name, with their declared schemas."""

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class SourceFolder:
    """The source tables, change feeds and CSV records under one path on any Spark-supported file system."""

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.INPUTS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream, in micro-batches of bounded size."""
        reader = self.spark.readStream.schema(schemas.INPUTS[name])
        reader = reader.option(
            "maxBytesPerTrigger", Settings.of(self.spark).stream_batch_bytes
        )
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")

    @property
    def retailers(self) -> DataFrame:
        return self.read("retailers")

    @property
    def entries(self) -> DataFrame:
        return self.read("draw_entries")

    @property
    def inventory(self) -> DataFrame:
        return self.read("retailer_inventory")

    @property
    def ledger(self) -> DataFrame:
        return self.read("retailer_ledger")
