"""Append-only stream history, stored in the lake so a micro-batch can look up rows from adjacent days."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillage.functions.times import format_month
from tillage.schemas import DATE, TEXT, columns
from tillage.sources.lake import Lake
from tillage.sources.tables import StoredTable, TableSpec


@dataclass(frozen=True)
class DailyAppendLog:
    """An append-only table with a ``day`` column and idempotent batch writes."""

    table: StoredTable

    @classmethod
    def of(cls, lake: Lake, name: str, schema: StructType) -> DailyAppendLog:
        spec = TableSpec(
            "live", name, columns(schema, day=DATE, year_month=TEXT), "year_month"
        )
        return cls(lake.table(spec))

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch unless an earlier attempt already wrote it."""
        self.table.append(
            batch_df.withColumn("year_month", format_month("day")),
            label=f"batch-{batch_id}",
        )

    def read(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given days, scanning only their month partitions."""
        months = {f"{day.year:04}-{day.month:02}" for day in days}
        return self.table.read(months).filter(F.col("day").isin(*days))


def collect_days(batch_df: DataFrame) -> set[date]:
    """Collect the distinct values of a batch's ``day`` column."""
    return {row.day for row in batch_df.select("day").distinct().collect()}


def expand_days(days: Iterable[date], before: int, after: int) -> set[date]:
    """Return the given dates plus the ``before`` days preceding and ``after`` days following each one."""
    return {
        day + timedelta(offset) for day in days for offset in range(-before, after + 1)
    }
