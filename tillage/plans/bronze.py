"""Bronze layer: raw data from the four sources, plus ingestion metadata."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage import schemas
from tillage.functions.times import utc_month
from tillage.jobs import job
from tillage.operators.frames import prepend_literals, union_all
from tillage.operators.parallel import run_concurrently
from tillage.schemas import LONG, NUMBER, TEXT, TIME, columns
from tillage.settings import Settings
from tillage.sources.folder import Source, SourceFolder
from tillage.sources.lake import Lake
from tillage.sources.tables import TableSpec

_METADATA = columns(_ingested_at=TIME, _source=TEXT)
_EVENT_METADATA = columns(_METADATA, year_month=TEXT)

# The change event or export file a row came from. Both are null for rows ingested directly from the source.
LINEAGE_COLUMNS = columns(change_id=LONG, file_name=TEXT)

RETAILERS = TableSpec("bronze", "retailers", columns(schemas.RETAILERS, _METADATA))
ENTRIES = TableSpec(
    "bronze", "draw_entries", columns(schemas.ENTRIES, _EVENT_METADATA), "year_month"
)
INVENTORY = TableSpec(
    "bronze", "retailer_inventory", columns(schemas.INVENTORY, _METADATA)
)
LEDGER = TableSpec(
    "bronze", "retailer_ledger", columns(schemas.LEDGER, _EVENT_METADATA), "year_month"
)
TABLES = (RETAILERS, ENTRIES, INVENTORY, LEDGER)

_AMOUNT_COLUMNS = {
    ENTRIES.name: "quantity",
    INVENTORY.name: "stock_balance",
    LEDGER.name: "quantity_change",
}


def with_lineage_columns(spec: TableSpec) -> TableSpec:
    """Return the spec with ``LINEAGE_COLUMNS`` added. They read as null from files written without them."""
    return replace(spec, schema=columns(spec.schema, LINEAGE_COLUMNS))


def with_metadata(df: DataFrame, source_label: str | None = None) -> DataFrame:
    """Add the ingestion timestamp, source label, UTC month of ``created_at`` and any missing ``LINEAGE_COLUMNS``."""
    return df.withColumns(
        {
            **{
                field.name: F.lit(None).cast(field.dataType)
                for field in LINEAGE_COLUMNS
                if field.name not in df.columns
            },
            "_ingested_at": F.current_timestamp(),
            "_source": F.lit(source_label or Settings.of(df.sparkSession).source_label),
            "year_month": utc_month("created_at"),
        }
    )


@dataclass(frozen=True)
class BronzeView:
    """Reads bronze tables from the lake, falling back to source rows with ingestion metadata for missing tables.

    This allows a single derived table to be built without running ingestion first.
    """

    source: Source
    lake: Lake

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str, lake: Lake | None) -> BronzeView:
        return cls(SourceFolder(spark, source_dir), lake or Lake.scratch(spark))

    def read(self, spec: TableSpec) -> DataFrame:
        table = self.lake.table(spec)
        return (
            table.read()
            if table.exists()
            else with_metadata(self.source.read(spec.name)).select(*spec.schema.names)
        )


def land(source: Source, lake: Lake, *specs: TableSpec) -> dict[TableSpec, int]:
    """Overwrite the given bronze tables (all four by default) and return their row counts.

    No shuffle is needed: events arrive roughly in time order, so each task writes to few monthly partitions.
    """
    specs = specs or TABLES

    def ingest_table(spec: TableSpec) -> int:
        return lake.table(spec).replace(with_metadata(source.read(spec.name)))

    return dict(
        zip(
            specs,
            run_concurrently(
                lake.spark, *[partial(ingest_table, spec) for spec in specs]
            ),
        )
    )


def land_missing(source: Source, lake: Lake, *specs: TableSpec) -> None:
    """Ingest any of the given tables that are missing from the lake. The source is not read for existing tables."""

    def ingest_table(spec: TableSpec) -> None:
        lake.table(spec).create_if_missing(
            lambda: with_metadata(source.read(spec.name))
        )

    run_concurrently(lake.spark, *[partial(ingest_table, spec) for spec in specs])


@job
def bronze_ingest(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest the four sources into bronze unchanged, and return each stored row's ID, amount and metadata."""
    lake = lake or Lake.scratch(spark)
    land(SourceFolder(spark, source_dir), lake)
    return union_all(_summarize_landed_table(lake, spec) for spec in TABLES)


def _summarize_landed_table(lake: Lake, spec: TableSpec) -> DataFrame:
    amount = (
        F.col(_AMOUNT_COLUMNS[spec.name])
        if spec.name in _AMOUNT_COLUMNS
        else F.lit(None).cast(NUMBER)
    )
    month = F.col("year_month") if spec.partition_by else F.lit(None).cast(TEXT)
    summary_df = lake.read(spec).select(
        "id",
        "created_at",
        amount.alias("amount"),
        month.alias("year_month"),
        "_source",
        "_ingested_at",
    )
    return prepend_literals(summary_df, table_name=spec.name)
