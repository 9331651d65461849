"""Streaming ingestion of entries, either raw or deduplicated."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillage import schemas
from tillage.campaign import get_valid_tickets
from tillage.functions.times import utc_month
from tillage.jobs import job
from tillage.operators.joins import equi_join, lookup_join
from tillage.plans import bronze
from tillage.schemas import TEXT, columns
from tillage.sources.files import SharedPath
from tillage.sources.folder import SourceFolder
from tillage.sources.lake import Lake
from tillage.sources.tables import StoredTable, TableSpec
from tillage.streaming.sinks import run_foreach_batch, run_stream

# A redelivered ticket can differ from the original only in its notification columns.
DELIVERY_SCHEMA = StructType(
    [field for field in schemas.ENTRIES if not field.name.startswith("notification_")]
)

DELIVERIES = TableSpec(
    "live", "entry_deliveries", columns(DELIVERY_SCHEMA, year_month=TEXT), "year_month"
)


def land_entries(
    lake: Lake,
    entries: DataFrame,
    every: str | None,
    then: Callable[[], None] | None = None,
) -> None:
    """Append each micro-batch exactly once to the bronze entries table that feeds silver.

    The optional ``then`` callback runs after each append. A stream without a checkpoint starts from the
    first source file, so it raises ``ValueError`` if the table is already populated.
    """
    table = lake.table(bronze.ENTRIES)
    table.create_if_missing(lambda: lake.spark.createDataFrame([], table.spec.schema))
    if (
        not SharedPath(lake.spark, lake.path("progress", table.spec.name)).exists()
        and not table.read().isEmpty()
    ):
        raise ValueError(
            f"{table.root} already holds entries, which a new stream would land a second time"
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(bronze.with_metadata(batch_df), label=f"batch-{batch_id}")
        if then:
            then()

    run_stream(entries.writeStream.foreachBatch(append_batch), lake, table.spec, every)


def append_first_deliveries(
    table: StoredTable, deliveries: DataFrame, batch_id: int
) -> None:
    """Append the distinct deliveries that are not already in the table.

    Deduplicating against the target table avoids unbounded streaming state and makes batch
    replays idempotent. A duplicate has the same timestamp as its original, so only the batch's
    month partitions need to be scanned.
    """
    new_deliveries = deliveries.distinct()
    if table.exists():
        existing = table.read(table.partitions_of(deliveries))
        duplicate_candidates = lookup_join(
            existing, deliveries.select("id").distinct(), ["id"], "left_semi"
        )
        new_deliveries = equi_join(
            new_deliveries,
            duplicate_candidates,
            deliveries.columns,
            "left_anti",
            null_safe=True,
        )
    table.append(new_deliveries)


@job
def stream_bronze_ingest(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream entries into a month-partitioned bronze table, writing each source row exactly once."""
    lake = lake or Lake.scratch(spark)
    land_entries(lake, SourceFolder(spark, source_dir).stream("draw_entries"), every)
    return lake.read(bronze.ENTRIES)


@job
def stream_entries_dedup(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate the entry stream and deduplicate redelivered tickets."""
    tickets = get_valid_tickets(SourceFolder(spark, source_dir).stream("draw_entries"))
    deliveries = tickets.select(
        *DELIVERY_SCHEMA.names, utc_month("created_at").alias("year_month")
    )
    deduplicated = run_foreach_batch(
        lake or Lake.scratch(spark),
        DELIVERIES,
        deliveries,
        append_first_deliveries,
        every,
    )
    return deduplicated.select(*DELIVERY_SCHEMA.names)
