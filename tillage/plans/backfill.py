"""Backfill the bronze tables from CSV exports and propagate the new rows to the published star schema."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.jobs import job
from tillage.operators.frames import (
    alias_columns,
    filter_not_null,
    sum_columns,
    union_all,
)
from tillage.operators.joins import lookup_join
from tillage.operators.parallel import run_concurrently
from tillage.operators.scratch import materialize, materialize_counted
from tillage.plans import bronze, silver
from tillage.plans.csv_loading import validate_files
from tillage.plans.refresh import catch_up_star, compute_lake_totals, refresh_if_missing
from tillage.schemas import LONG, TEXT, columns
from tillage.sources.csv_exports import parse_typed_rows
from tillage.sources.folder import SourceFolder
from tillage.sources.freshness import build_if_stale
from tillage.sources.lake import Lake
from tillage.sources.tables import TableSpec

log = logging.getLogger(__name__)

FAILED_FILES = TableSpec(
    "quarantine",
    "csv_files",
    columns(file_name=TEXT, source_table=TEXT, records=LONG, bad_records=LONG),
)

_QUANTITY_COLUMNS = {
    **dict.fromkeys(["draw_entries", "entries_enriched", "fact_entries"], "quantity"),
    **dict.fromkeys(["farmer_profiles", "retailer_leaderboard"], "total_quantity"),
}


def append_csv_exports(records_df: DataFrame, lake: Lake) -> None:
    """Append files with no bad records to bronze, and record the rest in ``FAILED_FILES``.

    The load is idempotent: bronze rows track their source file and appends are atomic, so reprocessing adds no rows.
    """
    records_df = records_df.fillna("", ["file_name"])
    validation_df = materialize(validate_files(records_df))
    if failed_count := lake.table(FAILED_FILES).replace(
        validation_df.filter("bad_records > 0")
    ):
        log.warning(
            "%d files have bad records and are listed in %s",
            failed_count,
            lake.table(FAILED_FILES).path,
        )

    def append_new_files(spec: TableSpec) -> None:
        table = lake.table(bronze.with_lineage_columns(spec))
        table.recover()
        valid_df = validation_df.filter("bad_records = 0 AND records > 0").filter(
            F.col("source_table") == spec.name
        )
        ingested_df = (
            filter_not_null(table.read(), "file_name").select("file_name").distinct()
        )
        new_files_df, new_count = materialize_counted(
            valid_df.select("file_name").join(ingested_df, "file_name", "left_anti")
        )
        if new_count:
            parsed_df = parse_typed_rows(
                lookup_join(records_df, new_files_df, ["file_name"], "left_semi"),
                spec.name,
                "file_name",
            )
            table.append(bronze.with_metadata(parsed_df, source_label="csv"))

    run_concurrently(
        lake.spark, *[partial(append_new_files, spec) for spec in bronze.TABLES]
    )


@job
def csv_backfill_to_gold(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest each valid CSV export once, republish gold, and report monthly before/after totals for all tables.

    Missing tables are first built from the sources. Rerunning with the same files triggers no rebuild.
    """
    source = SourceFolder(spark, source_dir)
    lake = lake or Lake.scratch(spark)
    refresh_if_missing(source, lake)
    before_df = materialize(
        compute_lake_totals(lake, ["year_month"], {}).withColumnRenamed(
            "row_count", "rows_before"
        )
    )
    append_csv_exports(source.read("csv_records"), lake)
    refresh_ledger = partial(
        build_if_stale,
        lake,
        silver.build_ledger,
        reads=[bronze.LEDGER],
        writes=[silver.LEDGER],
    )
    run_concurrently(spark, partial(catch_up_star, lake), refresh_ledger)
    after_df = compute_lake_totals(lake, ["year_month"], _QUANTITY_COLUMNS)
    after_df = after_df.select(
        "*",
        *alias_columns(
            rows_after=F.col("row_count"), quantity_after=F.col("control_total")
        ),
    )
    grouped_totals = union_all([before_df, after_df]).groupBy(
        "layer", "table_name", "year_month"
    )
    return grouped_totals.agg(
        *sum_columns("rows_before", "rows_after", "quantity_after")
    )
