"""Load CSV records into typed tables, with either file-level or record-level validation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage import schemas
from tillage.functions.fields import empty_fields, null_fields
from tillage.jobs import job
from tillage.operators.frames import prepend_literals, alias_columns, union_all
from tillage.operators.joins import lookup_join
from tillage.operators.parallel import run_concurrently
from tillage.operators.scratch import materialize
from tillage.plans import bronze
from tillage.schemas import INT, LONG, TEXT, columns
from tillage.sources.csv_exports import (
    HEADER_RECORD,
    bad_records,
    is_bad_record,
    parse_typed_rows,
)
from tillage.sources.folder import SourceFolder
from tillage.sources.lake import Lake
from tillage.sources.tables import TableSpec

LOADED_TABLES = {
    name: TableSpec("loaded", name, columns(schema, file_name=TEXT))
    for name, schema in schemas.SOURCES.items()
}

CSV_ENTRIES = TableSpec(
    "bronze",
    "csv_entries",
    columns(columns(record_id=LONG), bronze.ENTRIES.schema),
    "year_month",
)

_BAD_RECORD_SCHEMA = columns(
    record_id=LONG,
    file_name=TEXT,
    record_no=INT,
    record_text=TEXT,
    reason=TEXT,
    bad_column=TEXT,
)
BAD_RECORDS = TableSpec("quarantine", "csv_records", _BAD_RECORD_SCHEMA)
BAD_ENTRY_RECORDS = TableSpec("quarantine", "csv_entries", _BAD_RECORD_SCHEMA)

_FILE_KEYS = ["file_name", "source_table"]


def validate_files(records_df: DataFrame) -> DataFrame:
    """Count the ``records`` (excluding the header) and ``bad_records`` in each file."""
    counts = alias_columns(
        records=F.count_if(F.col("record_no") != HEADER_RECORD),
        bad_records=F.count_if(is_bad_record()),
    )
    return records_df.groupBy(*_FILE_KEYS).agg(*counts)


def load_valid_files(records_df: DataFrame, lake: Lake) -> DataFrame:
    """Load files with no bad records into the four typed tables, and return every file's status and statistics.

    Files are validated in a first pass, so no writes need to be rolled back.
    """
    validation_df = materialize(validate_files(records_df))
    has_failed = F.col("bad_records") > 0
    valid_df = lookup_join(
        records_df,
        validation_df.filter(has_failed).select(*_FILE_KEYS),
        _FILE_KEYS,
        "left_anti",
    )

    def load_table(table_name: str) -> DataFrame:
        stored_df = lake.store(
            LOADED_TABLES[table_name],
            parse_typed_rows(valid_df, table_name, "file_name"),
        )
        schema = schemas.SOURCES[table_name]
        missing_counts = alias_columns(
            null_fields=null_fields(schema), empty_fields=empty_fields(schema)
        )
        return prepend_literals(
            stored_df.select("file_name", "created_at", *missing_counts),
            source_table=table_name,
        )

    loaded_df = union_all(
        run_concurrently(
            lake.spark, *[partial(load_table, name) for name in LOADED_TABLES]
        )
    )
    file_stats_df = loaded_df.groupBy(*_FILE_KEYS).agg(
        *alias_columns(
            rows_loaded=F.count("*"),
            null_fields=F.sum("null_fields"),
            empty_fields=F.sum("empty_fields"),
            first_created_at=F.min("created_at"),
            last_created_at=F.max("created_at"),
        )
    )
    return validation_df.join(file_stats_df, _FILE_KEYS, "left").select(
        *validation_df.columns,
        F.when(has_failed, "failed").otherwise("loaded").alias("status"),
        *[
            F.zeroifnull(name).alias(name)
            for name in ("rows_loaded", "null_fields", "empty_fields")
        ],
        "first_created_at",
        "last_created_at",
    )


@job
def csv_load(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load CSV exports into the four typed tables. A file with any bad record is rejected entirely."""
    return load_valid_files(
        SourceFolder(spark, source_dir).read("csv_records"), lake or Lake.scratch(spark)
    )


@job
def csv_quarantine(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine every CSV record that would fail the load, with its location and failure reason."""
    records_df = SourceFolder(spark, source_dir).read("csv_records")
    return (lake or Lake.scratch(spark)).store(BAD_RECORDS, bad_records(records_df))


@job
def csv_entries_to_bronze(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest valid records from the entry exports into bronze as typed rows, and quarantine the bad records."""
    lake, table_name = lake or Lake.scratch(spark), bronze.ENTRIES.name
    records_df = (
        SourceFolder(spark, source_dir)
        .read("csv_records")
        .filter(F.col("source_table") == table_name)
    )
    entries_df = parse_typed_rows(
        records_df.filter(~is_bad_record()), table_name, "record_id"
    )
    bronze_df, _ = run_concurrently(
        spark,
        lambda: lake.store(
            CSV_ENTRIES, bronze.with_metadata(entries_df, source_label="csv")
        ),
        lambda: lake.store(BAD_ENTRY_RECORDS, bad_records(records_df)),
    )
    return bronze_df.drop("_ingested_at", "_source")
