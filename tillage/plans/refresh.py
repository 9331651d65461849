"""Full refresh from the sources through bronze, silver and gold to the serving layer.

Each table is built from its stored upstream layer and fully overwritten, so a run that fails
at any point can safely be restarted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.jobs import job
from tillage.operators.frames import (
    prepend_literals,
    alias_columns,
    sum_or_zero,
    sum_columns,
    union_all,
)
from tillage.operators.parallel import run_concurrently
from tillage.plans import bronze, gold, silver
from tillage.schemas import NUMBER, TEXT
from tillage.sources.database import Database
from tillage.sources.folder import Source, SourceFolder
from tillage.sources.freshness import build_if_stale
from tillage.sources.lake import Lake
from tillage.sources.tables import TableSpec

# The column summed as each table's control total, used to reconcile quantities between layers.
CONTROL_COLUMNS = {
    silver.ENTRIES: "quantity",
    silver.FARMERS: "total_quantity",
    silver.LEDGER: "quantity_change",
    gold.FACT: "quantity",
    gold.DATES: "campaign_day",
    gold.RETAILERS: None,
    gold.LEADERBOARD: "total_quantity",
}


def build_entry_tables(lake: Lake) -> None:
    """Rebuild the two silver and four gold tables derived from the bronze entries and retailers."""
    silver.build_entries(lake)
    gold_builders = [partial(gold.build, spec, lake) for spec in gold.TABLES]
    run_concurrently(lake.spark, partial(silver.build_farmers, lake), *gold_builders)


def build_silver_and_gold(lake: Lake) -> None:
    """Rebuild the seven derived tables from stored bronze, running independent builds concurrently."""
    run_concurrently(
        lake.spark,
        partial(build_entry_tables, lake),
        partial(silver.build_ledger, lake),
    )


def publish_gold(lake: Lake) -> None:
    """Make the stored gold tables queryable as ``<database>.<table>``."""
    partition_by = {spec.name: spec.partition_by for spec in gold.TABLES}
    lake.publish({spec.name: lake.read(spec) for spec in gold.TABLES}, partition_by)


def catch_up_star(lake: Lake) -> None:
    """Rebuild the entry tables and publish gold, running each step only if its output is stale."""
    output_specs = [silver.ENTRIES, silver.FARMERS, *gold.TABLES]
    build_if_stale(
        lake,
        build_entry_tables,
        reads=[bronze.ENTRIES, bronze.RETAILERS],
        writes=output_specs,
    )
    build_if_stale(
        lake,
        publish_gold,
        reads=gold.TABLES,
        publishes=[spec.name for spec in gold.TABLES],
    )


def export_gold(lake: Lake, database: Database) -> DataFrame:
    """Overwrite the four gold tables in an external database, and return statistics for the exported data."""
    tables = {spec.name: lake.read(spec) for spec in gold.TABLES}
    for name, df in tables.items():
        database.replace_table(name, df)
    return describe_tables(tables)


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, column count and number of distinct values in its first column."""
    return union_all(
        prepend_literals(_compute_table_stats(df), table_name=name)
        for name, df in tables.items()
    )


def refresh(source: Source, lake: Lake) -> DataFrame:
    """Rebuild every layer and publish gold, then read each table back and return its row count."""
    bronze.land(source, lake)
    build_silver_and_gold(lake)
    publish_gold(lake)
    return union_all(
        prepend_literals(
            df.agg(F.count("*").alias("row_count")), layer=layer, table_name=name
        )
        for layer, name, df in _read_all_tables(lake)
    )


def refresh_if_missing(source: Source, lake: Lake) -> None:
    """Run the refresh steps that have missing output tables. The source is read only for missing bronze tables."""
    bronze.land_missing(source, lake, *bronze.TABLES)
    if not all(lake.table(spec).exists() for spec in (*silver.TABLES, *gold.TABLES)):
        build_silver_and_gold(lake)
    if not all(lake.is_published(spec.name) for spec in gold.TABLES):
        publish_gold(lake)


def compute_lake_totals(
    lake: Lake, group_by: Sequence[str], control_columns: Mapping[str, str]
) -> DataFrame:
    """Compute the ``row_count`` and exact ``control_total`` per group for all stored and published tables.

    ``group_by`` names string columns, which are null for tables that lack them. A table without a
    control column has a total of 0.
    """
    table_dfs = []
    for layer, name, df in _read_all_tables(lake):
        group_cols = [
            F.col(key) if key in df.columns else F.lit(None).cast(TEXT).alias(key)
            for key in group_by
        ]
        control_col = (
            F.expr(control_columns.get(name, "0")).cast(NUMBER).alias("control_total")
        )
        table_dfs.append(
            prepend_literals(
                df.select(*group_cols, control_col), layer=layer, table_name=name
            )
        )
    grouped = union_all(table_dfs).groupBy("layer", "table_name", *group_by)
    return grouped.agg(F.count("*").alias("row_count"), *sum_columns("control_total"))


@job
def full_refresh(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild bronze, silver and gold from the four sources, publish gold, and return each table's row count."""
    return refresh(SourceFolder(spark, source_dir), lake or Lake.scratch(spark))


@job
def silver_gold_build(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build silver and gold from stored bronze, and report row counts and control totals.

    The sources are read only for missing bronze tables.
    """
    lake = lake or Lake.scratch(spark)
    bronze.land_missing(
        SourceFolder(spark, source_dir),
        lake,
        bronze.RETAILERS,
        bronze.ENTRIES,
        bronze.LEDGER,
    )
    build_silver_and_gold(lake)
    return union_all(
        _compute_control_totals(lake, spec, column)
        for spec, column in CONTROL_COLUMNS.items()
    )


@job
def gold_publish(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the stored gold tables to the SQL catalog, and return statistics for the published tables.

    Missing gold tables are built first.
    """
    bronze_view = bronze.BronzeView.of(spark, source_dir, lake)
    gold.build_missing(bronze_view, *gold.TABLES)
    publish_gold(bronze_view.lake)
    return describe_tables(
        {spec.name: bronze_view.lake.published(spec.name) for spec in gold.TABLES}
    )


def _read_all_tables(lake: Lake) -> list[tuple[str, str, DataFrame]]:
    stored_tables = [
        (spec.layer, spec.name, lake.read(spec))
        for spec in (*bronze.TABLES, *silver.TABLES, *gold.TABLES)
    ]
    return stored_tables + [
        ("serving", spec.name, lake.published(spec.name)) for spec in gold.TABLES
    ]


def _compute_control_totals(
    lake: Lake, spec: TableSpec, column: str | None
) -> DataFrame:
    totals_df = lake.read(spec).agg(
        *alias_columns(
            row_count=F.count("*"), control_total=sum_or_zero(column or F.lit(0))
        )
    )
    return prepend_literals(totals_df, layer=spec.layer, table_name=spec.name)


def _compute_table_stats(df: DataFrame) -> DataFrame:
    return df.agg(
        *alias_columns(
            row_count=F.count("*"),
            column_count=F.lit(len(df.columns)),
            distinct_keys=F.count_distinct(df.columns[0]),
        )
    )
