"""Precompute all dashboard reports from the lake tables.

Run separately, each report scans the entries and joins them to the retailers. Here the stored fact
table is aggregated once by retailer and once by hour, and most reports are derived from those aggregates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.campaign import ACCOUNT
from tillage.jobs import job
from tillage.operators.frames import prepend_literals, alias_columns, union_all
from tillage.operators.parallel import run_concurrently
from tillage.operators.scratch import materialize
from tillage.plans import bronze, gold
from tillage.reports import dashboard
from tillage.reports.farmers import compute_monthly_participation
from tillage.reports.retailers import (
    account_activity,
    get_top_retailers,
    profile_retailers,
)
from tillage.sources.folder import SourceFolder
from tillage.sources.lake import Lake
from tillage.stock.statements import movement_summary


def build_dashboard_reports(lake: Lake) -> dict[str, DataFrame]:
    """Build every dashboard report, keyed by the name of the job that computes the same rows from the sources."""
    facts = lake.read(gold.FACT).withColumnsRenamed(
        {"retailer_id": ACCOUNT, "quantity": "units"}
    )
    dimension = lake.read(gold.RETAILERS)

    def aggregate_facts(*keys: str) -> DataFrame:
        return materialize(
            facts.groupBy(*keys).agg(
                *alias_columns(entries=F.count("*"), quantity=F.sum("units"))
            )
        )

    by_retailer, by_hour, profiles = run_concurrently(
        lake.spark,
        partial(aggregate_facts, ACCOUNT, *gold.GEO_COLUMNS),
        partial(aggregate_facts, "zone", "entry_date", "entry_hour"),
        partial(profile_retailers, account_activity(facts), dimension),
    )
    return {
        "kpi_summary": dashboard.compute_campaign_kpis(by_retailer, facts),
        "zone_performance": dashboard.compare_zones(by_retailer),
        "state_drilldown": dashboard.compare_states(by_retailer),
        "geo_segmentation": dashboard.geographic_subtotals(by_retailer),
        "month_over_month": dashboard.monthly_trend(by_hour),
        "daily_tracking": dashboard.daily_trend(by_hour),
        "entry_hour_heatmap": dashboard.compute_hour_of_week_activity(by_hour),
        "campaign_participation": compute_monthly_participation(facts),
        "retailer_profile": profiles,
        "top_retailers": get_top_retailers(by_retailer, dimension),
        "inventory_movement": movement_summary(
            lake.read(bronze.LEDGER), lake.read(bronze.INVENTORY)
        ),
    }


@job
def dashboard_refresh(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute all dashboard reports from the lake, publish them for SQL queries and return their row counts.

    Any input tables missing from the lake are built first.
    """
    source, lake = SourceFolder(spark, source_dir), lake or Lake.scratch(spark)
    run_concurrently(
        spark,
        partial(
            gold.build_missing,
            bronze.BronzeView(source, lake),
            gold.FACT,
            gold.RETAILERS,
        ),
        partial(bronze.land_missing, source, lake, bronze.LEDGER, bronze.INVENTORY),
    )
    reports = build_dashboard_reports(lake)
    lake.publish(reports)
    row_counts = {
        name: lake.published(name).agg(F.count("*").alias("row_count"))
        for name in reports
    }
    return union_all(
        prepend_literals(count_df, table_name=name)
        for name, count_df in row_counts.items()
    )
