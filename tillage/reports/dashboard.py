"""The campaign dashboard: summary KPIs, geographic breakdowns and trends.

The functions take pre-aggregated fact rows, as produced by ``campaign.aggregate_fact_totals``: any DataFrame
with ``entries``, ``quantity`` and the grouping columns. Where the dashboard toggles between those two
measures, the result contains both, identified by a ``kpi`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.campaign import ACCOUNT, MOBILE, aggregate_fact_totals, read_tickets
from tillage.functions.times import month_number, format_month_number, utc_hour
from tillage.jobs import job
from tillage.operators.calendars import fill_days, fill_periods
from tillage.operators.frames import (
    alias_columns,
    filter_not_null,
    sum_or_zero,
    sum_columns,
    union_all,
)
from tillage.sources.folder import SourceFolder

KPIS = ("entries", "quantity")

_GEO_LEVELS = ("zone", "state", "district")


def unpivot_kpis(totals: DataFrame) -> DataFrame:
    """Unpivot the two measure columns into rows of ``kpi`` and ``kpi_value``."""
    id_columns = [name for name in totals.columns if name not in KPIS]
    return totals.unpivot(id_columns, list(KPIS), "kpi", "kpi_value")


def compute_campaign_kpis(totals: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return one row of campaign KPIs. Farmer counts and dates need no retailer join, so they come from ``tickets``."""
    fact_metrics = totals.agg(
        *alias_columns(
            total_entries=sum_or_zero("entries"),
            total_quantity=sum_or_zero("quantity"),
            active_retailers=F.count_distinct(ACCOUNT),
        )
    )
    ticket_metrics = tickets.agg(
        *alias_columns(
            unique_farmers=F.count_distinct(MOBILE),
            first_entry_date=F.min("entry_date"),
            last_entry_date=F.max("entry_date"),
        )
    )
    metrics = union_all([fact_metrics, ticket_metrics])
    return metrics.agg(*[F.max(name).alias(name) for name in metrics.columns])


def compare_zones(totals: DataFrame) -> DataFrame:
    """Compute each zone's KPI values, active retailers and share of the total. Null zones form one group."""
    zone_totals = totals.groupBy("zone").agg(
        *sum_columns(*KPIS), F.count_distinct(ACCOUNT).alias("active_retailers")
    )
    share = _share_of("kpi_value", "kpi")
    return unpivot_kpis(zone_totals).select(
        "kpi", "zone", "kpi_value", "active_retailers", share.alias("share")
    )


def compare_states(totals: DataFrame) -> DataFrame:
    """Compute each state's KPI values, share and rank within its zone. A state listed in two zones appears in both."""
    state_kpis = unpivot_kpis(totals.groupBy("zone", "state").agg(*sum_columns(*KPIS)))
    rank = F.rank().over(Window.partitionBy("kpi", "zone").orderBy(F.desc("kpi_value")))
    share_and_rank = alias_columns(
        share_of_zone=_share_of("kpi_value", "kpi", "zone"), rank_in_zone=rank
    )
    return state_kpis.select("kpi", "zone", "state", "kpi_value", *share_and_rank)


def geographic_subtotals(totals: DataFrame) -> DataFrame:
    """Roll up by zone, state and district. ``geo_level`` distinguishes subtotals from groups with a null location."""
    level = (
        F.when(F.grouping("zone") == 1, "total")
        .when(F.grouping("state") == 1, "zone")
        .when(F.grouping("district") == 1, "state")
        .otherwise("district")
    )
    subtotals = totals.rollup(*_GEO_LEVELS).agg(
        level.alias("geo_level"),
        *sum_columns(*KPIS),
        F.count_distinct(ACCOUNT).alias("active_retailers"),
    )
    return subtotals.select("geo_level", *_GEO_LEVELS, *KPIS, "active_retailers")


def monthly_trend(totals: DataFrame) -> DataFrame:
    """Compute month-over-month change, zero-filling missing months. The percentage is null if the prior value is 0."""
    monthly_totals = (
        filter_not_null(totals, "entry_date")
        .groupBy(month_number("entry_date").alias("month"))
        .agg(*sum_columns(*KPIS))
    )
    monthly_kpis = unpivot_kpis(fill_periods(monthly_totals, "month").fillna(0, KPIS))
    prior = F.lag("kpi_value").over(Window.partitionBy("kpi").orderBy("month"))
    change = F.col("kpi_value") - prior
    return monthly_kpis.select(
        "kpi",
        format_month_number("month").alias("year_month"),
        "kpi_value",
        *alias_columns(
            prior_value=prior,
            value_change=change,
            percent_change=F.try_divide(change * 100.0, prior),
        ),
    )


def daily_trend(totals: DataFrame) -> DataFrame:
    """Compute both KPIs and their running totals for every day from the first entry to the last."""
    daily_totals = (
        filter_not_null(totals, "entry_date")
        .groupBy("entry_date")
        .agg(*sum_columns(*KPIS))
    )
    date_window = Window.orderBy("entry_date")
    running_totals = [
        F.sum(kpi).over(date_window).alias(f"{kpi}_to_date") for kpi in KPIS
    ]
    filled = fill_days(daily_totals, "entry_date").fillna(0, KPIS)
    return filled.select(
        "entry_date",
        F.row_number().over(date_window).alias("campaign_day"),
        *KPIS,
        *running_totals,
    )


def compute_hour_of_week_activity(totals: DataFrame) -> DataFrame:
    """Compute each zone's KPIs for all 168 hours of the week. ``totals`` needs ``entry_date`` and ``entry_hour``."""
    group_keys = ["zone", "day_of_week", "entry_hour"]
    with_weekday = filter_not_null(totals, "entry_date").withColumn(
        "day_of_week", F.dayofweek("entry_date")
    )
    hourly_totals = with_weekday.groupBy(*group_keys).agg(*sum_columns(*KPIS))
    # Collect each zone's active hours into a map (at most 168 entries), then look up every hour of the week.
    hour_of_week = F.struct(*group_keys[1:])
    measures = F.struct(*KPIS)
    zone_maps = hourly_totals.groupBy("zone").agg(
        F.map_from_entries(F.collect_list(F.struct(hour_of_week, measures))).alias(
            "week"
        )
    )
    hour_grid = zone_maps.withColumn(
        "day_of_week", F.explode(F.sequence(F.lit(1), F.lit(7)))
    ).withColumn("entry_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    hour_measures = F.try_element_at("week", hour_of_week)
    filled = hour_grid.select(
        *group_keys, *[F.zeroifnull(hour_measures[kpi]).alias(kpi) for kpi in KPIS]
    )
    return filled.withColumn("share_of_zone", _share_of("entries", "zone"))


@job
def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the summary KPIs: entries, quantity sold, retailers, farmers and the campaign's date range."""
    return compute_campaign_kpis(
        _read_fact_totals(spark, source_dir), read_tickets(spark, source_dir)
    )


@job
def zone_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare zones on each KPI, with their active retailers and their share of the total."""
    return compare_zones(_read_fact_totals(spark, source_dir, ["zone"]))


@job
def state_drilldown(
    spark: SparkSession, source_dir: str, zone: str | None = None
) -> DataFrame:
    """Drill down from each zone into its states: value, share of the zone and rank for each KPI.

    Args:
        zone: if given, filter to this zone.
    """
    totals = _read_fact_totals(spark, source_dir, ["zone", "state"])
    return compare_states(
        totals if zone is None else totals.filter(F.col("zone") == zone)
    )


@job
def geo_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report subtotals of entries, quantity and retailers by zone, state and district, with a grand total."""
    return geographic_subtotals(_read_fact_totals(spark, source_dir, _GEO_LEVELS))


@job
def month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the month-over-month change in each KPI, including months without activity."""
    return monthly_trend(_read_fact_totals(spark, source_dir, details=["entry_date"]))


@job
def daily_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report entries and quantity sold on every campaign day, with running totals."""
    return daily_trend(_read_fact_totals(spark, source_dir, details=["entry_date"]))


@job
def entry_hour_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each zone's entry activity by day of week (Sunday is 1) and UTC hour."""
    totals = _read_fact_totals(
        spark, source_dir, ["zone"], details=["entry_date", "created_at"]
    )
    return compute_hour_of_week_activity(
        totals.withColumn("entry_hour", utc_hour("created_at"))
    )


def _read_fact_totals(
    spark: SparkSession, source_dir: str, attributes=(), details=()
) -> DataFrame:
    return aggregate_fact_totals(
        read_tickets(spark, source_dir),
        SourceFolder(spark, source_dir).retailers,
        attributes,
        details,
    )


def _share_of(measure: str, *partition_keys: str) -> Column:
    return F.try_divide(
        measure, F.sum(measure).over(Window.partitionBy(*partition_keys))
    )
