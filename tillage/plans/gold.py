"""Gold layer: a star schema with one fact table, two dimensions and the retailer leaderboard."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.campaign import (
    ACCOUNT,
    MOBILE,
    count_listings,
    scale_by_listing_count,
    get_valid_tickets,
)
from tillage.functions.times import format_month, utc_date, utc_hour, utc_month
from tillage.jobs import job
from tillage.operators.calendars import build_calendar
from tillage.operators.frames import alias_columns, scalar
from tillage.operators.joins import many_to_many_join
from tillage.operators.parallel import run_concurrently
from tillage.operators.ranking import with_ranks
from tillage.operators.scratch import materialize_if_large
from tillage.plans import bronze, silver
from tillage.plans.bronze import BronzeView
from tillage.schemas import DATE, DOUBLE, FLAG, INT, LONG, TEXT, columns
from tillage.sources.lake import Lake
from tillage.sources.tables import TableSpec

# A retailer has one leaderboard row per location in which it is listed.
GEO_COLUMNS = ("state", "zone", "sales_region", "district")

_DIMENSION_ATTRIBUTES = (
    "erp_code",
    "legal_name",
    "state",
    "district",
    "sub_district",
    "sales_region",
    "zone",
    "mdt_hq",
    "status",
)

FACT = TableSpec(
    "gold",
    "fact_entries",
    columns(
        entry_id=TEXT,
        ticket_number=TEXT,
        farmer_mobile=TEXT,
        retailer_id=TEXT,
        entry_date=DATE,
        entry_hour=INT,
        year_month=TEXT,
        campaign_day=INT,
        quantity=INT,
        state_rate=DOUBLE,
        state=TEXT,
        district=TEXT,
        zone=TEXT,
        sales_region=TEXT,
        inventory_ledger_id=TEXT,
    ),
    partition_by="year_month",
)

DATES = TableSpec(
    "gold",
    "dim_date",
    columns(
        date=DATE,
        year=INT,
        month=INT,
        quarter=INT,
        week_of_year=INT,
        day_of_week=INT,
        day_name=TEXT,
        month_name=TEXT,
        year_month=TEXT,
        is_weekend=FLAG,
        campaign_day=INT,
    ),
)

RETAILERS = TableSpec(
    "gold",
    "dim_retailer",
    columns(
        retailer_id=TEXT,
        **dict.fromkeys(_DIMENSION_ATTRIBUTES, TEXT),
        retailer_full_name=TEXT,
    ),
)

LEADERBOARD = TableSpec(
    "gold",
    "retailer_leaderboard",
    columns(
        retailer_id=TEXT,
        **dict.fromkeys(GEO_COLUMNS, TEXT),
        total_entries=LONG,
        total_quantity=LONG,
        unique_farmers=LONG,
        first_entry_date=DATE,
        last_entry_date=DATE,
        legal_name=TEXT,
        retailer_full_name=TEXT,
        erp_code=TEXT,
        rank_in_zone=INT,
        rank_in_state=INT,
        rank_overall=INT,
    ),
)

TABLES = (FACT, DATES, RETAILERS, LEADERBOARD)

_SUNDAY, _SATURDAY = 1, 7


def to_fact_rows(enriched_df: DataFrame) -> DataFrame:
    """Rename the keys of geo-enriched entries to match the fact table, and add the UTC date, hour and month."""
    return enriched_df.withColumnsRenamed(
        {"id": "entry_id", ACCOUNT: "retailer_id"}
    ).withColumns(
        {
            "entry_date": utc_date("created_at"),
            "entry_hour": utc_hour("created_at"),
            "year_month": utc_month("created_at"),
        }
    )


def campaign_day(first_date: Column) -> Column:
    """Return the campaign day number of ``entry_date``, where ``first_date`` is day 1."""
    return F.datediff("entry_date", first_date) + 1


def fact_entries(enriched_df: DataFrame, tickets: DataFrame | None = None) -> DataFrame:
    """Build the entry-grain fact table. Day 1 of the campaign is the date of the earliest valid entry.

    Args:
        tickets: Valid entries to scan for the start date, if cheaper than scanning ``enriched_df``.
    """
    first_date = scalar(
        enriched_df if tickets is None else tickets, utc_date(F.min("created_at"))
    )
    return (
        to_fact_rows(enriched_df)
        .withColumn("campaign_day", campaign_day(first_date))
        .select(*FACT.schema.names)
    )


def date_dimension(tickets: DataFrame) -> DataFrame:
    """Build one row per day from the first to the last valid entry. The result is empty if no entry has a date.

    ``week_of_year`` is the ISO week while ``year`` is the calendar year, so do not group by them together.
    """
    calendar_df = build_calendar(
        tickets.select(F.col("entry_date").alias("date")), "date"
    )
    return calendar_df.select(
        "date",
        *alias_columns(
            year=F.year("date"),
            month=F.month("date"),
            quarter=F.quarter("date"),
            week_of_year=F.weekofyear("date"),
            day_of_week=F.dayofweek("date"),
            day_name=F.date_format("date", "EEEE"),
            month_name=F.date_format("date", "MMMM"),
            year_month=format_month("date"),
            is_weekend=F.dayofweek("date").isin(_SUNDAY, _SATURDAY),
            campaign_day=F.col("day_number"),
        ),
    )


def build_retailer_dimension(retailers: DataFrame) -> DataFrame:
    """Build one row per raw retailer row. Zone overrides are not applied, so group reports by the fact table's zone."""
    return retailers.select(
        F.col("buyer_account_id").alias("retailer_id"),
        *_DIMENSION_ATTRIBUTES,
        F.concat_ws(" ", "first_name", "last_name").alias("retailer_full_name"),
    )


def retailer_leaderboard(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate totals per retailer and rank by entry count within zone, within state and overall.

    An account with multiple dimension rows appears once per row, and each row counts toward the ranking.
    """
    return _ranked(
        facts.groupBy("retailer_id", *GEO_COLUMNS).agg(
            *_leaderboard_aggregates("quantity")
        ),
        dimension,
    )


def build_leaderboard_from_tickets(
    tickets: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Build the ``retailer_leaderboard`` without fact rows by aggregating per account before joining geography."""
    totals_df = tickets.groupBy(ACCOUNT).agg(*_leaderboard_aggregates("units"))
    geo_totals_df = scale_by_listing_count(
        totals_df.join(count_listings(retailers, GEO_COLUMNS), ACCOUNT, "left")
    )
    return _ranked(
        geo_totals_df.withColumnRenamed(ACCOUNT, "retailer_id"),
        build_retailer_dimension(retailers),
    )


def _leaderboard_aggregates(quantity: str) -> list[Column]:
    return alias_columns(
        entries=F.count("*"),
        quantity=F.sum(quantity),
        unique_farmers=F.count_distinct(MOBILE),
        first_entry_date=F.min("entry_date"),
        last_entry_date=F.max("entry_date"),
    )


def _ranked(totals_df: DataFrame, dimension: DataFrame) -> DataFrame:
    totals_df = totals_df.withColumnsRenamed(
        {"entries": "total_entries", "quantity": "total_quantity"}
    )
    names_df = dimension.select(
        "retailer_id", "legal_name", "retailer_full_name", "erp_code"
    )
    joined_df = many_to_many_join(
        materialize_if_large(totals_df), names_df, ["retailer_id"]
    )
    return with_ranks(
        joined_df,
        "total_entries",
        rank_in_zone=["zone"],
        rank_in_state=["state"],
        rank_overall=[],
    )


def build(spec: TableSpec, lake: Lake) -> int:
    """Rebuild a gold table from the stored ``entries_enriched`` and bronze retailers, and return its row count."""
    enriched_df = lake.read(silver.ENTRIES)
    dimension_df = build_retailer_dimension(lake.read(bronze.RETAILERS))
    builders = {
        FACT: lambda: fact_entries(enriched_df),
        DATES: lambda: date_dimension(to_fact_rows(enriched_df)),
        RETAILERS: lambda: dimension_df,
        LEADERBOARD: lambda: retailer_leaderboard(
            to_fact_rows(enriched_df), dimension_df
        ),
    }
    return lake.table(spec).replace(builders[spec]())


def derive(spec: TableSpec, raw: BronzeView) -> DataFrame:
    """Compute a gold table directly from bronze, for jobs that run without stored silver tables."""
    if spec is RETAILERS:
        return build_retailer_dimension(raw.read(bronze.RETAILERS))
    entries_df = raw.read(bronze.ENTRIES)
    tickets_df = get_valid_tickets(entries_df)
    if spec is DATES:
        return date_dimension(tickets_df)
    retailers_df = raw.read(bronze.RETAILERS)
    if spec is FACT:
        return fact_entries(silver.enrich_entries(entries_df, retailers_df), tickets_df)
    return build_leaderboard_from_tickets(tickets_df, retailers_df)


def refresh_fact_dependents(lake: Lake) -> None:
    """Rebuild the date dimension and the leaderboard from the stored fact table."""
    builders = _get_fact_dependent_builders(lake, lake.read(bronze.RETAILERS))
    run_concurrently(
        lake.spark,
        *[
            lambda spec=spec: lake.table(spec).replace(builders[spec]())
            for spec in builders
        ],
    )


def _get_fact_dependent_builders(
    lake: Lake, retailers: DataFrame
) -> dict[TableSpec, Callable[[], DataFrame]]:
    facts_df = lake.read(FACT)
    dimension_df = build_retailer_dimension(retailers)
    return {
        DATES: partial(date_dimension, facts_df),
        LEADERBOARD: partial(retailer_leaderboard, facts_df, dimension_df),
    }


def build_missing(raw: BronzeView, *specs: TableSpec) -> None:
    """Build any of the given gold tables that are missing, consistent with the stored fact table if it exists."""
    builders = (
        _get_fact_dependent_builders(raw.lake, raw.read(bronze.RETAILERS))
        if raw.lake.table(FACT).exists()
        else {}
    )

    def build_table(spec: TableSpec) -> None:
        raw.lake.table(spec).create_if_missing(
            builders.get(spec, partial(derive, spec, raw))
        )

    run_concurrently(raw.lake.spark, *[partial(build_table, spec) for spec in specs])


@job
def gold_fact_entries(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the entry-grain fact table with date parts, campaign day and geography."""
    return _rebuild(FACT, BronzeView.of(spark, source_dir, lake))


@job
def gold_dim_date(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the date dimension, covering every day of the campaign."""
    return _rebuild(DATES, BronzeView.of(spark, source_dir, lake))


@job
def gold_dim_retailer(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the retailer dimension: every raw retailer row, with the owner's full name."""
    return _rebuild(RETAILERS, BronzeView.of(spark, source_dir, lake))


@job
def gold_retailer_leaderboard(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write each retailer's totals with its zone, state and overall ranks."""
    return _rebuild(LEADERBOARD, BronzeView.of(spark, source_dir, lake))


def _rebuild(spec: TableSpec, raw: BronzeView) -> DataFrame:
    return raw.lake.store(spec, derive(spec, raw))
