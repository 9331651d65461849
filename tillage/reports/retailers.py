"""Retailer-level reports: profiles, rankings, rolling metrics and ABC classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.campaign import (
    ACCOUNT,
    MOBILE,
    aggregate_fact_totals,
    has_farmer,
    count_listings,
    read_tickets,
    scale_by_listing_count,
)
from tillage.functions.times import (
    month_number,
    format_month_number,
    utc_date,
    utc_month,
)
from tillage.jobs import job
from tillage.operators.frames import alias_columns, filter_not_null, sum_columns
from tillage.operators.joins import lookup_join, many_to_many_join
from tillage.operators.ranking import compute_score_distribution, with_ranks
from tillage.operators.scratch import materialize_if_large
from tillage.plans.gold import GEO_COLUMNS, build_retailer_dimension
from tillage.reports.dashboard import KPIS, unpivot_kpis
from tillage.sources.folder import SourceFolder

SHORT_PERIOD_DAYS = 7
LONG_PERIOD_DAYS = 28


def account_activity(tickets: DataFrame) -> DataFrame:
    """Aggregate entries, quantity, distinct mobiles, active days and the last entry date per account."""
    return (
        filter_not_null(tickets, ACCOUNT)
        .groupBy(ACCOUNT)
        .agg(
            *alias_columns(
                entries=F.count("*"),
                quantity=F.sum("units"),
                farmers=F.count_distinct(MOBILE),
                days=F.count_distinct("entry_date"),
                last_entry_date=F.max("entry_date"),
            )
        )
    )


def profile_retailers(activity: DataFrame, dimension: DataFrame) -> DataFrame:
    """Enrich each row of the retailer dimension with its account's activity metrics."""
    retailers = dimension.select("retailer_id", "legal_name", "status")
    return lookup_join(
        retailers, activity.withColumnRenamed(ACCOUNT, "retailer_id"), ["retailer_id"]
    ).select(
        *retailers.columns,
        *alias_columns(
            total_entries=F.zeroifnull("entries"),
            total_quantity=F.zeroifnull("quantity"),
            unique_farmers=F.zeroifnull("farmers"),
            active_days=F.zeroifnull("days"),
            mean_quantity=F.try_divide("quantity", "entries"),
        ),
        "last_entry_date",
    )


def get_top_retailers(
    totals: DataFrame, dimension: DataFrame, top: int = 10
) -> DataFrame:
    """Return the retailers ranked ``top`` or better for each KPI: overall, per zone and per state.

    Each task emits only its local top-ranked rows, so no ranking shuffles all retailers to one partition.

    Args:
        totals: ``entries`` and ``quantity`` per account and location.
    """
    names = dimension.select(F.col("retailer_id").alias(ACCOUNT), "legal_name")
    candidates = unpivot_kpis(
        many_to_many_join(totals.select(ACCOUNT, *GEO_COLUMNS, *KPIS), names, [ACCOUNT])
    )
    scope_keys = {
        "overall": F.lit(None).cast("string"),
        "zone": F.col("zone"),
        "state": F.col("state"),
    }
    scopes = F.array(
        *[
            F.struct(*alias_columns(scope=F.lit(scope), field=key))
            for scope, key in scope_keys.items()
        ]
    )

    def filter_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.rank().over(
            Window.partitionBy("kpi", *partition_cols).orderBy(F.desc("kpi_value"))
        )
        return df.withColumn("kpi_rank", rank).filter(F.col("kpi_rank") <= top)

    # Pre-filtering is safe: a top-N retailer in any scope is also top-N within its (zone, state) group.
    ranked = filter_top_n(
        filter_top_n(candidates, "zone", "state").select("*", F.inline(scopes)),
        "scope",
        "field",
    )
    retailer_id = F.col(ACCOUNT).alias("retailer_id")
    return ranked.select(
        "kpi", "scope", retailer_id, "legal_name", *GEO_COLUMNS, "kpi_value", "kpi_rank"
    )


def monthly_ranks(tickets: DataFrame) -> DataFrame:
    """Rank accounts by monthly entry count, and compare each rank with the previous calendar month's."""
    dated_tickets = filter_not_null(tickets, ACCOUNT, "created_at")
    monthly = dated_tickets.groupBy(
        month_number("entry_date").alias("month"), ACCOUNT
    ).agg(F.count("*").alias("entries"))
    account_window = Window.partitionBy(ACCOUNT).orderBy("month")
    prior_rank = F.max("month_rank").over(account_window.rangeBetween(-1, -1))
    return with_ranks(monthly, "entries", month_rank=["month"]).select(
        format_month_number("month").alias("year_month"),
        ACCOUNT,
        "entries",
        "month_rank",
        *alias_columns(
            prior_rank=prior_rank, places_gained=prior_rank - F.col("month_rank")
        ),
    )


def assign_abc_classes(
    tickets: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Assign each account an ABC class from the share of total quantity held by strictly larger accounts."""
    accounts = (
        filter_not_null(tickets, ACCOUNT)
        .groupBy(ACCOUNT)
        .agg(F.sum("units").alias("total_quantity"))
    )
    accounts = materialize_if_large(accounts)
    distribution = compute_score_distribution(
        accounts, "total_quantity", weight=F.col("total_quantity")
    )
    share_above = F.try_divide("above", "total")
    return lookup_join(accounts, distribution, ["total_quantity"]).select(
        *accounts.columns,
        *alias_columns(
            share=F.try_divide("total_quantity", "total"),
            share_above=share_above,
            abc_class=F.when(share_above < a_share, "A")
            .when(share_above < b_share, "B")
            .otherwise("C"),
        ),
    )


def compute_rolling_metrics(tickets: DataFrame) -> DataFrame:
    """Compute rolling entries, quantity and exact distinct farmers for each account on each active day.

    Each farmer visit emits a +1 delta, then a -1 when it leaves the window or is superseded by the
    next visit. The distinct count is the running sum of those deltas, so no set of farmers is
    collected. Both windows run over one row per day, however large the account is.
    """
    farmer = F.when(has_farmer(), F.col(MOBILE)).alias("farmer")
    visits = (
        filter_not_null(tickets, ACCOUNT, "created_at")
        .groupBy(ACCOUNT, farmer, F.unix_date("entry_date").alias("day"))
        .agg(*alias_columns(entries=F.count("*"), quantity=F.sum("units")))
    )
    next_visit = F.lead("day").over(
        Window.partitionBy(ACCOUNT, "farmer").orderBy("day")
    )
    visits = visits.withColumn(
        "expiry", F.least(next_visit, F.col("day") + LONG_PERIOD_DAYS)
    )
    farmer_delta = F.col("farmer").isNotNull().cast("int")
    zero = F.lit(0)
    visit_event = F.struct("day", "entries", "quantity", farmer_delta.alias("step"))
    expiry_event = F.struct(
        *alias_columns(
            day=F.col("expiry"), entries=zero, quantity=zero, step=-farmer_delta
        )
    )
    events = visits.select(ACCOUNT, F.inline(F.array(visit_event, expiry_event)))
    daily = events.groupBy(ACCOUNT, "day").agg(
        *sum_columns("entries", "quantity", "step")
    )

    account_window = Window.partitionBy(ACCOUNT).orderBy("day")

    def rolling_sum(measure: str, window_days: int) -> Column:
        return F.sum(measure).over(account_window.rangeBetween(1 - window_days, 0))

    metric_cols = alias_columns(
        entries_7d=rolling_sum("entries", SHORT_PERIOD_DAYS),
        entries_28d=rolling_sum("entries", LONG_PERIOD_DAYS),
        quantity_28d=rolling_sum("quantity", LONG_PERIOD_DAYS),
        farmers_28d=F.sum("step").over(account_window),
    )
    daily_metrics = daily.select(
        ACCOUNT,
        F.date_from_unix_date("day").alias("entry_date"),
        "entries",
        *metric_cols,
    )
    return daily_metrics.filter(F.col("entries") > 0)


def activation_funnel(
    retailers: DataFrame, ledger: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Count accounts at each funnel step per listing month: listed, then received stock, then issued a ticket."""
    listed = (
        filter_not_null(retailers, "buyer_account_id", "created_at")
        .groupBy(F.col("buyer_account_id").alias(ACCOUNT))
        .agg(F.min("created_at").alias("listed_at"))
    )
    stocked = _with_funnel_step(
        listed, ledger.filter(F.col("quantity_change") > 0), "listed_at", "stocked_at"
    )
    activated = _with_funnel_step(stocked, tickets, "stocked_at", "activated_at")
    return activated.groupBy(utc_month("listed_at").alias("listed_month")).agg(
        *alias_columns(
            listed=F.count("*"),
            stocked=F.count("stocked_at"),
            activated=F.count("activated_at"),
            mean_days_to_activate=F.avg(
                F.datediff(utc_date("activated_at"), utc_date("listed_at"))
            ),
        )
    )


def _with_funnel_step(
    accounts: DataFrame, events: DataFrame, start_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the timestamp of each account's first event at or after ``start_col``."""
    accounts = materialize_if_large(accounts)
    joined = lookup_join(
        events.select(ACCOUNT, "created_at"),
        accounts.select(ACCOUNT, start_col),
        [ACCOUNT],
        "inner",
    )
    first_events = (
        joined.filter(F.col("created_at") >= F.col(start_col))
        .groupBy(ACCOUNT)
        .agg(F.min("created_at").alias(output_col))
    )
    return accounts.join(first_events, ACCOUNT, "left")


@job
def retailer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every listed retailer, including inactive ones: totals, farmers, active days and mean quantity."""
    retailers = SourceFolder(spark, source_dir).retailers
    activity = account_activity(read_tickets(spark, source_dir)).join(
        count_listings(retailers), ACCOUNT, "left"
    )
    return profile_retailers(
        scale_by_listing_count(activity), build_retailer_dimension(retailers)
    )


@job
def top_retailers(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """List the top retailers (ten by default) for each KPI overall, per zone and per state, including ties."""
    retailers = SourceFolder(spark, source_dir).retailers
    totals = materialize_if_large(
        aggregate_fact_totals(read_tickets(spark, source_dir), retailers, GEO_COLUMNS)
    )
    return get_top_retailers(totals, build_retailer_dimension(retailers), top)


@job
def retailer_monthly_rank_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all retailers in each month, and report month-over-month rank changes."""
    return monthly_ranks(read_tickets(spark, source_dir))


@job
def retailer_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify retailers as A, B or C by their cumulative share of the quantity sold."""
    return assign_abc_classes(read_tickets(spark, source_dir))


@job
def retailer_rolling_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute rolling 7-day entries and 28-day entries, quantity and farmers per retailer and active day."""
    return compute_rolling_metrics(read_tickets(spark, source_dir))


@job
def retailer_activation_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each monthly retailer cohort's funnel from listing to first stock receipt to first entry."""
    source = SourceFolder(spark, source_dir)
    return activation_funnel(
        source.retailers, source.ledger, read_tickets(spark, source_dir)
    )
