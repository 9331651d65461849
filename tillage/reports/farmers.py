"""Farmer reports: entry history, retention and the prize draw."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.campaign import ACCOUNT, MOBILE, build_fact_rows, has_farmer, read_tickets
from tillage.functions.amounts import to_int_or_null, integer_divide
from tillage.functions.text import clean_mobile
from tillage.functions.times import format_month, month_number, format_month_number
from tillage.jobs import job
from tillage.operators import timelines
from tillage.operators.calendars import fill_periods
from tillage.operators.frames import alias_columns, filter_not_null, scalar
from tillage.operators.joins import lookup_join
from tillage.operators.ranking import compute_score_distribution
from tillage.operators.scratch import materialize, materialize_if_large
from tillage.sources.folder import SourceFolder

RFM_LEVELS = 5


def sequence_entries(facts: DataFrame) -> DataFrame:
    """Add ascending and descending row numbers and totals per mobile. Null mobiles form one partition."""
    quantity = F.col("quantity")
    created_at = F.col("created_at")
    sequenced = timelines.with_window_measures(
        facts,
        [MOBILE],
        ["created_at", "id", "quantity"],
        number=timelines.position(),
        total_entries=timelines.overall(F.sum, F.lit(1)),
        total_quantity=timelines.overall(F.sum, quantity),
        first_entry_date=timelines.overall(F.min, created_at),
        last_entry_date=timelines.overall(F.max, created_at),
    )
    row_number = F.col("number")
    return sequenced.select(
        "id",
        MOBILE,
        "created_at",
        "quantity",
        to_int_or_null(row_number).alias("entry_rank_asc"),
        to_int_or_null(F.col("total_entries") + 1 - row_number).alias(
            "entry_rank_desc"
        ),
        "total_entries",
        "total_quantity",
        "first_entry_date",
        "last_entry_date",
    )


def _cohort_activity(tickets: DataFrame) -> DataFrame:
    """Count active ``farmers`` per ``cohort`` (the month of their first entry) and ``month``."""
    dated_tickets = filter_not_null(tickets, MOBILE, "entry_date")
    farmer_months = dated_tickets.select(
        MOBILE, month_number("entry_date").alias("month")
    ).distinct()
    cohorts = farmer_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy(MOBILE))
    )
    return cohorts.groupBy("cohort", "month").agg(F.count("*").alias("farmers"))


def compute_monthly_participation(tickets: DataFrame) -> DataFrame:
    """Count active, new and returning farmers per month. As on the dashboard, any non-null mobile counts."""
    is_new = (F.col("cohort") == F.col("month")).cast("int")
    monthly = _cohort_activity(tickets).groupBy("month")
    monthly = monthly.agg(
        *alias_columns(
            active_farmers=F.sum("farmers"),
            new_farmers=F.sum(F.col("farmers") * is_new),
        )
    )
    return monthly.select(
        format_month_number("month").alias("year_month"),
        "active_farmers",
        "new_farmers",
        (F.col("active_farmers") - F.col("new_farmers")).alias("returning_farmers"),
        F.sum("new_farmers").over(Window.orderBy("month")).alias("farmers_to_date"),
    )


def cohort_retention(tickets: DataFrame) -> DataFrame:
    """Compute each cohort's monthly retention rate, through the last month in the data."""
    activity = _cohort_activity(tickets.filter(has_farmer()))
    last_month = F.max("month").over(Window.partitionBy())
    filled = fill_periods(activity, "month", ["cohort"], through=last_month)
    active_farmers = F.zeroifnull("farmers")
    cohort_size = F.first("farmers").over(Window.partitionBy("cohort").orderBy("month"))
    return filled.select(
        *alias_columns(
            cohort_month=format_month_number("cohort"),
            months_since=F.col("month") - F.col("cohort"),
            cohort_size=cohort_size,
            active_farmers=active_farmers,
            retention=active_farmers / cohort_size,
        )
    )


def rfm_scores(tickets: DataFrame) -> DataFrame:
    """Assign RFM quintiles from the share of farmers with a strictly lower value, so ties get the same score."""
    farmers = materialize(
        filter_not_null(tickets, "created_at")
        .filter(has_farmer())
        .groupBy(MOBILE)
        .agg(
            *alias_columns(
                last_date=F.max("entry_date"),
                active_days=F.count_distinct("entry_date"),
                total_quantity=F.sum("units"),
            )
        )
    )
    measures = {
        "recency_score": "last_date",
        "frequency_score": "active_days",
        "quantity_score": "total_quantity",
    }
    score = (integer_divide(RFM_LEVELS * F.col("below"), F.col("total")) + 1).cast(
        "int"
    )
    scored = farmers
    for name, measure in measures.items():
        scored = lookup_join(
            scored,
            compute_score_distribution(farmers, measure).select(
                measure, score.alias(name)
            ),
            [measure],
        )
    recency = F.datediff(scalar(farmers, F.max("last_date")), "last_date")
    return scored.select(
        MOBILE,
        recency.alias("recency_days"),
        "active_days",
        "total_quantity",
        *measures,
    )


def deduplicate_mobiles(tickets: DataFrame) -> DataFrame:
    """Return one row per normalized mobile number with its most frequent name, breaking ties by name order."""
    name = F.nullif(F.trim("farmer_name"), F.lit("")).alias("name")
    variants = tickets.groupBy(MOBILE, name).agg(
        *alias_columns(entries=F.count("*"), quantity=F.sum("units"))
    )
    variants = materialize_if_large(
        filter_not_null(
            variants.withColumn("clean_mobile", clean_mobile(MOBILE)), "clean_mobile"
        )
    )
    totals = variants.groupBy("clean_mobile").agg(
        *alias_columns(
            spellings=F.count_distinct(MOBILE),
            total_entries=F.sum("entries"),
            total_quantity=F.sum("quantity"),
        )
    )
    names = (
        filter_not_null(variants, "name")
        .groupBy("clean_mobile", "name")
        .agg((-F.sum("entries")).alias("rarity"))
    )
    most_frequent_names = names.groupBy("clean_mobile").agg(
        F.min(F.struct("rarity", "name"))["name"].alias("usual_name")
    )
    return totals.join(most_frequent_names, "clean_mobile", "left")


def count_retailer_switches(tickets: DataFrame) -> DataFrame:
    """Count account switches between a farmer's consecutive entries, with the mean gap in days, per account pair."""
    order_cols = ["created_at", "id", ACCOUNT]
    entries = (
        filter_not_null(tickets, ACCOUNT, "created_at")
        .filter(has_farmer())
        .select(MOBILE, *order_cols, "entry_date")
    )
    previous_entry = timelines.lag_value(F.struct(ACCOUNT, "entry_date"))
    transitions = timelines.with_window_measures(
        entries, [MOBILE], order_cols, before=previous_entry
    ).select(
        MOBILE,
        *alias_columns(
            from_account=F.col("before")[ACCOUNT],
            to_account=F.col(ACCOUNT),
            days=F.datediff("entry_date", "before.entry_date"),
        ),
    )
    return (
        transitions.filter(F.col("from_account") != F.col("to_account"))
        .groupBy("from_account", "to_account")
        .agg(
            *alias_columns(
                switches=F.count("*"),
                farmers=F.count_distinct(MOBILE),
                mean_days_between=F.avg("days"),
            )
        )
    )


def draw_winners(
    tickets: DataFrame, draw: str = "draw-1", winners: int = 10
) -> DataFrame:
    """Select each month's winners. A farmer wins at most once a month.

    An entry's ``lot`` is the SHA-256 hash of ``<draw>:<id>``, so anyone can verify the result and
    duplicate rows do not improve the odds. The lowest hashes win.
    """
    entry_hash = F.sha2(F.concat(F.lit(f"{draw}:"), "id"), 256)
    entries = filter_not_null(tickets, "created_at").filter(has_farmer())
    entries = entries.select(
        *alias_columns(
            year_month=format_month("entry_date"), lot=entry_hash, entry_id=F.col("id")
        ),
        MOBILE,
    )
    best_entries = entries.groupBy("year_month", MOBILE).agg(
        F.min(F.struct("lot", "entry_id")).alias("held")
    )
    # Spark applies the rank limit within each task, so only a few rows per task are shuffled.
    rank = F.row_number().over(
        Window.partitionBy("year_month").orderBy("held.lot", MOBILE)
    )
    ranked = best_entries.select(
        "year_month", rank.alias("prize_rank"), MOBILE, "held.entry_id", "held.lot"
    )
    return ranked.filter(F.col("prize_rank") <= winners)


@job
def farmer_entry_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number each farmer's fact rows in ascending and descending time order, and add lifetime totals."""
    tickets = read_tickets(spark, source_dir)
    projected = tickets.select(
        "id", MOBILE, ACCOUNT, "created_at", F.col("units").alias("quantity")
    )
    facts = build_fact_rows(projected, SourceFolder(spark, source_dir).retailers).drop(
        ACCOUNT
    )
    return sequence_entries(materialize_if_large(facts))


@job
def campaign_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the active, new and returning farmers in each month of the campaign."""
    return compute_monthly_participation(read_tickets(spark, source_dir))


@job
def farmer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute retention in later months for each monthly cohort of new farmers."""
    return cohort_retention(read_tickets(spark, source_dir))


@job
def farmer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every farmer from 1 to 5 on recency, frequency and quantity against all other farmers."""
    return rfm_scores(read_tickets(spark, source_dir))


@job
def farmer_mobile_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate farmers by normalized mobile number, keeping the most frequent name for each."""
    return deduplicate_mobiles(read_tickets(spark, source_dir))


@job
def farmer_shop_switches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count switches between retailers by comparing each farmer's consecutive entries."""
    return count_retailer_switches(read_tickets(spark, source_dir))


@job
def prize_draw(
    spark: SparkSession, source_dir: str, draw: str = "draw-1", winners: int = 10
) -> DataFrame:
    """Draw each month's winners (ten by default) reproducibly, with equal odds for every ticket."""
    return draw_winners(read_tickets(spark, source_dir), draw, winners)
