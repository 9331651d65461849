"""Sketch-based estimates of metrics whose exact computation would shuffle every farmer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillage.campaign import MOBILE, aggregate_fact_totals, has_farmer, read_tickets
from tillage.functions.times import format_month
from tillage.jobs import job
from tillage.operators.calendars import fill_days
from tillage.operators.frames import alias_columns, filter_not_null, sum_columns
from tillage.schemas import LONG, TEXT, columns
from tillage.sources.folder import SourceFolder
from tillage.sources.lake import Lake
from tillage.sources.tables import TableSpec

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

REACH_SKETCHES = TableSpec(
    "gold",
    "farmer_reach_sketches",
    columns(zone=TEXT, year_month=TEXT, entries=LONG, sketch=BinaryType()),
)


def _mobile_hll_sketch(condition: Column) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    return F.hll_sketch_agg(F.when(condition, F.xxhash64(MOBILE)), SKETCH_BITS).alias(
        "sketch"
    )


def build_reach_sketches(totals: DataFrame) -> DataFrame:
    """Return the entry count and a mergeable HLL sketch of mobile numbers per zone and month."""
    grouped = filter_not_null(totals, "entry_date").groupBy(
        "zone", format_month("entry_date").alias("year_month")
    )
    return grouped.agg(
        *sum_columns("entries"), _mobile_hll_sketch(F.col(MOBILE).isNotNull())
    )


def roll_up_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct farmers per zone and month, per zone, per month and overall."""
    grain = F.get(
        F.lit(["zone_month", "zone", "month", "total"]), F.grouping_id().cast("int")
    )
    cube = sketches.cube("zone", "year_month").agg(
        grain.alias("grain"),
        *sum_columns("entries"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("farmers"),
    )
    return cube.select("grain", "zone", "year_month", "entries", "farmers")


def estimate_rolling_active_farmers(tickets: DataFrame) -> DataFrame:
    """Estimate active farmers over rolling windows by merging one sketch per calendar day."""
    daily = filter_not_null(tickets, "created_at").groupBy("entry_date")
    daily = daily.agg(F.count("*").alias("entries"), _mobile_hll_sketch(has_farmer()))
    frame_starts = {
        "farmers_1d": 0,
        "farmers_7d": -6,
        "farmers_30d": -29,
        "farmers_to_date": Window.unboundedPreceding,
    }
    date_window = Window.orderBy("entry_date")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(date_window.rowsBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    ]
    return fill_days(daily, "entry_date").select(
        "entry_date", F.zeroifnull("entries").alias("entries"), *estimates
    )


def estimate_quantity_quantiles(tickets: DataFrame) -> DataFrame:
    """Return the exact min and max and approximate quantiles of the untruncated quantity per product."""
    quantities = tickets.select("product_id", F.col("quantity").cast("double"))
    estimates = F.percentile_approx(
        "quantity", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return quantities.groupBy("product_id").agg(
        *alias_columns(entries=F.count("*"), min_quantity=F.min("quantity")),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        F.max("quantity").alias("max_quantity"),
    )


def find_heavy_hitter_mobiles(
    tickets: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find mobile numbers that appear on at least ``min_share`` of the tickets with a non-null mobile.

    A frequent-items pass returns at most ``2 / min_share`` candidates with no false negatives.
    A second scan counts only those, so the long tail of mobile numbers is never shuffled.
    """
    mobiles = filter_not_null(tickets, MOBILE).select(MOBILE)
    candidates = (
        mobiles.freqItems([MOBILE], min_share / 2)
        .toDF("items")
        .select(F.explode("items").alias("suspect"))
    )
    counts = (
        mobiles.join(F.broadcast(candidates), F.col(MOBILE) == F.col("suspect"), "left")
        .groupBy("suspect")
        .count()
    )
    counts_with_total = counts.select(
        *alias_columns(
            farmer_mobile=F.col("suspect"),
            estimated_entries=F.col("count"),
            total_entries=F.sum("count").over(Window.partitionBy()),
        )
    )
    return filter_not_null(counts_with_total, MOBILE).filter(
        F.col("estimated_entries") / F.col("total_entries") >= min_share
    )


@job
def approx_farmer_reach(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store farmer sketches per zone and month, and roll them up without rescanning the entries."""
    retailers = SourceFolder(spark, source_dir).retailers
    totals = aggregate_fact_totals(
        read_tickets(spark, source_dir), retailers, ["zone"], ["entry_date", MOBILE]
    )
    return roll_up_reach(
        (lake or Lake.scratch(spark)).store(
            REACH_SKETCHES, build_reach_sketches(totals)
        )
    )


@job
def approx_rolling_farmers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate daily, weekly, monthly and cumulative active farmers for every campaign day."""
    return estimate_rolling_active_farmers(read_tickets(spark, source_dir))


@job
def approx_quantity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate ticket quantity quantiles per product, to assess the validation thresholds."""
    return estimate_quantity_quantiles(read_tickets(spark, source_dir))


@job
def approx_heavy_mobiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find mobile numbers with an outsized share of all tickets, such as placeholders and order desks."""
    return find_heavy_hitter_mobiles(read_tickets(spark, source_dir))
