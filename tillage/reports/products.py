"""Product reports: sales mix by state and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.campaign import (
    ACCOUNT,
    MOBILE,
    aggregate_fact_totals,
    has_farmer,
    read_tickets,
)
from tillage.jobs import job
from tillage.operators.frames import alias_columns, filter_not_null, scalar, sum_columns
from tillage.operators.overlaps import symmetrize_pairs, find_overlapping_sets
from tillage.operators.scratch import materialize
from tillage.sources.folder import SourceFolder


def compute_state_product_mix(totals: DataFrame) -> DataFrame:
    """Compute each product's share and rank per state. ``mix_index`` is its state share over its overall share."""
    sales = filter_not_null(totals, "product_id")
    state_product_totals = materialize(
        sales.groupBy("state", "product_id").agg(*sum_columns("entries", "quantity"))
    )
    state_window = Window.partitionBy("state")
    product_window = Window.partitionBy("product_id")
    state_share = F.try_divide("quantity", F.sum("quantity").over(state_window))
    overall_share = F.try_divide(
        F.sum("quantity").over(product_window),
        scalar(state_product_totals, F.sum("quantity")),
    )
    return state_product_totals.withColumns(
        {
            "share_of_state": state_share,
            "mix_index": F.try_divide(state_share, overall_share),
            "rank_in_state": F.rank().over(state_window.orderBy(F.desc("quantity"))),
        }
    )


def find_co_purchased_products(tickets: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Find ordered product pairs that share baskets. A basket is one farmer's purchases at one retailer on one day."""
    purchases = filter_not_null(tickets, ACCOUNT, "product_id", "created_at").filter(
        has_farmer()
    )
    basket_key = F.struct(MOBILE, ACCOUNT, "entry_date").alias("basket")
    basket_items = materialize(purchases.select("product_id", basket_key).distinct())
    pairs = symmetrize_pairs(
        find_overlapping_sets(
            basket_items, "product_id", "basket", min_shared=min_baskets
        )
    )
    ordered_pairs = pairs.toDF(
        "product_id", "other_product_id", "size", "other_size", "baskets"
    )
    confidence = F.col("baskets") / F.col("size")
    other_support = F.col("other_size") / scalar(
        basket_items, F.count_distinct("basket")
    )
    return ordered_pairs.select(
        "product_id",
        "other_product_id",
        "baskets",
        *alias_columns(confidence=confidence, lift=confidence / other_support),
    )


@job
def product_state_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products by quantity within each state, and show where each sells above its overall share."""
    retailers = SourceFolder(spark, source_dir).retailers
    return compute_state_product_mix(
        aggregate_fact_totals(
            read_tickets(spark, source_dir), retailers, ["state"], ["product_id"]
        )
    )


@job
def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products that farmers buy together on one shop visit, with confidence and lift."""
    return find_co_purchased_products(read_tickets(spark, source_dir))
