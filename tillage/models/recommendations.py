"""Item-to-item product recommendations based on farmers' co-purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.campaign import MOBILE, has_farmer, read_tickets
from tillage.jobs import job
from tillage.operators import timelines
from tillage.operators.frames import (
    alias_columns,
    filter_not_null,
    scalar,
    sum_or_zero,
    union_all,
)
from tillage.operators.joins import lookup_join
from tillage.operators.overlaps import symmetrize_pairs, find_overlapping_sets
from tillage.operators.scratch import materialize
from tillage.operators.sizing import HotKeys, spread

# Pseudo-count added to each product's buyer count to shrink scores from rarely bought products.
PRIOR_BUYERS = 5

# Fallback score of the most popular product: enough to backfill and order a list, too small to outrank co-purchases.
POPULARITY_WEIGHT = 1e-3


def recommend_products(purchases: DataFrame, top_k: int = 3) -> DataFrame:
    """Return the ``top_k`` ranked products that each farmer in ``purchases`` has not bought.

    Each purchased product adds to a candidate's score the share of its buyers who also bought the candidate.
    """
    farmer_products = materialize(purchases.select(MOBILE, "product_id").distinct())
    product_pairs = symmetrize_pairs(
        find_overlapping_sets(farmer_products, "product_id", MOBILE, min_shared=2)
    )
    confidence = F.col("shared") / (F.col("size_a") + PRIOR_BUYERS)
    pair_scores = materialize(
        product_pairs.select(
            "size_a",
            *alias_columns(
                product_id=F.col("set_a"), offer=F.col("set_b"), score=confidence
            ),
        )
    )
    max_candidates = pair_scores.agg(sum_or_zero("size_a")).first()[
        0
    ] + farmer_products.count() * (2 + top_k)

    # Partition by farmer first so candidate scores aggregate locally, without another shuffle.
    by_farmer = spread(farmer_products, max_candidates, MOBILE)
    related_candidates = lookup_join(
        by_farmer,
        pair_scores.drop("size_a"),
        ["product_id"],
        "inner",
        hot_keys=HotKeys(farmer_products),
    )
    candidates = union_all(
        [
            related_candidates.drop("product_id"),
            _get_popular_candidates(farmer_products, by_farmer, top_k),
            by_farmer.select(
                MOBILE, *alias_columns(offer=F.col("product_id"), is_owned=F.lit(True))
            ),
        ]
    )
    scored = candidates.groupBy(MOBILE, F.col("offer").alias("product_id"))
    scored = scored.agg(
        *alias_columns(score=F.round(F.sum("score"), 12), owns=F.count("is_owned"))
    ).filter("owns = 0")
    rank = F.row_number().over(
        Window.partitionBy(MOBILE).orderBy(F.desc("score"), "product_id")
    )
    ranked = scored.select(MOBILE, rank.alias("suggestion_rank"), "product_id", "score")
    return ranked.filter(F.col("suggestion_rank") <= top_k)


def _get_popular_candidates(
    farmer_products: DataFrame, by_farmer: DataFrame, top_k: int
) -> DataFrame:
    """Return enough best sellers to fill each farmer's list even after purchased products are excluded."""
    products = farmer_products.groupBy(F.col("product_id").alias("offer")).agg(
        (-F.count("*")).alias("rarity")
    )
    ranked_products = timelines.with_window_measures(
        materialize(products), [], ["rarity", "offer"], place=timelines.position()
    )
    candidate_ranks = by_farmer.groupBy(MOBILE).count()
    candidate_ranks = candidate_ranks.select(
        MOBILE, F.explode(F.sequence(F.lit(1), F.col("count") + top_k)).alias("place")
    )
    candidates = lookup_join(candidate_ranks, ranked_products, ["place"], "inner")
    return candidates.select(
        MOBILE, "offer", (POPULARITY_WEIGHT / F.col("place")).alias("score")
    )


def get_training_purchases(tickets: DataFrame, held_out_days: int) -> DataFrame:
    """Return purchases with a farmer, product and date, excluding the last ``held_out_days`` days."""
    purchases = filter_not_null(tickets, "product_id", "created_at").filter(
        has_farmer()
    )
    return purchases.filter(
        F.col("entry_date")
        <= scalar(purchases, F.date_sub(F.max("entry_date"), held_out_days))
    )


@job
def farmer_product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend three new products to each farmer, holding out the last 60 days for testing."""
    return recommend_products(
        get_training_purchases(read_tickets(spark, source_dir), held_out_days=60)
    )
