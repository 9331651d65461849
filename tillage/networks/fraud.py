"""Detect patterns in the farmer-retailer graph that warrant a fraud review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.campaign import (
    ACCOUNT,
    MOBILE,
    get_account_farmer_pairs,
    get_retailer_phone_numbers,
    read_tickets,
)
from tillage.jobs import job
from tillage.operators.frames import prepend_literals, alias_columns, union_all
from tillage.operators.graphs import bipartite_core
from tillage.operators.joins import lookup_join
from tillage.operators.scratch import materialize, release, scratch_scope
from tillage.operators.sizing import HotKeys
from tillage.sources.folder import SourceFolder


def find_fraud_rings(tickets: DataFrame, min_degree: int = 3) -> DataFrame:
    """Find the k-core: the largest account-farmer subgraph in which every node has at least ``min_degree`` edges."""
    # Farmers go first: most use one or two shops, so pruning them removes most of the graph.
    edges = materialize(get_account_farmer_pairs(tickets).select(MOBILE, ACCOUNT))
    core = bipartite_core(edges, min_degree)

    def get_core_members(node_col: str, member_type: str) -> DataFrame:
        core_degrees = core.groupBy(node_col).agg(F.count("*").alias("core_links"))
        total_degrees = edges.groupBy(node_col).agg(F.count("*").alias("all_links"))
        return prepend_literals(
            core_degrees.join(total_degrees, node_col).withColumnRenamed(
                node_col, "member_id"
            ),
            member_type=member_type,
        )

    return union_all(
        [get_core_members(ACCOUNT, "retailer"), get_core_members(MOBILE, "farmer")]
    )


def propagate_risk(
    tickets: DataFrame,
    retailers: DataFrame,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Propagate risk scores from seeds: accounts that entered the draw with their own phone number.

    In each iteration a farmer takes the mean score of their accounts. An account then takes the mean
    over its farmers, blended with its own seed value weighted by ``restart_prob``.
    """
    edges = materialize(get_account_farmer_pairs(tickets))
    # A single-account farmer only contributes that account's own score, so the iterative joins can skip them.
    shared_farmers = (
        edges.groupBy(MOBILE).count().filter(F.col("count") > 1).select(MOBILE)
    )
    shared_edges = materialize(
        lookup_join(edges, shared_farmers, [MOBILE], "left_semi")
    )
    flagged_edges = edges.join(
        get_retailer_phone_numbers(retailers).withColumn("is_own", F.lit(True)),
        [ACCOUNT, MOBILE],
        "left",
    )
    accounts = flagged_edges.groupBy(ACCOUNT).agg(
        *alias_columns(farmers=F.count("*"), is_seed=F.count("is_own") > 0)
    )

    seed_score = F.col("is_seed").cast("double")
    scores = materialize(accounts.withColumn("risk_score", seed_score))
    self_contribution = (F.col("farmers") - F.zeroifnull("heard")) * F.col("risk_score")
    updated_score = restart_prob * seed_score + (1 - restart_prob) * (
        F.zeroifnull("brought") + self_contribution
    ) / F.col("farmers")
    hot_keys = HotKeys(shared_edges)
    for _ in range(iterations):
        with scratch_scope() as scope:
            scored_edges = lookup_join(
                shared_edges,
                scores.select(ACCOUNT, "risk_score"),
                [ACCOUNT],
                "inner",
                hot_keys=hot_keys,
            )
            farmer_scores = scored_edges.groupBy(MOBILE).agg(
                F.avg("risk_score").alias("farmer_score")
            )
            messages = lookup_join(
                shared_edges, farmer_scores, [MOBILE], "inner", hot_keys=hot_keys
            ).groupBy(ACCOUNT)
            messages = messages.agg(
                *alias_columns(brought=F.sum("farmer_score"), heard=F.count("*"))
            )
            next_scores = scores.join(messages, ACCOUNT, "left").withColumn(
                "risk_score", F.least(updated_score, F.lit(1.0))
            )
            previous_scores, scores = scores, scope.keep(
                next_scores.select(*scores.columns)
            )
        release(previous_scores)
    return scores.select(ACCOUNT, "is_seed", "risk_score")


@job
def dense_entry_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find groups of mobile numbers and retailers that are densely connected through draw entries."""
    return find_fraud_rings(read_tickets(spark, source_dir))


@job
def retailer_risk_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propagate risk from retailers that enter their own number to retailers that share their farmers."""
    return propagate_risk(
        read_tickets(spark, source_dir), SourceFolder(spark, source_dir).retailers
    )
