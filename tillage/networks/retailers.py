"""Relationships between retailers, based on shared farmers or shared identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.campaign import (
    ACCOUNT,
    MOBILE,
    get_account_farmer_pairs,
    has_farmer,
    get_retailer_listings,
    read_tickets,
)
from tillage.functions.text import PLACEHOLDER_NUMBER, is_non_blank
from tillage.jobs import job
from tillage.operators.frames import (
    alias_columns,
    filter_not_null,
    sum_columns,
    union_all,
)
from tillage.operators.graphs import find_linked_groups
from tillage.operators.joins import lookup_join
from tillage.operators.overlaps import find_overlapping_sets
from tillage.operators.scratch import materialize
from tillage.sources.folder import SourceFolder

# Identifiers that two accounts share only if they belong to the same business.
IDENTIFYING_COLUMNS = ["phone_number", "erp_code"]


def find_competing_pairs(
    tickets: DataFrame, min_shared: int = 2, min_jaccard: float = 0.1
) -> DataFrame:
    """Find pairs of accounts whose farmer sets have a Jaccard similarity of at least ``min_jaccard``."""
    pairs = find_overlapping_sets(
        materialize(get_account_farmer_pairs(tickets)),
        ACCOUNT,
        MOBILE,
        min_shared,
        min_jaccard,
    )
    jaccard = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return pairs.select("*", jaccard).toDF(
        "retailer_a",
        "retailer_b",
        "farmers_a",
        "farmers_b",
        "shared_farmers",
        "overlap",
    )


def assign_trade_areas(tickets: DataFrame) -> DataFrame:
    """Assign each account with sales to a trade area: a connected component of accounts linked by shared farmers."""
    farmer = F.when(has_farmer(), F.col(MOBILE)).alias(MOBILE)
    visits = materialize(
        filter_not_null(tickets, ACCOUNT).select(ACCOUNT, farmer).distinct()
    )
    edges = filter_not_null(visits, MOBILE)
    # All of a farmer's accounts are in the same area, so the farmer can be counted at any one of them.
    farmer_assignments = (
        edges.groupBy(MOBILE)
        .agg(F.min(ACCOUNT).alias(ACCOUNT))
        .select(ACCOUNT, F.lit(1).alias("farmers"))
    )
    accounts = (
        union_all([farmer_assignments, visits.select(ACCOUNT)])
        .groupBy(ACCOUNT)
        .agg(*sum_columns("farmers"))
    )
    areas = _with_group_totals(
        accounts, find_linked_groups(edges, ACCOUNT, [MOBILE]), "farmers"
    )
    return areas.toDF(ACCOUNT, "area_id", "area_retailers", "area_farmers")


def find_duplicate_groups(retailers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Assign each listed account to a group: a connected component of accounts linked by shared identifiers."""
    listed_accounts = filter_not_null(
        retailers.withColumnRenamed("buyer_account_id", ACCOUNT), ACCOUNT
    )
    identifiers = listed_accounts.unpivot(ACCOUNT, IDENTIFYING_COLUMNS, "kind", "value")
    identifiers = identifiers.filter(
        is_non_blank("value") & (F.col("value") != PLACEHOLDER_NUMBER)
    )
    entry_counts = tickets.groupBy(ACCOUNT).agg(F.count("*").alias("entries"))
    accounts = (
        listed_accounts.select(ACCOUNT).distinct().join(entry_counts, ACCOUNT, "left")
    )
    groups = _with_group_totals(
        accounts, find_linked_groups(identifiers, ACCOUNT, ["kind", "value"]), "entries"
    )
    return groups.toDF("retailer_id", "group_id", "group_size", "group_entries")


def _with_group_totals(
    accounts: DataFrame, groups: DataFrame, measure: str
) -> DataFrame:
    """Return each account with its group id (its own id if ungrouped), group size and group total of ``measure``."""
    members = accounts.join(groups, ACCOUNT, "left").withColumn(
        "component", F.coalesce("component", ACCOUNT)
    )
    members = materialize(members)
    totals = members.groupBy("component").agg(
        F.count("*").alias("size"), *sum_columns(measure)
    )
    return lookup_join(
        members.select(ACCOUNT, "component"), totals, ["component"], "inner"
    )


def infer_states(tickets: DataFrame, retailers: DataFrame) -> DataFrame:
    """Infer an account's missing state by plurality vote, with one vote per farmer for each state they buy in."""
    states = get_retailer_listings(retailers, ["state"]).distinct()
    edges = materialize(
        lookup_join(get_account_farmer_pairs(tickets), states, [ACCOUNT])
    )
    missing_state_edges = edges.filter(F.col("state").isNull()).drop("state")
    votes = lookup_join(
        missing_state_edges,
        filter_not_null(edges, "state").select(MOBILE, "state").distinct(),
        [MOBILE],
        "inner",
    )
    top_state = F.min(F.struct((-F.col("count")).alias("against"), "state"))
    vote_counts = votes.groupBy(ACCOUNT, "state").count().groupBy(ACCOUNT)
    vote_counts = vote_counts.agg(
        *alias_columns(
            suggested_state=top_state["state"],
            votes=F.max("count"),
            total_votes=F.sum("count"),
        )
    )
    entry_counts = (
        filter_not_null(tickets, ACCOUNT)
        .groupBy(ACCOUNT)
        .agg(F.count("*").alias("entries"))
    )
    return (
        entry_counts.join(states, ACCOUNT, "left_anti")
        .join(vote_counts, ACCOUNT, "left")
        .fillna(0, ["votes", "total_votes"])
    )


@job
def retailer_shared_farmers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find pairs of retailers that compete for the same farmers."""
    return find_competing_pairs(read_tickets(spark, source_dir))


@job
def retailer_trade_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group retailers into trade areas that are connected through the farmers they share."""
    return assign_trade_areas(read_tickets(spark, source_dir))


@job
def retailer_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group duplicate accounts by shared phone number or ERP code, and total their entries."""
    return find_duplicate_groups(
        SourceFolder(spark, source_dir).retailers, read_tickets(spark, source_dir)
    )


@job
def retailer_state_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest a state for accounts that are missing one, based on where else their farmers buy."""
    return infer_states(
        read_tickets(spark, source_dir), SourceFolder(spark, source_dir).retailers
    )
