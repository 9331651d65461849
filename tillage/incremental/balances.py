"""Incrementally update stock balances from the ledger change feed.

Movements in the source ledger are already reflected in the stored inventory. If a new id appears
in the feed more than once, its latest version is used.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.campaign import get_latest_positions
from tillage.functions.amounts import add_exactly
from tillage.incremental.feeds import upsert_latest, get_pending_changes, apply_diff
from tillage.jobs import job
from tillage.operators.frames import (
    alias_columns,
    filter_not_null,
    sum_or_zero,
    union_all,
)
from tillage.operators.ranking import greatest_per_key
from tillage.operators.scratch import materialize
from tillage.plans import bronze
from tillage.schemas import FLAG, LONG, NUMBER, TEXT, TIME, columns
from tillage.sources.folder import SourceFolder
from tillage.sources.lake import Lake
from tillage.sources.tables import TableSpec

POSTINGS = TableSpec(
    "silver",
    "inventory_postings",
    columns(
        id=TEXT,
        change_id=LONG,
        inventory_id=TEXT,
        quantity_change=NUMBER,
        created_at=TIME,
    ),
    keys=("id",),
)

BALANCES = TableSpec(
    "silver",
    "inventory_balances",
    columns(
        inventory_id=TEXT,
        old_balance=NUMBER,
        new_movements=LONG,
        stock_balance=NUMBER,
        updated_at=TIME,
        is_new=FLAG,
        old_updated_at=TIME,
    ),
    keys=("inventory_id",),
)

# Bronze rows retain their opening values once movements are posted. ``is_new`` is null in all other rows.
POSTED_INVENTORY = replace(
    bronze.INVENTORY,
    schema=columns(
        bronze.INVENTORY.schema,
        bronze.LINEAGE_COLUMNS,
        old_balance=NUMBER,
        old_updated_at=TIME,
        is_new=FLAG,
    ),
)

# Columns populated from the first movement when a position exists only in the ledger.
_MOVEMENT_COLUMNS = (
    "created_at",
    "retailer_account_id",
    "product_id",
    "manufacturer_id",
    "_ingested_at",
    "_source",
)


def build_opening_balances(inventory: DataFrame) -> DataFrame:
    """Build the initial balance table, before any movements are posted."""
    return get_latest_positions(inventory).withColumns(
        {
            "old_balance": F.col("stock_balance"),
            "old_updated_at": F.col("updated_at"),
            "new_movements": F.lit(0).cast(LONG),
            "is_new": F.lit(False),
        }
    )


def apply_postings(
    opening_balances: DataFrame, postings: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Add each position's ``postings`` to its ``old_balance``, and compute any ``extra_aggs`` over those postings."""
    aggs = alias_columns(
        movements=F.count("*"),
        change=sum_or_zero("quantity_change"),
        moved_at=F.max("created_at"),
    )
    posting_totals = (
        filter_not_null(postings, "inventory_id")
        .groupBy("inventory_id")
        .agg(*aggs, *extra_aggs)
    )
    return (
        opening_balances.withColumn("is_new", F.lit(False))
        .join(posting_totals, "inventory_id", "full")
        .withColumns(
            {
                "new_movements": F.zeroifnull("movements"),
                "stock_balance": F.coalesce(
                    add_exactly(F.zeroifnull("old_balance"), F.col("change")),
                    "old_balance",
                ),
                "updated_at": F.greatest("old_updated_at", "moved_at"),
                "is_new": F.col("is_new").isNull(),
            }
        )
    )


def post_movements(lake: Lake, changes: DataFrame, ledger: DataFrame) -> None:
    """Post feed movements that are not in ``ledger`` to the stored balances, exactly once.

    Movements are first upserted by id. Each balance is then recomputed as its opening value plus all
    recorded movements, so both steps are idempotent and a retry cannot double-count.
    """
    postings = lake.table(POSTINGS)
    balances = lake.table(BALANCES)
    existing_ids = ledger.select("id", F.lit(None).cast(LONG).alias("change_id"))
    pending = get_pending_changes(
        existing_ids, changes.select(*POSTINGS.schema.names), source_rows_are_final=True
    )
    upsert_latest(postings, pending, ["change_id"])

    # Include previously updated positions, since a later version of a movement may reassign it to another position.
    affected_ids = union_all(
        [postings.read(), balances.read().filter("new_movements > 0")]
    ).select("inventory_id")
    stored = materialize(balances.matching(affected_ids))
    apply_diff(
        balances, stored, apply_postings(stored.filter("NOT is_new"), postings.read())
    )


def post_to_bronze(lake: Lake) -> None:
    """Deduplicate bronze inventory by position and post the bronze ledger's change feed movements exactly once."""
    table = lake.table(POSTED_INVENTORY)
    table.recover()
    is_unposted = F.col("is_new").isNull()
    opening_values = {
        "old_updated_at": F.when(is_unposted, F.col("updated_at")).otherwise(
            F.col("old_updated_at")
        ),
        "old_balance": F.when(is_unposted, F.col("stock_balance")).otherwise(
            F.col("old_balance")
        ),
    }
    existing = table.read().filter("is_new IS NOT TRUE").withColumns(opening_values)
    opening_balances = greatest_per_key(
        existing.withColumnRenamed("id", "inventory_id"),
        ["inventory_id"],
        list(opening_values),
    )
    feed_movements = filter_not_null(
        lake.read(bronze.with_lineage_columns(bronze.LEDGER)), "change_id"
    )
    posted = apply_postings(
        opening_balances,
        feed_movements,
        F.min(F.struct(*_MOVEMENT_COLUMNS)).alias("first"),
    )
    fill_exprs = {
        name: F.when(F.col("is_new"), F.col("first")[name]).otherwise(F.col(name))
        for name in _MOVEMENT_COLUMNS
    }
    table.replace(
        posted.withColumns(fill_exprs).withColumnRenamed("inventory_id", "id")
    )


@job
def inventory_apply_movements(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Post new stock movements to the stored inventory balances, exactly once."""
    source = SourceFolder(spark, source_dir)
    lake = lake or Lake.scratch(spark)
    lake.table(BALANCES).create_if_missing(
        lambda: build_opening_balances(source.inventory)
    )
    post_movements(lake, source.read("ledger_changes"), source.ledger)
    return lake.read(BALANCES).drop("old_updated_at")
