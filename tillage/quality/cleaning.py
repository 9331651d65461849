"""Audits of the rows that cleaning rules reject, duplicate or override between bronze and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage import schemas
from tillage.campaign import (
    ACCOUNT,
    effective_zone,
    has_valid_quantity,
    get_retailer_listings,
    get_valid_tickets,
)
from tillage.functions.amounts import truncate_to_int
from tillage.functions.text import is_non_blank
from tillage.functions.times import utc_month
from tillage.jobs import job
from tillage.operators.frames import (
    prepend_literals,
    alias_columns,
    filter_not_null,
    sum_or_zero,
    sum_columns,
    union_all,
)
from tillage.operators.joins import lookup_join
from tillage.operators.parallel import run_concurrently
from tillage.schemas import TEXT, columns
from tillage.settings import Settings
from tillage.sources.folder import SourceFolder
from tillage.sources.lake import Lake
from tillage.sources.tables import TableSpec

REJECTED_ENTRIES = TableSpec(
    "quarantine", "draw_entries", columns(schemas.ENTRIES, reason=TEXT)
)
REJECTED_RETAILERS = TableSpec(
    "quarantine", "retailers", columns(schemas.RETAILERS, reason=TEXT)
)


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return entries with an invalid quantity, adding the rejection ``reason``."""
    settings = Settings.of(entries.sparkSession)
    quantity = F.col("quantity")
    reason = F.when(quantity.isNull(), "null_quantity").when(
        quantity <= settings.min_quantity, "not_positive"
    )
    rejected = entries.filter(quantity.isNull() | ~has_valid_quantity(settings))
    return rejected.withColumn("reason", reason.otherwise("too_large"))


def get_rejected_retailers(retailers: DataFrame) -> DataFrame:
    """Return retailer rows that provide no geography (null or blank state), adding the rejection ``reason``."""
    reason = F.when(F.col("state").isNull(), "null_state").when(
        ~is_non_blank("state"), "blank_state"
    )
    return filter_not_null(retailers.withColumn("reason", reason), "reason")


def audit_zone_mapping(retailers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compare each state's listed zones with its effective zones, and count the affected fact rows."""
    listings = retailers.filter(is_non_blank("state")).select(
        F.col("buyer_account_id").alias(ACCOUNT), "state", "zone"
    )
    entry_counts = tickets.groupBy(ACCOUNT).agg(F.count("*").alias("entries"))
    state_zones = lookup_join(listings, entry_counts, [ACCOUNT]).groupBy(
        "state", "zone"
    )
    state_zones = state_zones.agg(
        F.count("*").alias("retailer_rows"), *sum_columns("entries")
    )
    resolved_zone = effective_zone(Settings.of(retailers.sparkSession))
    # Wrap the zone in a struct so that null counts as a distinct zone.
    zone_count = F.size(
        F.collect_set(F.struct(resolved_zone)).over(Window.partitionBy("state"))
    )
    return state_zones.select(
        "state",
        *alias_columns(
            listed_zone=F.col("zone"),
            effective_zone=resolved_zone,
            overridden=~resolved_zone.eqNullSafe(F.col("zone")),
        ),
        "retailer_rows",
        "entries",
        zone_count.cast("bigint").alias("zones_in_state"),
    )


def reconcile_bronze_to_fact(entries: DataFrame, retailers: DataFrame) -> DataFrame:
    """Reconcile monthly row counts: bronze rows - rejected rows + rows added by join fan-out = fact rows."""
    valid_quantity = F.when(
        has_valid_quantity(Settings.of(entries.sparkSession)), F.col("quantity")
    )
    df = entries.select(
        ACCOUNT,
        *alias_columns(year_month=utc_month("created_at"), quantity=valid_quantity),
    )
    df = lookup_join(
        df,
        get_retailer_listings(retailers, [])
        .groupBy(ACCOUNT)
        .agg(F.count("*").alias("listed")),
        [ACCOUNT],
    )
    is_valid = F.col("quantity").isNotNull()
    fan_out = F.when(is_valid, F.coalesce("listed", F.lit(1)))
    return df.groupBy("year_month").agg(
        *alias_columns(
            bronze_rows=F.count("*"),
            rejected_rows=F.count_if(~is_valid),
            valid_rows=F.count_if(is_valid),
            added_rows=sum_or_zero(fan_out - 1),
            fact_rows=sum_or_zero(fan_out),
            no_geo_rows=F.count_if(is_valid & F.col("listed").isNull()),
            valid_quantity=sum_or_zero("quantity"),
            fact_quantity=sum_or_zero(truncate_to_int(F.col("quantity")) * fan_out),
        )
    )


@job
def silver_quarantine(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine the full rows rejected by the silver cleaning rules, and list them with their reasons."""
    source, lake = SourceFolder(spark, source_dir), lake or Lake.scratch(spark)
    entries, retailers = run_concurrently(
        spark,
        lambda: lake.store(REJECTED_ENTRIES, get_rejected_entries(source.entries)),
        lambda: lake.store(
            REJECTED_RETAILERS, get_rejected_retailers(source.retailers)
        ),
    )
    entries = entries.withColumnRenamed(ACCOUNT, "account_id")
    retailers = retailers.withColumnRenamed("buyer_account_id", "account_id")
    rejected_dfs = [
        prepend_literals(entries, source_table=REJECTED_ENTRIES.name),
        prepend_literals(retailers, source_table=REJECTED_RETAILERS.name),
    ]
    return union_all(rejected_dfs).select(
        "source_table", "id", "account_id", "quantity", "state", "reason"
    )


@job
def zone_mapping_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report zone mismatches between the dimension and fact tables, with the number of affected entries."""
    source = SourceFolder(spark, source_dir)
    return audit_zone_mapping(source.retailers, get_valid_tickets(source.entries))


@job
def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the fact table with bronze by month, accounting for rejected rows, join fan-out and truncation."""
    source = SourceFolder(spark, source_dir)
    return reconcile_bronze_to_fact(source.entries, source.retailers)
