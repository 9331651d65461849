"""Campaign business rules for entry validation, farmer identification and retailer geography.

Two terms are used throughout the jobs:

* a *ticket* is a draw entry with a valid quantity;
* a *fact row* is a ticket left-joined to its retailer's listings (retailer rows that have a state). An account
  with two listings yields two fact rows per ticket; an account with none yields one, with null geography.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage import schemas
from tillage.functions.amounts import truncate_to_int
from tillage.functions.text import (
    PLACEHOLDER_NUMBER,
    equals_ignoring_case,
    is_non_blank,
)
from tillage.functions.times import utc_date
from tillage.operators.frames import filter_not_null
from tillage.operators.joins import (
    lookup_join,
    many_to_many_join,
    range_partitioned_join,
)
from tillage.operators.ranking import greatest_per_key
from tillage.settings import Settings
from tillage.sources.folder import SourceFolder

ACCOUNT = "retailer_account_id"
MOBILE = "farmer_mobile"

# Neither ids nor timestamps are unique in the ledger, so a deterministic sort needs every column.
LEDGER_ORDER = [
    "created_at",
    *[name for name in schemas.LEDGER.names if name != "created_at"],
]


def has_valid_quantity(settings: Settings) -> Column:
    """Check that the exact quantity is within bounds: 0.5 is valid, although it truncates to 0 units."""
    quantity = F.col("quantity")
    return (quantity > settings.min_quantity) & (quantity < settings.max_quantity)


def has_farmer() -> Column:
    """Check that the mobile number is neither empty nor the placeholder. Returns null for a null number."""
    return ~F.col(MOBILE).isin("", PLACEHOLDER_NUMBER)


def get_valid_tickets(entries: DataFrame) -> DataFrame:
    """Filter to valid entries and add integer ``units`` and a UTC ``entry_date``."""
    valid = entries.filter(has_valid_quantity(Settings.of(entries.sparkSession)))
    return valid.withColumns(
        {
            "units": truncate_to_int(F.col("quantity")),
            "entry_date": utc_date("created_at"),
        }
    )


def read_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the valid entries from a source folder."""
    return get_valid_tickets(SourceFolder(spark, source_dir).entries)


def get_account_farmer_pairs(tickets: DataFrame) -> DataFrame:
    """Return distinct (account, farmer mobile) pairs, excluding null accounts and unidentified farmers."""
    return (
        filter_not_null(tickets, ACCOUNT)
        .filter(has_farmer())
        .select(ACCOUNT, MOBILE)
        .distinct()
    )


def get_retailer_phone_numbers(retailers: DataFrame) -> DataFrame:
    """Return each account's own phone numbers, aliased to the entry account and mobile column names."""
    phone_numbers = retailers.select(
        F.col("buyer_account_id").alias(ACCOUNT), F.col("phone_number").alias(MOBILE)
    )
    return get_account_farmer_pairs(phone_numbers)


def effective_zone(settings: Settings) -> Column:
    """Return the reporting zone: the state's override if configured, otherwise the listed zone."""
    overrides = [
        F.when(F.col("state") == state, zone)
        for state, zone in settings.zone_overrides.items()
    ]
    return F.coalesce(*overrides, F.col("zone"))


def get_retailer_listings(retailers: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Select the account and ``attributes`` from retailer rows with an account and state, applying zone overrides."""
    with_state = filter_not_null(retailers, "buyer_account_id").filter(
        is_non_blank("state")
    )
    with_zone = with_state.withColumn(
        "zone", effective_zone(Settings.of(retailers.sparkSession))
    )
    return with_zone.select(F.col("buyer_account_id").alias(ACCOUNT), *attributes)


def build_fact_rows(
    tickets: DataFrame,
    retailers: DataFrame,
    attributes: Sequence[str] = (),
    range_bounds: Sequence[str] | None = None,
) -> DataFrame:
    """Join each ticket to every listing of its account, range-partitioning by account if ``range_bounds`` is given."""
    listings = get_retailer_listings(retailers, attributes)
    if range_bounds is None:
        return many_to_many_join(tickets, listings, [ACCOUNT])
    return range_partitioned_join(tickets, listings, ACCOUNT, range_bounds)


def aggregate_fact_totals(
    tickets: DataFrame,
    retailers: DataFrame,
    attributes: Sequence[str] = (),
    ticket_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute partial ``entries`` and ``quantity`` sums of the fact rows for further aggregation.

    The result includes the account, the listing ``attributes`` and the ``ticket_columns``. Duplicate
    listings scale the sums instead of fanning out rows. Without ``ticket_columns``, tickets are
    pre-aggregated to one row per account before the shuffle.
    """
    listing_counts = count_listings(retailers, attributes)
    if ticket_columns:
        sums = tickets.select(
            ACCOUNT,
            *ticket_columns,
            F.lit(1).alias("entries"),
            F.col("units").alias("quantity"),
        )
        return scale_by_listing_count(lookup_join(sums, listing_counts, [ACCOUNT]))
    sums = tickets.groupBy(ACCOUNT).agg(
        F.count("*").alias("entries"), F.sum("units").alias("quantity")
    )
    return scale_by_listing_count(sums.join(listing_counts, ACCOUNT, "left"))


def count_listings(retailers: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Count listings by account and ``attributes`` into a ``listed`` column.

    Without attributes, only accounts with multiple listings are returned, since the rest do not affect any sum.
    """
    counts = (
        get_retailer_listings(retailers, attributes)
        .groupBy(ACCOUNT, *attributes)
        .agg(F.count("*").alias("listed"))
    )
    return counts if attributes else counts.filter(F.col("listed") > 1)


def scale_by_listing_count(sums: DataFrame) -> DataFrame:
    """Multiply ticket sums already joined to ``count_listings`` by the listing count to get fact row sums."""
    multiplier = F.coalesce("listed", F.lit(1))
    return sums.withColumns(
        {name: F.col(name) * multiplier for name in ("entries", "quantity")}
    ).drop("listed")


def is_sale() -> Column:
    """Check whether a ledger row is a sale."""
    return equals_ignoring_case("ledger_type", "SALE")


def ledger_order_through(column: str) -> list[str]:
    """Return the ledger sort keys up to and including ``column``; later keys cannot affect it and can be pruned."""
    return LEDGER_ORDER[: LEDGER_ORDER.index(column) + 1]


def get_latest_positions(inventory: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the most recently updated row for each stock position, breaking ties by highest balance."""
    positions = inventory.select(
        F.col("id").alias("inventory_id"), "updated_at", "stock_balance", *extra_columns
    )
    return greatest_per_key(
        positions, ["inventory_id"], ["updated_at", "stock_balance"]
    )
