"""Retailer change feed processing: current records, SCD Type 2 history and as-of joins for entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage import schemas
from tillage.campaign import ACCOUNT, effective_zone, get_valid_tickets
from tillage.incremental.feeds import upsert_latest, apply_diff
from tillage.jobs import job
from tillage.operators import timelines
from tillage.operators.as_of import as_of_join
from tillage.operators.frames import alias_columns, filter_not_null, union_all
from tillage.operators.ranking import greatest_per_key
from tillage.operators.scratch import (
    materialize,
    materialize_counted,
    materialize_if_large,
    release,
)
from tillage.plans import bronze
from tillage.schemas import FLAG, INT, LONG, TEXT, TIME, columns
from tillage.settings import Settings
from tillage.sources.folder import SourceFolder
from tillage.sources.lake import Lake
from tillage.sources.tables import TableSpec

# A change to any of these columns starts a new validity period in an account's history.
TRACKED_COLUMNS = ("status", "state", "district", "zone")

CURRENT = TableSpec(
    "silver",
    "retailers_current",
    columns(schemas.RETAILERS, change_id=LONG),
    keys=("id",),
)

VERSIONS = TableSpec(
    "silver",
    "retailer_versions",
    columns(
        retailer_id=TEXT,
        updated_at=TIME,
        change_id=LONG,
        **dict.fromkeys(TRACKED_COLUMNS, TEXT),
    ),
    keys=("retailer_id", "updated_at"),
)

HISTORY = TableSpec(
    "gold",
    "retailer_history",
    columns(
        retailer_id=TEXT,
        version_no=INT,
        **dict.fromkeys(TRACKED_COLUMNS, TEXT),
        valid_from=TIME,
        valid_to=TIME,
        is_current=FLAG,
    ),
    keys=("retailer_id",),
)

# The latest update wins. Ties go to the highest change id; source rows have none and rank lowest.
_VERSION_ORDER = ["updated_at", "change_id"]


def _with_null_change_id(retailers: DataFrame) -> DataFrame:
    return retailers.withColumn("change_id", F.lit(None).cast(LONG))


def upsert_retailers(lake: Lake, retailers: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into the current retailers table, creating it from ``retailers`` if it is missing."""
    table = lake.table(CURRENT)
    table.create_if_missing(
        lambda: greatest_per_key(
            _with_null_change_id(retailers), ["id"], _VERSION_ORDER
        )
    )
    upsert_latest(table, changes, _VERSION_ORDER)
    return table.read()


def merge_retailers(lake: Lake, changes: DataFrame) -> None:
    """Merge ``changes`` into the bronze retailers table, which silver reads, keeping the latest version per id."""
    table = lake.table(bronze.with_lineage_columns(bronze.RETAILERS))
    table.recover()
    candidates = union_all(
        [
            table.read().withColumn("is_stored", F.lit(True)),
            bronze.with_metadata(changes),
        ]
    )
    latest, latest_count = materialize_counted(
        greatest_per_key(candidates, ["id"], [*_VERSION_ORDER, "is_stored"])
    )
    if (
        latest_count != table.read().count()
        or not latest.filter("is_stored IS NULL").isEmpty()
    ):
        table.replace(latest)
    release(latest)


def to_versions(df: DataFrame) -> DataFrame:
    """Project retailer or feed rows to the versions schema, dropping those with a null account or update time."""
    valid_rows = filter_not_null(df, "buyer_account_id", "updated_at")
    return valid_rows.withColumnRenamed("buyer_account_id", "retailer_id").select(
        *VERSIONS.schema.names
    )


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Build validity periods from one version per account and timestamp, dropping no-op versions."""
    attributes = F.struct(*TRACKED_COLUMNS)
    with_previous = timelines.with_window_measures(
        versions,
        ["retailer_id"],
        ["updated_at"],
        earlier=timelines.lag_value(attributes),
    )
    period_starts = materialize_if_large(
        with_previous.filter(~attributes.eqNullSafe(F.col("earlier"))).drop("earlier")
    )
    numbered = timelines.with_window_measures(
        period_starts,
        ["retailer_id"],
        ["updated_at"],
        number=timelines.position(),
        valid_to=timelines.lead_value(F.col("updated_at")),
    )
    return numbered.withColumns(
        {
            "version_no": F.col("number").cast(INT),
            "valid_from": F.col("updated_at"),
            "is_current": F.col("valid_to").isNull(),
        }
    ).select(*HISTORY.schema.names)


def update_history(lake: Lake, retailers: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into the versions table and recompute the history of the affected accounts.

    All versions are retained, because a late-arriving one can turn a no-op version into a real change.
    """
    versions = lake.table(VERSIONS)
    history = lake.table(HISTORY)
    versions.create_if_missing(
        lambda: greatest_per_key(
            to_versions(_with_null_change_id(retailers)), VERSIONS.keys
        )
    )
    incoming = to_versions(changes)
    upsert_latest(versions, incoming, ["change_id"])
    if history.exists():
        accounts = incoming.select("retailer_id")
        apply_diff(
            history,
            history.matching(accounts),
            build_validity_periods(materialize(versions.matching(accounts))),
        )
    else:
        history.replace(build_validity_periods(versions.read()))
    return history.read()


def join_versions_as_of(tickets: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each ticket to its account's version as of ``created_at``, falling back to the earliest version."""
    versions = versions.withColumnsRenamed(
        {"retailer_id": ACCOUNT, "updated_at": "version_at"}
    )
    events = tickets.select("id", ACCOUNT, "created_at")
    joined = as_of_join(
        events, versions, [ACCOUNT], "created_at", "version_at", else_earliest=True
    )
    zone = effective_zone(Settings.of(tickets.sparkSession))
    return joined.select(
        *events.columns,
        "version_at",
        "status",
        "state",
        "district",
        *alias_columns(zone=zone),
    )


@job
def retailer_upsert(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the retailer change feed into the stored retailers, keeping only the latest version per id.

    Only changed ids are written. ``feeds_to_gold`` applies the same rule to bronze, which also updates the fact tables.
    """
    source = SourceFolder(spark, source_dir)
    return upsert_retailers(
        lake or Lake.scratch(spark), source.retailers, source.read("retailer_changes")
    )


@job
def retailer_history(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each account's status and geography, with one period per actual change."""
    source = SourceFolder(spark, source_dir)
    return update_history(
        lake or Lake.scratch(spark), source.retailers, source.read("retailer_changes")
    )


@job
def entries_geo_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each valid entry with its retailer's status and geography as of the entry time."""
    source = SourceFolder(spark, source_dir)
    versions = to_versions(
        union_all([source.retailers, source.read("retailer_changes")])
    )
    return join_versions_as_of(get_valid_tickets(source.entries), versions)
