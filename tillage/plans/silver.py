"""Silver layer: valid entries enriched with geography, farmer profiles, and the ledger with running totals."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.campaign import (
    ACCOUNT,
    LEDGER_ORDER,
    MOBILE,
    build_fact_rows,
    aggregate_fact_totals,
    get_retailer_listings,
    get_valid_tickets,
)
from tillage.functions.amounts import (
    to_int_or_null,
    inflow,
    divide_and_round,
    outflow,
    truncate_to_int,
)
from tillage.functions.times import utc_date
from tillage.jobs import job
from tillage.operators import timelines
from tillage.operators.clustering import cluster_by_keys, compute_string_boundaries
from tillage.operators.frames import prepend_literals, alias_columns, union_all
from tillage.operators.joins import lookup_join
from tillage.operators.parallel import run_concurrently
from tillage.operators.scratch import materialize_if_large
from tillage.operators.sizing import (
    HotKeys,
    estimate_file_count,
    is_broadcastable,
    estimate_partition_count,
)
from tillage.plans import bronze
from tillage.plans.bronze import BronzeView
from tillage.schemas import DOUBLE, INT, LONG, TEXT, TIME, columns
from tillage.sources.lake import Lake
from tillage.sources.tables import TableSpec

RETAILER_ATTRIBUTES = (
    "state",
    "district",
    "sub_district",
    "sales_region",
    "zone",
    "mdt_hq",
    "status",
    "erp_code",
)

ENTRIES = TableSpec(
    "silver",
    "entries_enriched",
    columns(
        bronze.ENTRIES.schema,
        quantity=INT,
        **dict.fromkeys(RETAILER_ATTRIBUTES, TEXT),
        state_total_quantity=LONG,
        state_total_entries=LONG,
        state_rate=DOUBLE,
        _silver_processed_at=TIME,
    ),
)

FARMERS = TableSpec(
    "silver",
    "farmer_profiles",
    columns(
        farmer_mobile=TEXT,
        farmer_name=TEXT,
        state=TEXT,
        district=TEXT,
        total_entries=LONG,
        total_quantity=LONG,
        first_entry_date=TIME,
        last_entry_date=TIME,
        unique_retailers=LONG,
        entry_rank_asc=INT,
        entry_rank_desc=INT,
    ),
)

LEDGER = TableSpec(
    "silver",
    "ledger_enriched",
    columns(
        bronze.LEDGER.schema,
        quantity_change=INT,
        balance_after=INT,
        prev_balance=INT,
        next_balance=INT,
        movement_direction=TEXT,
        days_since_last_movement=INT,
        running_stock_in=INT,
        running_stock_out=INT,
        movement_number=INT,
        _silver_processed_at=TIME,
    ),
    partition_by="year_month",
)

TABLES = (ENTRIES, FARMERS, LEDGER)

# The lookup keys by which each table's files are clustered.
CLUSTER_KEYS = {ENTRIES: [ACCOUNT, "state"], FARMERS: [MOBILE], LEDGER: [ACCOUNT]}

# Maximum number of files per account range. Each file covers a range of states.
STATE_RANGES = 4

_INT32_OVERFLOW_THRESHOLD = 2**31


def compute_state_statistics(totals: DataFrame) -> DataFrame:
    """Aggregate partial sums into total quantity, entry count and mean quantity per state. Nulls form one group."""
    state_totals = totals.groupBy("state").agg(
        *alias_columns(
            state_total_quantity=F.sum("quantity"), state_total_entries=F.sum("entries")
        )
    )
    rate = divide_and_round(F.col("state_total_quantity"), F.col("state_total_entries"))
    return state_totals.withColumn("state_rate", rate)


def join_retailer_attributes(
    entries: DataFrame, retailers: DataFrame, boundaries: Sequence[str] | None = None
) -> DataFrame:
    """Build fact rows from valid ``entries``, with integer quantities, trimmed names and retailer attributes."""
    cleaned = get_valid_tickets(entries).withColumns(
        {"quantity": F.col("units"), "farmer_name": F.trim("farmer_name")}
    )
    return build_fact_rows(
        cleaned.select(*entries.columns), retailers, RETAILER_ATTRIBUTES, boundaries
    )


def enrich_entries(entries: DataFrame, retailers: DataFrame) -> DataFrame:
    """Enrich valid entries with retailer attributes and state totals.

    The totals come from a second scan of two columns and are joined back, because a window partitioned
    by state would shuffle all of a state's entries to a single task.
    """
    return _with_state_statistics(
        join_retailer_attributes(entries, retailers),
        _aggregate_by_state(entries, retailers),
    )


def _aggregate_by_state(entries: DataFrame, retailers: DataFrame) -> DataFrame:
    return compute_state_statistics(
        aggregate_fact_totals(get_valid_tickets(entries), retailers, ["state"])
    )


def _with_state_statistics(entries: DataFrame, state_stats: DataFrame) -> DataFrame:
    enriched = lookup_join(entries, state_stats, ["state"], null_safe=True)
    return enriched.withColumn("_silver_processed_at", F.current_timestamp())


def profile_farmers(entries: DataFrame, exact_retailers: bool = False) -> DataFrame:
    """Build one lifetime profile per mobile number in a single aggregation. Null numbers share one profile.

    Name and location come from the farmer's latest entry, whose two ranks are derived from the entry count.
    ``unique_retailers`` is approximate unless ``exact_retailers`` is set, which costs a second shuffle.
    """
    count_distinct = F.count_distinct if exact_retailers else _approx_count_distinct
    latest_entry = F.max(
        F.struct("created_at", "id", "farmer_name", "state", "district")
    )
    profiles = entries.groupBy(MOBILE).agg(
        *alias_columns(
            farmer_name=latest_entry["farmer_name"],
            state=latest_entry["state"],
            district=latest_entry["district"],
            total_entries=F.count("*"),
            total_quantity=F.sum("quantity"),
            first_entry_date=F.min("created_at"),
            last_entry_date=F.max("created_at"),
            unique_retailers=count_distinct(ACCOUNT),
        )
    )
    return profiles.withColumns(
        {
            "entry_rank_asc": to_int_or_null(F.col("total_entries")),
            "entry_rank_desc": F.lit(1),
        }
    )


def _approx_count_distinct(column: str) -> Column:
    """Estimate the distinct count with an HLL sketch that starts sparse, since most farmers use few retailers."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, 10))


def running_total_terms() -> dict[str, Column]:
    """Return a movement's contribution to each running total.

    Totals of 2**31 or more become null, so capping each term prevents overflow without changing the result.
    """
    flows = {"running_stock_in": inflow, "running_stock_out": outflow}
    return {
        name: F.least(flow(F.col("quantity_change")), F.lit(_INT32_OVERFLOW_THRESHOLD))
        for name, flow in flows.items()
    }


def with_ledger_windows(
    ledger: DataFrame,
    partition_keys: Sequence[str] = (ACCOUNT,),
    files: int | None = None,
) -> DataFrame:
    """Add row numbers, lag and lead values, and exact running totals within each window partition."""
    balance = truncate_to_int(F.col("balance_after"))
    return timelines.with_window_measures(
        ledger,
        partition_keys,
        LEDGER_ORDER,
        key_ranges=files,
        movement_number=timelines.position(),
        prev_balance=timelines.lag_value(balance),
        next_balance=timelines.lead_value(balance),
        prev_date=timelines.lag_value(utc_date("created_at")),
        **{
            name: timelines.running_decimal_sum(term)
            for name, term in running_total_terms().items()
        },
    )


def finalize_ledger(windowed_ledger: DataFrame) -> DataFrame:
    """Add direction and days since the last movement, and truncate amounts to 32-bit integers (null on overflow)."""
    change = F.col("quantity_change")
    amount_columns = (
        "quantity_change",
        "balance_after",
        "running_stock_in",
        "running_stock_out",
    )
    return windowed_ledger.withColumns(
        {
            **{name: truncate_to_int(F.col(name)) for name in amount_columns},
            "movement_number": to_int_or_null(F.col("movement_number")),
            "movement_direction": F.when(change > 0, "IN")
            .when(change < 0, "OUT")
            .otherwise("ADJUSTMENT"),
            "days_since_last_movement": F.datediff(utc_date("created_at"), "prev_date"),
            "_silver_processed_at": F.current_timestamp(),
        }
    ).drop("prev_date")


def enrich_ledger(
    ledger: DataFrame,
    partition_keys: Sequence[str] = (ACCOUNT,),
    files: int | None = None,
) -> DataFrame:
    """Add direction, previous and next balances, days since the last movement, and running totals.

    Amounts are summed exactly before truncation, so 10.6 + 5.6 yields 16.

    Args:
        partition_keys: the window partition columns. By default a window spans all products of a retailer.
        files: if given, the result is clustered into this many ranges of the partition keys.
    """
    return finalize_ledger(with_ledger_windows(ledger, partition_keys, files))


def cluster_table(
    spec: TableSpec, df: DataFrame, files: int, sample_from: DataFrame | None = None
) -> DataFrame:
    """Cluster a silver table's rows by its lookup keys, sorted by time within each key."""
    sort_columns = [name for name in ("created_at", "id") if name in df.columns]
    return cluster_by_keys(
        df, CLUSTER_KEYS[spec], files, sort_columns, sample_from, spec.partition_by
    )


def recluster(spec: TableSpec, stored: DataFrame) -> DataFrame:
    """Apply ``cluster_table`` to stored rows, estimating the file count from their size on disk."""
    return cluster_table(spec, stored, estimate_file_count(stored))


def build_entries(lake: Lake) -> int:
    """Overwrite ``entries_enriched`` from the stored bronze tables, clustering on write.

    The shuffle into account ranges is reused for the retailer join, and each range is split into files by state.
    A second shuffle is needed if listings are heavily skewed by account or the state statistics cannot be broadcast.
    """
    table = lake.table(ENTRIES)
    entries = lake.read(bronze.ENTRIES)
    retailers = lake.read(bronze.RETAILERS)
    state_stats = materialize_if_large(_aggregate_by_state(entries, retailers))
    listings = get_retailer_listings(retailers, ["state"])
    if not is_broadcastable(state_stats) or (
        not is_broadcastable(listings) and HotKeys(listings).ways(ACCOUNT) is not None
    ):
        enriched = _with_state_statistics(
            join_retailer_attributes(entries, retailers), state_stats
        )
        return table.replace(
            cluster_table(
                ENTRIES, enriched, estimate_file_count(entries), sample_from=listings
            )
        )
    row_count = entries.count()
    num_ranges = max(
        estimate_partition_count(entries), estimate_partition_count(retailers)
    )
    enriched = _with_state_statistics(
        join_retailer_attributes(
            entries,
            retailers,
            compute_string_boundaries(entries, ACCOUNT, num_ranges, row_count),
        ),
        state_stats,
    )
    max_rows_per_file = (
        math.ceil(row_count / num_ranges / min(STATE_RANGES, math.isqrt(num_ranges)))
        if num_ranges > 1
        else None
    )
    return table.replace(
        enriched.sortWithinPartitions("state", ACCOUNT, "created_at", "id"),
        max_rows_per_file,
    )


def build_farmers(lake: Lake) -> int:
    """Overwrite ``farmer_profiles`` from the stored ``entries_enriched``, clustering on write."""
    entries = lake.read(ENTRIES)
    num_files = estimate_file_count(entries.select(MOBILE, "farmer_name"))
    return lake.table(FARMERS).replace(
        cluster_table(FARMERS, profile_farmers(entries), num_files)
    )


def build_clustered_ledger(ledger: DataFrame) -> DataFrame:
    """Enrich the ledger and range-partition it by account in one shuffle, sorted for a write partitioned by month."""
    enriched = enrich_ledger(ledger, files=estimate_partition_count(ledger))
    return enriched.sortWithinPartitions(
        LEDGER.partition_by, ACCOUNT, "movement_number"
    )


def build_ledger(lake: Lake) -> int:
    """Overwrite ``ledger_enriched`` from the stored bronze ledger."""
    return lake.table(LEDGER).replace(build_clustered_ledger(lake.read(bronze.LEDGER)))


def derive(spec: TableSpec, raw: BronzeView) -> DataFrame:
    """Compute a silver table directly from bronze, clustering it only if that needs no extra shuffle."""
    if spec is LEDGER:
        return build_clustered_ledger(raw.read(bronze.LEDGER))
    entries = raw.read(bronze.ENTRIES)
    retailers = raw.read(bronze.RETAILERS)
    if spec is FARMERS:
        return profile_farmers(join_retailer_attributes(entries, retailers))
    return enrich_entries(entries, retailers)


def build_if_missing(spec: TableSpec, raw: BronzeView) -> None:
    raw.lake.table(spec).create_if_missing(partial(derive, spec, raw))


def compact(lake: Lake, spec: TableSpec) -> None:
    """Compact and recluster a stored silver table's small files. No rows are lost if interrupted."""
    table = lake.table(spec)
    table.recover()
    table.replace(recluster(spec, table.read()))


@job
def silver_entries_enriched(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the valid entries, enriched with retailer geography and state totals."""
    return _rebuild(ENTRIES, BronzeView.of(spark, source_dir, lake))


@job
def silver_farmer_profiles(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write one profile per mobile number: totals, first and last entry, and approximate distinct retailers."""
    return _rebuild(FARMERS, BronzeView.of(spark, source_dir, lake))


@job
def silver_ledger_enriched(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write every stock movement with its direction, previous and next balances, and running totals."""
    return _rebuild(LEDGER, BronzeView.of(spark, source_dir, lake))


@job
def silver_cluster_rewrite(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compact and cluster the silver tables, and report the resulting file count per lookup key.

    Tables missing from the lake are built first.
    """
    bronze_view = BronzeView.of(spark, source_dir, lake)

    def rewrite_table(spec: TableSpec) -> DataFrame:
        build_if_missing(spec, bronze_view)
        compact(bronze_view.lake, spec)
        return _count_files_per_key(bronze_view.lake, spec)

    return union_all(
        run_concurrently(spark, *[partial(rewrite_table, spec) for spec in TABLES])
    )


def _rebuild(spec: TableSpec, raw: BronzeView) -> DataFrame:
    return raw.lake.store(spec, derive(spec, raw))


def _count_files_per_key(lake: Lake, spec: TableSpec) -> DataFrame:
    keys = CLUSTER_KEYS[spec]
    state = F.col("state") if "state" in keys else F.lit(None).cast(TEXT)
    key_files = lake.read(spec).select(
        *alias_columns(
            cluster_key=F.col(keys[0]), state=state, file=F.col("_metadata.file_path")
        )
    )
    counts = key_files.groupBy("cluster_key", "state").agg(
        *alias_columns(row_count=F.count("*"), file_count=F.count_distinct("file"))
    )
    return prepend_literals(counts, table_name=spec.name)
