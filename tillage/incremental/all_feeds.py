"""Apply all three change feeds, from bronze through to the published star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillage.incremental.balances import post_to_bronze
from tillage.incremental.entries import merge_entries
from tillage.incremental.movements import add_movements
from tillage.incremental.retailers import merge_retailers
from tillage.jobs import job
from tillage.operators.parallel import run_concurrently
from tillage.plans import bronze
from tillage.plans.refresh import catch_up_star, compute_lake_totals, refresh_if_missing
from tillage.sources.folder import Source, SourceFolder
from tillage.sources.freshness import build_if_stale
from tillage.sources.lake import Lake

# Control total column for each table. Its sum reveals changes that were lost, duplicated or not propagated.
_CONTROL_COLUMNS = {
    **dict.fromkeys(["draw_entries", "entries_enriched"], "quantity"),
    **dict.fromkeys(["fact_entries", "dim_date"], "campaign_day"),
    **dict.fromkeys(["farmer_profiles", "retailer_leaderboard"], "total_quantity"),
    "retailer_inventory": "stock_balance",
    "retailer_ledger": "quantity_change",
    "ledger_enriched": "running_stock_out",
}


def apply_feeds(feeds: Source, lake: Lake) -> None:
    """Merge the feeds into bronze, refresh the derived tables and publish gold.

    The enriched ledger is updated incrementally, or rebuilt if that is cheaper. Tables derived from entries
    are always rebuilt in full, because relocating one retailer changes the state totals stored on every entry.
    Each step is idempotent, and no table is rewritten if the feeds contain no new changes.
    """

    def apply_entry_and_retailer_changes() -> None:
        run_concurrently(
            lake.spark,
            partial(merge_retailers, lake, feeds.read("retailer_changes")),
            partial(merge_entries, lake, feeds.read("entry_changes")),
        )
        catch_up_star(lake)

    def apply_ledger_changes() -> None:
        add_movements(lake, feeds.read("ledger_changes"), may_rebuild=True)
        build_if_stale(
            lake, post_to_bronze, reads=[bronze.LEDGER], writes=[bronze.INVENTORY]
        )

    run_concurrently(lake.spark, apply_entry_and_retailer_changes, apply_ledger_changes)


@job
def feeds_to_gold(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Apply all change feeds to the lake and return each table's control totals by zone and month.

    The result matches a full rebuild. Missing tables are first bootstrapped from the pre-change sources.
    """
    source = SourceFolder(spark, source_dir)
    lake = lake or Lake.scratch(spark)
    refresh_if_missing(source, lake)
    apply_feeds(source, lake)
    return compute_lake_totals(lake, ["zone", "year_month"], _CONTROL_COLUMNS)
