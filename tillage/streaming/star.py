"""Stream entries through the bronze and silver layers into the published star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillage.jobs import job
from tillage.operators.joins import lookup_join
from tillage.operators.scratch import scratch_scope
from tillage.operators.sizing import HotKeys
from tillage.plans import bronze, gold
from tillage.plans.refresh import catch_up_star
from tillage.sources.folder import SourceFolder
from tillage.sources.lake import Lake
from tillage.streaming.landing import land_entries


def publish_landed(lake: Lake) -> None:
    """Rebuild the entry tables from bronze and publish them together if there is new data.

    One new entry changes its state's totals in every silver row, so these tables need a full refresh. No ingestion
    runs during the rebuild, which keeps the fact table, date dimension and leaderboard consistent.
    """
    with scratch_scope():
        catch_up_star(lake)


def read_star(lake: Lake) -> DataFrame:
    """Return the published fact rows joined to the date dimension and the retailer leaderboard."""
    facts, dates, leaderboard = (
        lake.published(spec.name) for spec in (gold.FACT, gold.DATES, gold.LEADERBOARD)
    )
    join_keys = ["retailer_id", *gold.GEO_COLUMNS]
    ranking_columns = ["total_entries", "rank_overall"]
    hot_keys = HotKeys(facts)
    campaign_days = dates.selectExpr("date AS entry_date", "campaign_day")
    facts_with_day = lookup_join(
        facts.drop("campaign_day"), campaign_days, ["entry_date"], hot_keys=hot_keys
    )
    facts_with_rank = lookup_join(
        facts_with_day,
        leaderboard.select(*join_keys, *ranking_columns).distinct(),
        join_keys,
        null_safe=True,
        hot_keys=hot_keys,
    )
    fact_columns = [
        "entry_id",
        "retailer_id",
        "entry_date",
        "quantity",
        "state",
        "zone",
        "state_rate",
    ]
    return facts_with_rank.select(*fact_columns, "campaign_day", *ranking_columns)


@job
def stream_to_gold(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream entries into bronze, publish the star schema and return its joined fact rows.

    Gold is refreshed once the backlog is ingested or, if ``every`` is set, after each batch.
    """
    source = SourceFolder(spark, source_dir)
    lake = lake or Lake.scratch(spark)
    bronze.land_missing(source, lake, bronze.RETAILERS)
    land_entries(
        lake,
        source.stream("draw_entries"),
        every,
        partial(publish_landed, lake) if every else None,
    )
    publish_landed(lake)
    return read_star(lake)
