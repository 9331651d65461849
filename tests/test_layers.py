"""Test the bronze, silver, gold and serving layers on a campaign small enough to verify by hand."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pytest

from tests.compare import (
    query_rows,
    assert_matches_sql_definition,
    assert_same_rows,
    values,
)
from tests.rows import at, create_source_df, write_tables
from tests.stops import stop_after_writing, stop_while_overwriting
from tillage import schemas
from tillage.plans import bronze, gold, silver
from tillage.plans.refresh import full_refresh, gold_publish, silver_gold_build
from tillage.quality.layout import estimate_lookup_costs, silver_layout_audit
from tillage.reports.dashboard import zone_performance
from tillage.reports.serving import dashboard_refresh
from tillage.sources.folder import SourceFolder
from tillage.sources.lake import Lake


def make_rows(column_names, *rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


# Synthetic campaign data. In the retailers table, account B is duplicated, C has a blank state and X is missing.
RETAILERS = make_rows(
    "id buyer_account_id state zone first_name last_name",
    ("r1", "A", "West Bengal", "North", "Asha", "Rao"),
    ("r2", "B", "Bihar", "North", None, "Sen"),
    ("r3", "B", "Karnataka", None, None, None),
    ("r4", "C", "  ", "West", "", "Das"),
)
ENTRIES = make_rows(
    "id retailer_account_id farmer_mobile farmer_name quantity created_at",
    ("e1", "A", "m1", " Old ", "2.9", at("2024-12-29 23:59")),
    ("e2", "A", "m1", " New\t ", "0.5", at("2025-01-01 00:01")),
    ("e3", "B", "m2", "Bela", 4, at("2024-12-30 10:00")),
    ("e4", "C", None, None, 1, at("2024-12-30 11:00")),
    ("e5", "X", None, None, 2, None),
    ("e6", "A", "m3", "Test", 10000, at("2020-01-01 00:00")),
    ("e7", "A", "m3", "Test", 0, at("2030-01-01 00:00")),
)
LEDGER = make_rows(
    "id retailer_account_id product_id quantity_change balance_after created_at",
    ("l1", "A", "seed", "10.6", "10.6", at("2025-01-01 23:59")),
    ("l2", "A", "lime", "5.6", "5.6", at("2025-01-02 00:01")),
    ("l3", "A", "seed", "-0.4", "10.2", at("2025-01-02 00:01")),
    ("l4", "A", "lime", 3_000_000_000, 3_000_000_005, at("2025-01-05 00:00")),
    ("l5", "A", "seed", None, None, None),
)


@pytest.fixture(scope="module")
def campaign_dir(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("campaign")
    return write_tables(
        source_dir, retailers=RETAILERS, draw_entries=ENTRIES, retailer_ledger=LEDGER
    )


@pytest.fixture(scope="module")
def built(spark, campaign_dir, tmp_path_factory):
    lake = Lake(
        spark,
        str(tmp_path_factory.mktemp("lake")),
        "by_hand",
        {"bronze": str(tmp_path_factory.mktemp("raw"))},
    )
    full_refresh(spark, campaign_dir, lake)
    return lake


def test_bronze_preserves_source_values_and_uses_configured_directory(
    spark, campaign_dir, built
):
    for spec in bronze.TABLES:
        bronze_df = built.read(spec).select(*schemas.SOURCES[spec.name].names)
        assert_same_rows(bronze_df, SourceFolder(spark, campaign_dir).read(spec.name))
    assert Path(
        built.folders["bronze"], "draw_entries", "a", "year_month=2024-12"
    ).is_dir()


def test_entries_are_validated_before_truncation_and_fan_out_on_duplicate_accounts(
    built,
):
    columns = (
        "id",
        "quantity",
        "state",
        "zone",
        "state_total_quantity",
        "state_total_entries",
        "state_rate",
    )
    assert values(built.read(silver.ENTRIES), *columns) == [
        ("e1", 2, "West Bengal", "East", 2, 2, 1.0),
        ("e2", 0, "West Bengal", "East", 2, 2, 1.0),
        ("e3", 4, "Bihar", "North", 4, 1, 4.0),
        ("e3", 4, "Karnataka", "South 2", 4, 1, 4.0),
        ("e4", 1, None, None, 3, 2, 1.5),
        ("e5", 2, None, None, 3, 2, 1.5),
    ]


def test_farmer_profiles_use_latest_name_and_group_null_mobiles(built):
    columns = (
        "farmer_mobile",
        "farmer_name",
        "total_entries",
        "total_quantity",
        "unique_retailers",
        "entry_rank_asc",
    )
    assert values(built.read(silver.FARMERS), *columns) == [
        (None, None, 2, 3, 2, 2),
        ("m1", "New\t", 2, 2, 1, 2),
        ("m2", "Bela", 2, 8, 1, 2),
    ]


def test_ledger_running_totals_are_summed_exactly_before_truncation(built):
    columns = (
        "movement_number",
        "id",
        "movement_direction",
        "prev_balance",
        "days_since_last_movement",
    )
    assert values(
        built.read(silver.LEDGER), *columns, "running_stock_in", "running_stock_out"
    ) == [
        (1, "l5", "ADJUSTMENT", None, None, 0, 0),
        (2, "l1", "IN", None, None, 10, 0),
        (3, "l2", "IN", 10, 1, 16, 0),
        (4, "l3", "OUT", 5, 0, 16, 0),
        (5, "l4", "IN", 10, 3, None, 0),
    ]


def test_ledger_windows_can_be_partitioned_by_product(spark):
    enriched_df = silver.enrich_ledger(
        create_source_df(spark, "retailer_ledger", LEDGER),
        ["retailer_account_id", "product_id"],
    )
    assert values(enriched_df, "id", "prev_balance") == [
        ("l1", None),
        ("l2", None),
        ("l3", 10),
        ("l4", 5),
        ("l5", None),
    ]


def test_date_dimension_spans_only_valid_entries_without_gaps(built):
    assert values(
        built.read(gold.DATES),
        "date",
        "year",
        "week_of_year",
        "day_name",
        "is_weekend",
        "campaign_day",
    ) == [
        (date(2024, 12, 29), 2024, 52, "Sunday", True, 1),
        (date(2024, 12, 30), 2024, 1, "Monday", False, 2),
        (date(2024, 12, 31), 2024, 1, "Tuesday", False, 3),
        (date(2025, 1, 1), 2025, 1, "Wednesday", False, 4),
    ]


def test_leaderboard_ranks_after_joining_uncleaned_dimension(built):
    columns = (
        "retailer_id",
        "zone",
        "retailer_full_name",
        "total_entries",
        "unique_farmers",
        "rank_overall",
    )
    assert values(built.published("retailer_leaderboard"), *columns) == [
        ("A", "East", "Asha Rao", 2, 1, 1),
        ("B", "North", "", 1, 1, 2),
        ("B", "North", "Sen", 1, 1, 2),
        ("B", "South 2", "", 1, 1, 2),
        ("B", "South 2", "Sen", 1, 1, 2),
        ("C", None, " Das", 1, 0, 2),
        ("X", None, None, 1, 0, 2),
    ]


def test_campaign_rules_are_read_from_session_config(spark, campaign_dir):
    session = spark.newSession()
    session.conf.set("spark.tillage.min_quantity", "2.5")
    session.conf.set("spark.tillage.zone_overrides", '{"Bihar": "Plains"}')
    entry_kpis_df = zone_performance(session, campaign_dir).filter("kpi = 'entries'")
    assert values(entry_kpis_df, "zone", "kpi_value") == [
        (None, 1),
        ("North", 1),
        ("Plains", 1),
    ]


def test_scan_pushes_down_quantity_filter_and_prunes_columns(
    spark, campaign_dir, capsys
):
    zone_performance(spark, campaign_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThan(quantity,10000" in plan
    assert (
        "ReadSchema: struct<retailer_account_id:string,quantity:decimal(38,18)>" in plan
    )


def test_full_refresh_after_crash_overwrites_every_table(
    spark_at_scale, campaign_dir, awkward_dir, lake
):
    with stop_after_writing(gold.FACT.name):
        full_refresh(lake.spark, campaign_dir, lake)
    lake = Lake(spark_at_scale, lake.root, lake.database)
    assert_matches_sql_definition(
        full_refresh(spark_at_scale, awkward_dir, lake), "full_refresh", awkward_dir
    )
    for spec in (*silver.TABLES, *gold.TABLES):
        assert_matches_sql_definition(
            lake.read(spec), f"{spec.layer}_{spec.name}", awkward_dir
        )
    for spec in gold.TABLES:
        assert_same_rows(lake.published(spec.name), lake.read(spec))


def test_silver_and_gold_are_built_from_stored_bronze_only(
    spark, campaign_dir, built, tmp_path
):
    for job in (
        silver_gold_build,
        silver.silver_farmer_profiles,
        gold.gold_fact_entries,
    ):
        assert_matches_sql_definition(
            job(spark, str(tmp_path / "no_source"), built), job.__name__, campaign_dir
        )


def test_publish_overwrites_existing_table(spark, campaign_dir, built):
    built.publish({"dim_date": spark.range(99)})
    assert_matches_sql_definition(
        gold_publish(spark, campaign_dir, built), "gold_publish", campaign_dir
    )


def test_lake_with_relative_path_publishes_under_its_root(spark, tmp_path):
    Lake(spark, os.path.relpath(tmp_path / "it's a lake"), "relative").publish(
        {"numbers": spark.range(3)}
    )
    assert spark.table("relative.numbers").count() == 3
    assert list(
        (tmp_path / "it's a lake" / "serving" / "numbers" / "a").glob("*.parquet")
    )


def test_published_dashboard_tables_match_sql_definitions(spark, awkward_dir, lake):
    row_counts = values(dashboard_refresh(spark, awkward_dir, lake))
    assert len(row_counts) == 11
    for name, row_count in row_counts:
        assert_matches_sql_definition(lake.published(name), name, awkward_dir)
        assert lake.published(name).count() == row_count


def test_crash_during_compaction_causes_no_data_loss(spark, awkward_dir, lake):
    silver.silver_ledger_enriched(spark, awkward_dir, lake)
    with stop_while_overwriting(silver.LEDGER.name):
        silver.compact(lake, silver.LEDGER)
    silver.compact(lake, silver.LEDGER)
    assert_matches_sql_definition(
        lake.read(silver.LEDGER), "silver_ledger_enriched", awkward_dir
    )


def test_compaction_merges_files_and_enables_data_skipping_on_every_key(
    spark, medium_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.tillage.target_file_bytes", "40000")
    lake = Lake(session, str(tmp_path))
    for spec in silver.TABLES:
        silver.build_if_missing(spec, bronze.BronzeView.of(session, medium_dir, lake))
        lake.table(spec).replace(lake.read(spec).repartition(60))
    audit_before = silver_layout_audit(session, medium_dir, lake).collect()
    assert all(row.max_overlap == 60 for row in audit_before)
    file_counts_before = {row.table_name: row.files for row in audit_before}

    assert_matches_sql_definition(
        silver.silver_cluster_rewrite(session, medium_dir, lake),
        "silver_cluster_rewrite",
        medium_dir,
    )
    for row in silver_layout_audit(session, medium_dir, lake).collect():
        assert 4 < row.files < file_counts_before[row.table_name]
        assert row.mean_overlap < (
            row.files / 2 if row.table_name == silver.ENTRIES.name else 3
        ), row


def test_lookup_costs_count_overlapping_ranges_at_each_endpoint(spark):
    file_stats = [
        ("t", 10, "k", "a", "c"),
        ("t", 20, "k", "c", "c"),
        ("t", 60, "k", "b", "e"),
    ]
    ranges_df = spark.createDataFrame(
        file_stats, ["table_name", "file_size", "key_column", "low", "high"]
    )
    ranges_df = ranges_df.selectExpr(
        "*", "explode(array('2025-01', '2025-02')) AS partition"
    )
    assert values(estimate_lookup_costs(ranges_df)) == [
        ("t", "k", 6, 30.0, (1 + 2 + 3 + 1) / 4, 3)
    ]


def test_distinct_retailer_count_is_approximate_by_default_and_optionally_exact(
    spark, large_dir
):
    exact = dict(
        query_rows(
            "SELECT farmer_mobile, count(DISTINCT retailer_account_id) FROM tickets GROUP BY 1",
            large_dir,
        )
    )
    profiles = values(
        silver.silver_farmer_profiles(spark, large_dir),
        "farmer_mobile",
        "unique_retailers",
    )
    within_tolerance = [
        abs(estimate - exact[mobile]) <= max(2, 0.15 * exact[mobile])
        for mobile, estimate in profiles
    ]
    assert sum(within_tolerance) >= 0.99 * len(exact)

    source = SourceFolder(spark, large_dir)
    exact_df = silver.profile_farmers(
        silver.join_retailer_attributes(source.entries, source.retailers),
        exact_retailers=True,
    )
    assert dict(values(exact_df, "farmer_mobile", "unique_retailers")) == exact
