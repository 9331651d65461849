"""Test that feeds, exports and streams match a full refresh in every layer, even after a crash. Data is synthetic."""

from __future__ import annotations

import uuid
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from tests.compare import query_rows, assert_matches_sql_definition, run_sql, values
from tests.rows import at, make_edge_case_tables, write_tables
from tests.stops import SimulatedCrash, stop_while_appending, stop_while_overwriting
from tests.test_streaming import write_event_batch
from tillage import schemas
from tillage.incremental.all_feeds import feeds_to_gold
from tillage.incremental.entries import fact_incremental_refresh
from tillage.jobs import sql_definitions, with_shared_views
from tillage.plans import bronze, gold, silver
from tillage.plans.backfill import FAILED_FILES, csv_backfill_to_gold
from tillage.plans.refresh import full_refresh, gold_publish, compute_lake_totals
from tillage.reports.serving import dashboard_refresh
from tillage.sources.folder import SourceFolder
from tillage.sources.freshness import build_if_stale
from tillage.sources.tables import TableSpec
from tillage.streaming.landing import land_entries
from tillage.streaming.star import publish_landed, stream_to_gold


def write_modified_sources(output_dir, source_dir, **queries):
    """Write the edge-case tables, replacing each table named in ``queries`` with its query result."""
    overrides = {
        name: run_sql(sql, source_dir).to_pylist() for name, sql in queries.items()
    }
    return write_tables(output_dir, **make_edge_case_tables() | overrides)


def assert_published_from(lake, source_dir):
    for spec in gold.TABLES:
        assert_matches_sql_definition(
            lake.published(spec.name), f"gold_{spec.name}", source_dir
        )


def list_data_files(lake):
    layers = ("bronze", "silver", "gold", "serving")
    return {
        file for layer in layers for file in Path(lake.path(layer)).rglob("*.parquet")
    }


def assert_rewrites_nothing(job, source_dir, lake):
    files_before = list_data_files(lake)
    job(lake.spark, source_dir, lake)
    assert files_before and list_data_files(lake) == files_before


def test_build_if_stale_reruns_only_after_crash_or_change(spark, lake):
    source, target = (
        TableSpec("silver", name, schemas.columns(id=schemas.LONG))
        for name in ("source", "target")
    )
    row_counts = []

    def copy_table(lake):
        row_counts.append(lake.table(target).replace(lake.read(source)))
        if len(row_counts) == 1:
            raise SimulatedCrash

    def triggers_rebuild(lake):
        runs_before = len(row_counts)
        build_if_stale(lake, copy_table, reads=[source], writes=[target])
        return len(row_counts) > runs_before

    lake.store(source, spark.range(3))
    with pytest.raises(SimulatedCrash):
        triggers_rebuild(lake)
    assert triggers_rebuild(lake) and not triggers_rebuild(lake)
    for spec in (source, target):
        lake.table(spec).append(spark.range(1))
        assert triggers_rebuild(lake) and not triggers_rebuild(lake)
    reconfigured_session = spark.newSession()
    reconfigured_session.conf.set("spark.tillage.max_quantity", "50")
    assert triggers_rebuild(
        replace(lake, spark=reconfigured_session)
    ) and row_counts == [3, 3, 4, 4, 4]


def test_star_schema_and_dashboard_match_rebuild_after_entry_feed(
    spark, awkward_dir, lake, tmp_path
):
    earliest_entry = {
        "change_id": 999,
        "id": "early",
        "quantity": 1,
        "created_at": at("2024-10-01"),
    }
    tables = make_edge_case_tables()
    source_dir = write_tables(
        tmp_path / "source",
        **tables | {"entry_changes": [*tables["entry_changes"], earliest_entry]},
    )
    expected_dir = write_modified_sources(
        tmp_path / "rebuilt",
        source_dir,
        draw_entries=with_shared_views("FROM changed_entries"),
    )
    for job in (full_refresh, fact_incremental_refresh, gold_publish):
        job(spark, source_dir, lake)
    assert_published_from(lake, expected_dir)
    for name, _ in values(dashboard_refresh(spark, source_dir, lake)):
        assert_matches_sql_definition(lake.published(name), name, expected_dir)


def test_all_feeds_are_applied_to_every_layer_exactly_once(
    spark, awkward_dir, lake, tmp_path
):
    balances_sql = f"SELECT *, inventory_id AS id FROM ({sql_definitions()['inventory_apply_movements']})"
    expected_dir = write_modified_sources(
        tmp_path / "rebuilt",
        awkward_dir,
        retailers=sql_definitions()["retailer_upsert"],
        draw_entries=with_shared_views("FROM changed_entries"),
        retailer_inventory=balances_sql,
        retailer_ledger=with_shared_views(
            "FROM retailer_ledger UNION ALL BY NAME FROM new_movements"
        ),
    )
    with stop_while_overwriting(bronze.ENTRIES.name):
        feeds_to_gold(spark, awkward_dir, lake)
    assert compute_lake_totals(lake, [], {}).count() == 15
    assert [(lake.read(bronze.ENTRIES).count(),)] == query_rows(
        "SELECT count(*) FROM draw_entries", expected_dir
    )
    assert_published_from(lake, awkward_dir)

    feeds = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name.endswith("_changes")
    }
    totals_df = feeds_to_gold(
        spark, write_tables(tmp_path / "only_feeds", **feeds), lake
    )
    assert_published_from(lake, expected_dir)
    for spec in silver.TABLES:
        assert_matches_sql_definition(
            lake.read(spec), f"silver_{spec.name}", expected_dir
        )
    expected_stock = query_rows(
        "SELECT id, stock_balance FROM retailer_inventory ORDER BY id", expected_dir
    )
    assert values(lake.read(bronze.INVENTORY), "id", "stock_balance") == expected_stock
    totals_sql = "SELECT zone, year_month, count(*), sum(units) FROM facts GROUP BY ALL ORDER BY ALL NULLS FIRST"
    assert [
        row[2:] for row in values(totals_df.filter("table_name = 'entries_enriched'"))
    ] == query_rows(totals_sql, expected_dir)
    assert_rewrites_nothing(feeds_to_gold, awkward_dir, lake)


def test_backfill_appends_valid_exports_once_and_enriches_existing_entries(
    spark, lake, tmp_path
):
    account = str(uuid.UUID(int=0xABC))

    def make_csv_records(file_name, table, *rows):
        lines = [
            "header",
            *(
                ",".join(row.get(name, "") for name in schemas.SOURCES[table].names)
                for row in rows
            ),
        ]
        metadata = {"file_name": file_name, "source_table": table}
        return [
            metadata | {"record_no": record_no, "record_text": line}
            for record_no, line in enumerate(lines, 1)
        ]

    entry = {
        "id": account,
        "retailer_account_id": account,
        "quantity": "2.5",
        "created_at": "2025-03-01 01:00:00+05",
    }
    records = [
        *make_csv_records(
            "shops.csv",
            "retailers",
            {"id": account, "buyer_account_id": account.upper(), "state": "Bihar"},
        ),
        *make_csv_records(
            "tickets.csv", "draw_entries", entry, entry, entry | {"created_at": ""}
        ),
        *make_csv_records(
            "broken.csv", "draw_entries", entry, entry | {"quantity": "12 bags"}
        ),
    ]
    existing_entry = entry | {"quantity": 1, "created_at": at("2025-01-31")}
    source_dir = write_tables(
        tmp_path / "source", draw_entries=[existing_entry], csv_records=records
    )
    with stop_while_appending(bronze.ENTRIES.name):
        csv_backfill_to_gold(spark, source_dir, lake)
    assert (
        lake.read(bronze.ENTRIES).count(),
        lake.published("fact_entries").count(),
    ) == (4, 1)

    report_df = csv_backfill_to_gold(spark, source_dir, lake)
    assert values(
        report_df.filter(
            "table_name IN ('draw_entries', 'fact_entries') AND layer != 'gold'"
        )
    ) == [
        ("bronze", "draw_entries", None, 1, 1, Decimal("2.5")),
        ("bronze", "draw_entries", "2025-01", 1, 1, 1),
        ("bronze", "draw_entries", "2025-02", 2, 2, 5),
        ("serving", "fact_entries", None, 0, 1, 2),
        ("serving", "fact_entries", "2025-01", 1, 1, 1),
        ("serving", "fact_entries", "2025-02", 0, 2, 4),
    ]
    assert (
        values(lake.published("fact_entries"), "state", "state_rate")
        == [("Bihar", 1.75)] * 4
    )
    assert values(lake.read(FAILED_FILES)) == [("broken.csv", "draw_entries", 2, 1)]
    assert_rewrites_nothing(csv_backfill_to_gold, source_dir, lake)


def test_streamed_entries_are_published_to_star_schema(
    spark, awkward_dir, lake, tmp_path
):
    source_dir = tmp_path / "source"
    source = SourceFolder(spark, write_event_batch(source_dir, 0))
    bronze.land(source, lake, bronze.RETAILERS)
    land_entries(
        lake,
        source.stream("draw_entries"),
        every=None,
        then=lambda: publish_landed(lake),
    )
    with stop_while_appending(bronze.ENTRIES.name):
        stream_to_gold(spark, write_event_batch(source_dir, 1), lake)
    assert_published_from(lake, write_event_batch(tmp_path / "first_part", 0))
    assert_matches_sql_definition(
        stream_to_gold(spark, write_event_batch(source_dir, 2), lake),
        "stream_to_gold",
        awkward_dir,
    )
    assert_published_from(lake, awkward_dir)
    assert_matches_sql_definition(
        lake.read(silver.FARMERS), "silver_farmer_profiles", awkward_dir
    )
    assert_rewrites_nothing(stream_to_gold, str(source_dir), lake)

    spark.sql(f"DROP VIEW {lake.database}.dim_date")
    publish_landed(lake)
    assert_published_from(lake, awkward_dir)


def test_new_stream_fails_if_entries_were_already_bulk_loaded(spark, awkward_dir, lake):
    bronze.bronze_ingest(spark, awkward_dir, lake)
    with pytest.raises(ValueError, match="already holds entries"):
        stream_to_gold(spark, awkward_dir, lake)
