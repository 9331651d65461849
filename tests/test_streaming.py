"""Test that streaming jobs produce the same final table regardless of arrival order or interruptions."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import assert_matches_sql_definition, list_data_files, values
from tests.rows import at, make_edge_case_tables, write_tables
from tests.stops import stop_after_writing, stop_while_overwriting
from tillage.jobs import all_jobs
from tillage.sources.lake import Lake
from tillage.streaming.landing import stream_bronze_ingest
from tillage.streaming.matching import stream_entry_sale_match
from tillage.streaming.visits import stream_farmer_visits

# Target table that each streaming job updates per micro-batch.
TABLES = {
    "stream_entries_dedup": "entry_deliveries",
    "stream_zone_daily_kpis": "zone_daily_kpis",
    "stream_leaderboard": "retailer_totals",
    "stream_stock_positions": "stock_positions",
    "stream_entry_sale_match": "sale_matches",
    "stream_farmer_visits": "farmer_visits",
    "stream_retailer_bursts": "retailer_bursts",
}


def write_event_batch(source_dir: Path, batch_index: int) -> str:
    """Append a third of the edge-case events. They are not ordered by event time, so most arrive late."""
    tables = make_edge_case_tables()
    events = {
        name: tables[name][batch_index::3]
        for name in ("draw_entries", "retailer_ledger")
    }
    return write_tables(
        source_dir, **events, retailers=[] if batch_index else tables["retailers"]
    )


@pytest.mark.parametrize("name", TABLES)
def test_output_is_unaffected_by_late_data_restarts_and_batch_replay(
    spark, awkward_dir, lake, tmp_path, name
):
    run_job = all_jobs()[name]
    source_dir = tmp_path / "source"
    run_job(spark, write_event_batch(source_dir, 0), lake)
    initial_files = list_data_files(lake.root)
    with stop_after_writing(TABLES[name]):
        run_job(spark, write_event_batch(source_dir, 1), lake)
    files_before_restart = list_data_files(lake.root)
    run_job(spark, str(source_dir), lake)
    assert initial_files < files_before_restart == list_data_files(lake.root)
    assert_matches_sql_definition(
        run_job(spark, write_event_batch(source_dir, 2), lake), name, awkward_dir
    )


def test_bronze_ingest_resumes_and_processes_backlog_in_bounded_batches(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    source_dir = tmp_path / "source"
    session.conf.set("spark.tillage.stream_batch_bytes", "1")
    lake = Lake(session, str(tmp_path / "lake"))
    stream_bronze_ingest(session, write_event_batch(source_dir, 0), lake)
    write_event_batch(source_dir, 1)
    assert_matches_sql_definition(
        stream_bronze_ingest(session, write_event_batch(source_dir, 2), lake),
        "stream_bronze_ingest",
        awkward_dir,
    )
    assert len(list(Path(lake.path("progress")).glob("*/commits/[0-9]"))) == 3


def make_ticket(event_time, **overrides):
    # The farmer's mobile number is synthetic.
    sale = {"farmer_mobile": "9000000001", "retailer_account_id": "A", "quantity": 2}
    return {"id": event_time, "created_at": at(event_time)} | sale | overrides


def test_late_entry_merges_two_visits_across_month_boundary(spark, lake, tmp_path):
    source_dir = tmp_path / "source"
    write_tables(
        source_dir,
        draw_entries=[make_ticket("2025-01-31 23:40"), make_ticket("2025-02-01 00:40")],
    )
    assert stream_farmer_visits(spark, str(source_dir), lake).count() == 2

    write_tables(source_dir, draw_entries=[make_ticket("2025-02-01 00:10")])
    with stop_while_overwriting("farmer_visits"):
        stream_farmer_visits(spark, str(source_dir), lake)
    visits = values(
        stream_farmer_visits(spark, str(source_dir), lake),
        "visit_start",
        "visit_end",
        "entries",
    )
    assert visits == [(at("2025-01-31 23:40"), at("2025-02-01 00:40"), 3)]


def test_unmatched_entry_is_updated_when_sale_arrives(spark, lake, tmp_path):
    source_dir = tmp_path / "source"
    entries = [
        make_ticket(time, inventory_ledger_id="sale")
        for time in ("2025-01-31 23:54:59", "2025-01-31 23:55:00")
    ]
    write_tables(source_dir, draw_entries=entries)
    assert values(
        stream_entry_sale_match(spark, str(source_dir), lake), "is_matched"
    ) == [(False,), (False,)]

    write_tables(
        source_dir,
        retailer_ledger=[
            {"id": "sale", "quantity_change": -2, "created_at": at("2025-02-01 00:05")}
        ],
    )
    matches = stream_entry_sale_match(spark, str(source_dir), lake)
    assert values(matches, "entry_id", "is_matched") == [
        (entries[0]["id"], False),
        (entries[1]["id"], True),
    ]
