"""Test that change feeds produce the same tables regardless of batching, ordering, replays or crashes."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    list_data_files,
    values,
)
from tests.rows import at, make_edge_case_tables, write_tables
from tests.stops import stop_after_writing, stop_while_overwriting
from tillage.incremental.entries import fact_incremental_refresh
from tillage.incremental.movements import TRACKED_LEDGER, ledger_incremental_enrich
from tillage.jobs import all_jobs
from tillage.plans import bronze, gold, silver
from tillage.plans.refresh import silver_gold_build
from tillage.sources.lake import Lake

# Job name -> (change feed, target tables in write order).
JOBS = {
    "retailer_upsert": ("retailer_changes", ["retailers_current"]),
    "retailer_history": ("retailer_changes", ["retailer_versions", "retailer_history"]),
    "entries_upsert": ("entry_changes", ["draw_entries"]),
    "fact_incremental_refresh": ("entry_changes", ["draw_entries", "fact_entries"]),
    "ledger_incremental_enrich": (
        "ledger_changes",
        ["retailer_ledger", "ledger_enriched"],
    ),
    "inventory_apply_movements": (
        "ledger_changes",
        ["inventory_postings", "inventory_balances"],
    ),
}


def files_by_month(lake, spec):
    partition_dirs = Path(lake.table(spec).path).glob("year_month=*")
    return {
        path.name.removeprefix("year_month="): set(path.iterdir())
        for path in partition_dirs
    }


def changed_months(lake, spec, files_before):
    return sorted(
        month
        for month, files in files_by_month(lake, spec).items()
        if files != files_before.get(month)
    )


@pytest.mark.parametrize("name", JOBS)
def test_interleaved_batches_with_crashes_and_replay_match_full_feed(
    spark, awkward_dir, lake, tmp_path, name
):
    (feed, target_tables), tables = JOBS[name], make_edge_case_tables()
    odd_dir, even_dir = (
        write_tables(tmp_path / str(offset), **tables | {feed: tables[feed][offset::2]})
        for offset in (1, 0)
    )

    def apply_batch(batch_dir):
        return all_jobs()[name](spark, batch_dir, lake)

    apply_batch(odd_dir)
    for table_name in target_tables:
        with stop_while_overwriting(table_name):
            apply_batch(even_dir)
    apply_batch(even_dir)
    assert_matches_sql_definition(apply_batch(odd_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["retailer_upsert", "retailer_history", "inventory_apply_movements"]
)
def test_single_change_appends_one_row_and_replay_writes_nothing(
    spark, lake, tmp_path, name
):
    feed, target_tables = JOBS[name]
    source_dir = write_tables(tmp_path / "source", **make_edge_case_tables())
    all_jobs()[name](spark, source_dir, lake)
    files_before = list_data_files(lake.root)
    all_jobs()[name](spark, source_dir, lake)
    assert list_data_files(lake.root) == files_before

    new_keys = dict.fromkeys(["id", "buyer_account_id", "inventory_id"], "new")
    write_tables(
        Path(source_dir),
        **{feed: [new_keys | {"change_id": 999, "updated_at": at("2025-06-01")}]},
    )
    assert_matches_sql_definition(
        all_jobs()[name](spark, source_dir, lake), name, source_dir
    )
    appended_df = spark.read.schema("_is_kept boolean").parquet(
        *map(str, list_data_files(lake.root) - files_before)
    )
    assert files_before < list_data_files(lake.root) and appended_df.filter(
        "_is_kept"
    ).count() == len(target_tables)


def test_feed_clusters_typical_account_into_at_most_two_files_per_month(
    spark, medium_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.tillage.target_file_bytes", "20000")
    lake = Lake(session, str(tmp_path))
    ledger_incremental_enrich(session, medium_dir, lake)
    layout_df = (
        lake.read(silver.LEDGER)
        .select("retailer_account_id", "year_month", "_metadata.file_path")
        .distinct()
    )
    file_counts = [
        count
        for (count,) in values(
            layout_df.groupBy("retailer_account_id", "year_month").count(), "count"
        )
    ]
    assert (
        len(list_data_files(lake.table(silver.LEDGER).path)) > 30
        and file_counts[len(file_counts) * 99 // 100] <= 2
    )


def test_preview_counts_match_ids_written_by_each_feed_job(spark, awkward_dir):
    def count_rows(job_name, condition):
        return all_jobs()[job_name](spark, awkward_dir).filter(condition).count()

    preview_df = all_jobs()["change_feed_preview"](spark, awkward_dir)
    accepted_df = preview_df.filter(
        "kind != 'ignored' AND NOT (table_name = 'retailer_ledger' AND kind = 'replay')"
    )
    assert dict(values(accepted_df.groupBy("table_name").sum("ids"))) == {
        "retailers": count_rows("retailer_upsert", "change_id IS NOT NULL"),
        "draw_entries": count_rows("entries_upsert", "change_id IS NOT NULL"),
        "retailer_ledger": count_rows("ledger_incremental_enrich", "is_new"),
    }


def test_feeds_applied_after_full_build_match_full_rebuild(
    spark, awkward_dir, lake, tmp_path
):
    silver_gold_build(spark, awkward_dir, lake)
    feeds = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name.endswith("_changes")
    }
    feeds_dir = write_tables(tmp_path / "feeds", **feeds)
    assert_matches_sql_definition(
        fact_incremental_refresh(spark, feeds_dir, lake),
        "fact_incremental_refresh",
        awkward_dir,
    )
    with stop_after_writing(bronze.LEDGER.name):
        ledger_incremental_enrich(spark, feeds_dir, lake)
    assert_matches_sql_definition(
        ledger_incremental_enrich(spark, feeds_dir, lake),
        "ledger_incremental_enrich",
        awkward_dir,
    )

    enriched_df = silver.enrich_entries(
        lake.read(bronze.ENTRIES), lake.read(bronze.RETAILERS)
    )
    assert_same_rows(lake.read(gold.FACT), gold.fact_entries(enriched_df))
    ledger_df = lake.read(silver.LEDGER).drop("_silver_processed_at")
    assert_same_rows(
        ledger_df,
        silver.enrich_ledger(lake.read(bronze.LEDGER)).select(*ledger_df.columns),
    )


def test_updated_movement_is_removed_from_old_account_even_after_compaction(
    spark, lake, tmp_path
):
    source_dir = tmp_path / "source"
    for change_id, account in enumerate("AB"):
        write_tables(
            source_dir,
            ledger_changes=[
                {"change_id": change_id, "id": "m", "retailer_account_id": account}
            ],
        )
        assert values(
            ledger_incremental_enrich(spark, str(source_dir), lake),
            "retailer_account_id",
        ) == [(account,)]
        silver.compact(lake, silver.LEDGER)


def test_only_partitions_with_changed_fact_rows_are_rewritten(spark, lake, tmp_path):
    def make_entry(month, **overrides):
        return {
            "id": f"e{month}",
            "quantity": 2,
            "created_at": at(f"2025-0{month}-10"),
            **overrides,
        }

    source_dir = write_tables(
        tmp_path / "source", draw_entries=[make_entry(1), make_entry(2), make_entry(3)]
    )
    silver_gold_build(spark, source_dir, lake)
    files_before = {
        spec: files_by_month(lake, spec) for spec in (bronze.ENTRIES, gold.FACT)
    }

    write_tables(
        Path(source_dir),
        entry_changes=[make_entry(2, change_id=1, ticket_number="corrected")],
    )
    fact_incremental_refresh(spark, source_dir, lake)
    assert [
        changed_months(lake, spec, files) for spec, files in files_before.items()
    ] == [["2025-02"], ["2025-02"]]

    write_tables(
        Path(source_dir),
        entry_changes=[
            make_entry(1, change_id=2, quantity=0),
            make_entry(3, change_id=3, quantity=5),
        ],
    )
    facts_df = fact_incremental_refresh(spark, source_dir, lake)
    assert values(facts_df, "entry_id", "campaign_day", "state_rate") == [
        ("e2", 1, 3.5),
        ("e3", 29, 3.5),
    ]

    files_before = {spec: files_by_month(lake, spec) for spec in files_before}
    fact_incremental_refresh(spark, source_dir, lake)
    assert [
        changed_months(lake, spec, files) for spec, files in files_before.items()
    ] == [[], []]


def test_late_arriving_movement_rewrites_only_affected_partitions(
    spark, lake, tmp_path
):
    def make_movement(day, account="A", **overrides):
        amounts = {"quantity_change": "1.6", "balance_after": day[:2]}
        return (
            {
                "id": day + account,
                "retailer_account_id": account,
                "created_at": at(f"2025-{day}"),
            }
            | amounts
            | overrides
        )

    existing_movements = [make_movement(f"0{month}-10") for month in range(1, 6)] + [
        make_movement("06-10", "B")
    ]
    source_dir = write_tables(tmp_path / "source", retailer_ledger=existing_movements)
    silver_gold_build(spark, source_dir, lake)
    bronze_files_before, silver_files_before = (
        files_by_month(lake, spec) for spec in (TRACKED_LEDGER, silver.LEDGER)
    )

    write_tables(
        Path(source_dir),
        ledger_changes=[make_movement("04-01", change_id=1, balance_after=99)],
    )
    ledger_df = ledger_incremental_enrich(spark, source_dir, lake).filter(
        "retailer_account_id = 'A'"
    )
    assert values(
        ledger_df,
        "movement_number",
        "is_new",
        "prev_balance",
        "next_balance",
        "running_stock_in",
    ) == [
        (1, False, None, 2, 1),
        (2, False, 1, 3, 3),
        (3, False, 2, 99, 4),
        (4, True, 3, 4, 6),
        (5, False, 99, 5, 8),
        (6, False, 4, None, 9),
    ]
    assert changed_months(lake, silver.LEDGER, silver_files_before) == [
        "2025-03",
        "2025-04",
        "2025-05",
    ]
    assert (
        files_by_month(lake, TRACKED_LEDGER)["2025-04"] > bronze_files_before["2025-04"]
    )
