"""Test shuffle, write and memory costs when tables are too large to broadcast. All data is synthetic."""

from __future__ import annotations

import random
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    list_data_files,
    values,
)
from tests.costs import measured
from tests.rows import at, create_source_df, write_tables
from tests.test_operators import create_stored_df
from tests.test_tables import SALES
from tillage.campaign import ACCOUNT, MOBILE
from tillage.incremental.movements import add_movements
from tillage.models.recommendations import recommend_products
from tillage.operators import joins, sizing
from tillage.operators.uuids import with_packed_uuids
from tillage.plans import bronze, silver
from tillage.quality.feeds import change_feed_preview
from tillage.sources.csv_exports import read_file_records
from tillage.sources.folder import SourceFolder
from tillage.sources.lake import Lake


def random_ids(count):
    rng = random.Random(0)
    return [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(count)]


def test_stored_and_published_uuids_are_compressed(spark, lake):
    sales_df = lake.store(
        SALES,
        create_stored_df(
            spark,
            [(sale_id, "2025-01", 1) for sale_id in random_ids(5000)],
            SALES.schema,
        ),
    )
    lake.publish({"sales": sales_df})
    for layer in ("silver", "serving"):
        assert (
            0
            < sum(file.stat().st_size for file in list_data_files(lake.path(layer)))
            < 5000 * 25
        )


def test_uuid_packing_reduces_shuffle_bytes_and_preserves_arbitrary_strings(spark):
    ids = random_ids(3000)
    edge_cases = [
        None,
        "",
        " ",
        "x" * 16,
        "\u00e9" * 8,
        ids[0].upper(),
        ids[0].replace("-", ""),
        f"{ids[0]}\n",
        "-" * 36,
    ]
    df = create_stored_df(spark, [(value,) for value in ids + edge_cases], "id string")
    with measured(spark) as metrics:
        assert_same_rows(
            with_packed_uuids(df, lambda packed_df: packed_df.repartition(3)), df
        )
    assert 0 < metrics.shuffled_bytes < len(ids) * 30


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("words", "null_safe"), [(1, False), (64, True)])
def test_sparse_join_matches_equi_join_at_any_filter_saturation(
    spark_at_scale, monkeypatch, how, words, null_safe
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    df = create_stored_df(
        spark_at_scale,
        [(key, 1) for key in [None, *[7] * 60, *range(200)]],
        "key int, own int",
    )
    lookup_df = create_stored_df(
        spark_at_scale,
        [(key, 2) for key in [None, 7, *range(0, 250, 7)]],
        "key int, other int",
    )
    expected_df = joins.equi_join(df, lookup_df, ["key"], how, null_safe)
    assert_same_rows(
        joins.sparse_join(df, lookup_df, ["key"], how, null_safe), expected_df
    )


def test_range_partitioned_join_matches_equi_join_and_distributes_hot_key(spark):
    df = create_stored_df(
        spark,
        [(key, 1) for key in [None, "", *"abdez", *"c" * 60]],
        "key string, own int",
    )
    lookup_df = create_stored_df(
        spark, [(key, 2) for key in [None, "", *"accef"]], "key string, other int"
    )
    joined_df = joins.range_partitioned_join(df, lookup_df, "key", ["", "c", "c", "e"])
    assert_same_rows(joined_df, joins.equi_join(df, lookup_df, ["key"]))
    assert {
        partition_id
        for key, partition_id in joined_df.select(
            "key", F.spark_partition_id()
        ).collect()
        if key == "c"
    } == {1, 2, 3}


def test_upsert_does_not_shuffle_unchanged_rows(spark_at_scale, tmp_path):
    table = Lake(spark_at_scale, str(tmp_path)).table(SALES)
    rows = [(sale_id, "2025-01", 1) for sale_id in random_ids(5000)]
    table.replace(create_stored_df(spark_at_scale, rows, SALES.schema))
    updates = [(sale_id, "2025-02", 2) for sale_id, *_ in rows[:20]]
    with measured(spark_at_scale) as metrics:
        table.upsert(create_stored_df(spark_at_scale, updates, SALES.schema), ["id"])
    assert values(table.read()) == sorted(updates + rows[20:])
    assert 0 < metrics.shuffled_rows < len(rows) / 4


def test_entries_are_joined_and_clustered_in_one_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 500)
    session = spark.newSession()
    accounts = random_ids(100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    retailers = [
        {"id": account, "buyer_account_id": account, "state": f"s{n % 8}"}
        for n, account in enumerate(accounts)
    ]
    entries = [
        {"id": f"e{n}", ACCOUNT: account, "quantity": 1}
        for n, account in enumerate([None, "other", *accounts] * 80)
    ]
    source_dir = write_tables(
        tmp_path / "source", retailers=retailers, draw_entries=entries
    )
    lake = Lake(session, str(tmp_path / "lake"))
    bronze.land(
        SourceFolder(session, source_dir), lake, bronze.ENTRIES, bronze.RETAILERS
    )
    with measured(session) as metrics:
        silver.build_entries(lake)
    assert_matches_sql_definition(
        lake.read(silver.ENTRIES), "silver_entries_enriched", source_dir
    )
    assert len(entries) <= metrics.shuffled_rows < 1.2 * len(entries)
    entries_df = lake.read(silver.ENTRIES).withColumn(
        "file", F.col("_metadata.file_path")
    )
    file_count = len(list_data_files(lake.table(silver.ENTRIES).path))
    for key in silver.CLUSTER_KEYS[silver.ENTRIES]:
        assert (
            entries_df.groupBy(key)
            .agg(F.count_distinct("file").alias("n"))
            .agg(F.avg("n"))
            .first()[0]
            < file_count / 3
        )


@pytest.mark.parametrize(("month", "is_rebuilt"), [(1, True), (9, False)])
def test_ledger_is_rebuilt_only_if_update_would_rewrite_most_rows(
    spark, lake, tmp_path, month, is_rebuilt
):
    def make_movement(month_day):
        return {
            "id": month_day,
            ACCOUNT: "shop",
            "quantity_change": 1,
            "created_at": at(f"2025-{month_day}"),
        }

    source_dir = write_tables(
        tmp_path / "source",
        retailer_ledger=[make_movement(f"0{n}-01") for n in range(1, 10)],
    )
    bronze.land(SourceFolder(spark, source_dir), lake, bronze.LEDGER)
    silver.build_ledger(lake)
    original_path = lake.table(silver.LEDGER).path
    add_movements(
        lake,
        create_source_df(
            spark, "ledger_changes", [make_movement(f"0{month}-15") | {"change_id": 1}]
        ),
        may_rebuild=True,
    )
    assert [
        total for _, total in values(lake.read(silver.LEDGER), "id", "running_stock_in")
    ] == list(range(1, 11))
    assert (lake.table(silver.LEDGER).path != original_path) == is_rebuilt


def test_dictionary_encoding_is_skipped_for_id_column(spark, lake):
    lake.publish(
        {
            "sales": lake.store(
                SALES,
                create_stored_df(spark, [("a", "2025-01", 1)] * 500, SALES.schema),
            )
        }
    )
    for layer in ("silver", "serving"):
        column_chunks = (
            pq.read_metadata(min(list_data_files(lake.path(layer))))
            .row_group(0)
            .to_dict()["columns"]
        )
        has_dictionary = {
            chunk["path_in_schema"]: chunk["has_dictionary_page"]
            for chunk in column_chunks
        }
        assert has_dictionary["units"] and not has_dictionary["id"]


def test_change_feed_preview_does_not_shuffle_unaffected_rows(spark_at_scale, tmp_path):
    entries = [{"id": entry_id, "quantity": 1} for entry_id in random_ids(5000)]
    changes = [
        entry | {"change_id": n, "quantity": n % 2}
        for n, entry in enumerate(entries[:20])
    ]
    source_dir = write_tables(tmp_path, draw_entries=entries[5:], entry_changes=changes)
    with measured(spark_at_scale) as metrics:
        assert_matches_sql_definition(
            change_feed_preview(spark_at_scale, source_dir),
            "change_feed_preview",
            source_dir,
        )
    assert 0 < metrics.shuffled_rows < len(entries) / 4


def test_few_multiline_records_do_not_shuffle_entire_csv_file(any_spark, tmp_path):
    records = [f"{n},plain" for n in range(5000)]
    records[14], records[2000] = '14,"two\nlines"', '2000,"' + "many\n" * 70 + '"'
    (tmp_path / "notes.csv").write_text(
        "\n".join(['id,"long\nheader"', *records]) + "\n"
    )
    with measured(any_spark) as metrics:
        actual = read_file_records(any_spark, str(tmp_path / "notes.csv")).collect()
    assert sorted(text for (text,) in actual) == sorted(records)
    assert 0 < metrics.shuffled_rows < len(records) / 2


def test_recommendation_task_count_scales_with_vote_count(spark, monkeypatch):
    purchases = [
        (f"m{farmer}", f"p{item}")
        for farmer in range(60)
        for item in range(10)
        if item != farmer % 10
    ]
    monkeypatch.setattr(sizing, "TASK_ROWS", 100)
    with measured(spark) as metrics:
        actual = values(
            recommend_products(
                create_stored_df(spark, purchases, [MOBILE, "product_id"])
            ),
            MOBILE,
            "product_id",
        )
    assert actual == sorted((f"m{farmer}", f"p{farmer % 10}") for farmer in range(60))
    assert metrics.most_tasks >= 9 * len(purchases) / sizing.TASK_ROWS
