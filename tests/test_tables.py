"""Test table overwrites, in-place updates and recovery from interrupted writes."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import list_data_files, values
from tests.stops import stop_while_appending, stop_while_overwriting
from tillage.schemas import INT, TEXT, columns
from tillage.sources import revisions
from tillage.sources.lake import Lake
from tillage.sources.tables import IncompleteTableError, TableSpec

SALES = TableSpec(
    "silver",
    "sales",
    columns(id=TEXT, year_month=TEXT, units=INT),
    partition_by="year_month",
)
ROWS = [
    ("a", "2025-01", 1),
    ("b", "2025-02", 2),
    ("c", "2025-02", 3),
    ("d", "2025-03", 4),
    ("e", None, 5),
]


@pytest.fixture
def sales(spark, lake):
    table = lake.table(SALES)
    assert table.replace(spark.createDataFrame(ROWS, SALES.schema)) == len(ROWS)
    return table


def list_partition_files(table, month):
    return set(Path(table.path, f"year_month={month}").iterdir())


def test_replace_overwrites_data_and_schema(spark, lake, sales):
    new_spec = TableSpec(SALES.layer, SALES.name, columns(note=TEXT))
    lake.table(new_spec).replace(spark.createDataFrame([("new",)], new_spec.schema))
    assert [row.asDict() for row in spark.read.parquet(sales.path).collect()] == [
        {"note": "new"}
    ]


def test_replace_rejects_type_mismatch_before_overwriting(spark, sales):
    with pytest.raises(TypeError, match="sales.units"):
        sales.replace(
            spark.createDataFrame(ROWS, "id string, year_month string, units bigint")
        )
    assert values(sales.read()) == ROWS


def broken(df):
    return df.withColumn("id", F.raise_error("broken").cast("string"))


def test_incomplete_first_version_raises_on_read_and_is_rebuilt(spark, lake):
    table = lake.table(SALES)
    df = spark.createDataFrame(ROWS, SALES.schema)
    with pytest.raises(Exception, match="broken"):
        table.replace(broken(df))
    with pytest.raises(IncompleteTableError):
        table.read()
    table.create_if_missing(lambda: df)
    assert values(table.read()) == ROWS


def test_previous_version_survives_failed_replace_and_serves_existing_readers(sales):
    snapshot_df = sales.read()
    with pytest.raises(Exception, match="broken"):
        sales.replace(broken(snapshot_df))
    assert values(sales.read()) == ROWS
    sales.replace(snapshot_df.filter("id = 'a'"))
    assert (values(snapshot_df), values(sales.read())) == (ROWS, ROWS[:1])


def test_failed_publish_leaves_all_previous_tables_queryable(sales, lake):
    for df in (sales.read().limit(0), sales.read()):
        lake.publish({"first": df, "second": df})
    with pytest.raises(Exception, match="broken"):
        lake.publish({"first": sales.read().limit(1), "second": broken(sales.read())})
    assert values(lake.published("first")) == values(lake.published("second")) == ROWS


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(spark, sales):
    march_files = list_partition_files(sales, "2025-03")
    updates = [("a", "2025-02", 10), ("e", "2025-04", 50), ("f", "2025-04", 60)]
    sales.upsert(spark.createDataFrame(updates, SALES.schema), ["id"])
    assert values(sales.read()) == sorted([*ROWS[1:4], *updates])
    assert list_partition_files(sales, "2025-03") == march_files
    assert not list(Path(sales.root, "staged").iterdir())


def test_interrupted_upsert_is_recovered_by_job_with_partial_table_spec(
    spark, lake, sales
):
    with stop_while_overwriting("sales"):
        sales.upsert(
            spark.createDataFrame([("a", "2025-02", 10)], SALES.schema), ["id"]
        )
    assert values(sales.read()) == [("a", "2025-02", 10), *ROWS[1:]]
    lake.table(
        TableSpec(SALES.layer, SALES.name, columns(id=TEXT, year_month=TEXT))
    ).recover()
    assert values(sales.read()) == [("a", "2025-02", 10), *ROWS[1:]]


def test_append_does_not_commit_orphaned_task_output(spark, sales):
    orphaned_output_path = (
        f"{sales.path}/_temporary/0/task_202501010000_0001_m_000000/year_month=2025-04"
    )
    spark.createDataFrame([("f", 6)], "id string, units int").write.parquet(
        orphaned_output_path
    )
    sales.append(spark.createDataFrame([("f", "2025-04", 6)], SALES.schema))
    assert values(sales.read()) == [*ROWS, ("f", "2025-04", 6)]


def test_recover_does_not_reapply_staged_update_after_replace(spark, sales):
    with stop_while_overwriting("sales"):
        sales.rewrite(
            sales.read(["2025-01"]).withColumn("units", F.lit(0)), ["2025-01"]
        )
    sales.replace(spark.createDataFrame(ROWS[:1], SALES.schema))
    sales.recover()
    assert values(sales.read()) == ROWS[:1]


def test_interrupted_append_is_atomic_and_idempotent_per_label(spark, sales):
    new_rows = [("f", "2025-03", 6), ("g", "2025-04", 7)]
    with stop_while_appending("sales"):
        sales.append(spark.createDataFrame(new_rows, SALES.schema), label="first")
    assert values(sales.read()) == ROWS + new_rows
    sales.append(spark.createDataFrame(new_rows, SALES.schema), label="first")
    assert values(sales.read()) == ROWS + new_rows
    assert values(sales.read([None, "2025-01"])) == [ROWS[0], ROWS[4]]


@pytest.mark.parametrize("compacts", [False, True])
def test_revisions_replace_all_rows_per_key_across_merges_and_compactions(
    spark, tmp_path, monkeypatch, compacts
):
    monkeypatch.setattr(revisions, "MAX_OPEN_REVISIONS", 2)
    session = spark.newSession()
    session.conf.set("spark.tillage.target_file_bytes", 1 if compacts else 2**30)
    table = Lake(session, str(tmp_path)).table(
        replace(SALES, partition_by=None, keys=("year_month",))
    )
    table.revise(session.createDataFrame(ROWS, SALES.schema).coalesce(1))
    initial_path, initial_files, expected = (
        table.path,
        list_data_files(table.root),
        ROWS,
    )
    paths = set()
    for step, (upserted_month, deleted_month) in enumerate(
        [("2025-02", None), (None, "2025-02"), ("2025-02", "2025-01")] * 2
    ):
        rows = [(f"x{step}", upserted_month, step)] * 2
        table.revise(
            *(
                session.createDataFrame(data, SALES.schema)
                for data in (rows, [("", deleted_month, 0)])
            )
        )
        expected = [
            row for row in expected if row[1] not in (upserted_month, deleted_month)
        ] + rows
        assert values(table.read()) == expected
        paths.add(table.path)
    assert (
        len(paths) == 2
        if compacts
        else paths == {initial_path} and initial_files < list_data_files(table.root)
    )
