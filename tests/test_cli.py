"""Test the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import assert_matches_sql_definition, values
from tillage import cli, schemas
from tillage.jobs import all_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, conf: spark)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_jobs())


def test_readme_describes_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"- `{name}`: " not in readme] == []


def test_run_writes_result(spark, small_dir, tmp_path):
    cli.main(
        [
            "run",
            "kpi_summary",
            "--source",
            small_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql_definition(
        spark.read.parquet(str(tmp_path / "result")), "kpi_summary", small_dir
    )


def test_run_passes_parameters_to_job(spark, small_dir, tmp_path):
    cli.main(
        [
            "run",
            "top_retailers",
            "--source",
            small_dir,
            "--set",
            "top=1",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert set(values(spark.read.parquet(str(tmp_path / "top")), "kpi_rank")) == {(1,)}


def test_run_rejects_unsupported_job_option(small_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "kpi_summary", "--source", small_dir, "--every", "1 minute"])
    assert "kpi_summary does not take --every" in capsys.readouterr().err


def test_refresh_builds_and_publishes_lake_from_csv_files(spark, tmp_path):
    for name, schema in schemas.SOURCES.items():
        (tmp_path / f"{name}.csv").write_text(",".join(schema.names) + "\n")
    with (tmp_path / "draw_entries.csv").open("a") as entries_file:
        entries_file.write(
            "00000000-0000-4000-8000-000000000001,T1,,,,,,3.5,,,,2025-01-01 03:00:00+05:30\n"
        )
    options = [
        "--lake",
        str(tmp_path / "lake"),
        "--layer",
        f"gold={tmp_path / 'marts'}",
        "--database",
        "from_csv",
    ]
    cli.main(["refresh", "--csv", str(tmp_path), *options])
    facts_df = spark.table("from_csv.fact_entries")
    assert values(facts_df, "ticket_number", "year_month", "quantity") == [
        ("T1", "2024-12", 3)
    ]
    assert (tmp_path / "marts" / "dim_date").is_dir()


def test_jdbc_extract_build_and_export_end_to_end(spark, url, tmp_path, monkeypatch):
    for name, schema in schemas.SOURCES.items():
        exprs = [
            f"string({'id + 1' if column in ('id', 'quantity') else 'NULL'}) {column}"
            for column in schema.names
        ]
        spark.range(3).selectExpr(*exprs).write.option(
            "createTableColumnTypes", "id VARCHAR(36)"
        ).jdbc(url, name)
    monkeypatch.setenv("TILLAGE_DB_URL", url)
    lake_args = ["--lake", str(tmp_path / "lake")]
    cli.main(["extract", "--jdbc", *lake_args])
    cli.main(
        ["run", "silver_gold_build", "--source", str(tmp_path / "unused"), *lake_args]
    )
    cli.main(["export", *lake_args])
    assert values(
        spark.read.jdbc(url, "retailer_leaderboard"), "total_entries", "total_quantity"
    ) == [(3, 6)]
