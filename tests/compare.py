"""Helpers for comparing DataFrames with each other or with reference SQL run on the same source tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillage.jobs import sql_definitions, with_shared_views

# Processing timestamps, approximate counts and file layout metrics, which the reference SQL cannot reproduce.
IGNORED_COLUMNS = {
    "_ingested_at",
    "_silver_processed_at",
    "unique_retailers",
    "file_count",
}


def run_sql(sql: str, source_dir: str | Path) -> pa.Table:
    """Run a query in in-process DuckDB, registering a view for each source table it references."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source_dir).glob("*.parquet"):
            if path.stem not in sql:
                continue
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def query_rows(sql: str, source_dir: str | Path) -> list[tuple]:
    """Run a query with the shared views available and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(with_shared_views(sql), source_dir).to_pylist()
    ]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    columns = columns or df.columns
    return [
        tuple(row.values())
        for row in df.select(*columns).sort(*columns).toArrow().to_pylist()
    ]


def list_data_files(directory: str | Path) -> set[Path]:
    """Recursively list the Parquet files in a directory. Spark never reuses a data file name."""
    return set(Path(directory).rglob("*.parquet"))


def assert_matches_sql_definition(
    result_df: DataFrame, job_name: str, source_dir: str | Path
) -> None:
    """Assert that ``result_df`` matches the output of the job's SQL definition."""
    actual = result_df.toArrow()
    ignored_columns = [name for name in actual.column_names if name in IGNORED_COLUMNS]
    assert all(actual[name].null_count == 0 for name in ignored_columns)
    assert_same_table(
        actual.drop_columns(ignored_columns),
        run_sql(sql_definitions()[job_name], source_dir),
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats are compared with a tolerance."""
    actual_shape, expected_shape = (
        (tbl.column_names, tbl.schema.types, tbl.num_rows) for tbl in (actual, expected)
    )
    assert actual_shape == expected_shape, (actual_shape, expected_shape)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (left, right) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            both_float = isinstance(left, float) and isinstance(right, float)
            is_match = (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
                if both_float
                else left == right
            )
            assert is_match, (
                name,
                actual.slice(index, 1).to_pylist(),
                expected.slice(index, 1).to_pylist(),
            )
