"""Parse and validate CSV exports of the operational tables.

Fields map to table columns by position. A field is either enclosed in double quotes, with inner
quotes doubled, or contains no quotes. An unquoted empty field is null and ``""`` is an empty string.

Spark's CSV parser repairs malformed quoting instead of reporting it, so every record is validated
against one regular expression per table. Only failing records are checked field by field to find the error.
Matching takes time linear in the length of a record.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillage import schemas
from tillage.operators import timelines
from tillage.operators.frames import alias_columns, sum_columns, union_all
from tillage.operators.joins import split_by_bloom_filter, sparse_join
from tillage.operators.scratch import materialize
from tillage.schemas import NUMBER, TIME, is_uuid_column

HEADER_RECORD = 1

# Quotes are counted over runs of this many lines first, then per line only in runs that overlap a multiline record.
RUN_LINES = 16

# Accepted formats for a generic field, a UUID and a number.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_UUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_NUMBER_PATTERN = r"[+-]?\d{1,20}(?:\.\d{1,18})?"

# Accepted timestamp format: a valid calendar date, a time of day, and a UTC offset of up to 18 hours.
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR_PATTERN = r"(?:0[48]|[2468][048]|[13579][26])"
_DATE_PATTERN = rf"(?!0000)\d{{4}}-(?:{_MONTH_DAY_PATTERN})|(?:\d\d{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)-02-29"
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7])(?::[0-5]\d)?|18(?::00)?)"
_TIMESTAMP_PATTERN = rf"(?:{_DATE_PATTERN}) {_TIME_OF_DAY_PATTERN}{_UTC_OFFSET_PATTERN}"


def is_bad_record() -> Column:
    """Return a predicate that is true for non-header records that fail schema validation. Never null."""
    return (F.col("record_no") != HEADER_RECORD) & ~F.coalesce(
        _dispatch_by_table(_matches_schema), F.lit(False)
    )


def bad_records(records: DataFrame) -> DataFrame:
    """Return the records that fail validation, with a ``reason`` and a ``bad_column``.

    The reason is, in order of precedence, ``malformed`` (unknown table, invalid quoting or a wrong
    field count), ``null_id`` or ``bad_value``. For the last two, ``bad_column`` is the leftmost invalid column.
    """
    fields = F.col("fields")
    expected_count = _dispatch_by_table(lambda schema: F.lit(len(schema)))
    is_well_formed = F.size(fields).eqNullSafe(expected_count) & (
        F.array_join(fields, ",") == F.col("record_text")
    )
    error_cols = {
        "reason": F.when(~is_well_formed, "malformed")
        .when(_raw_field(0) == "", "null_id")
        .otherwise("bad_value"),
        "bad_column": F.when(is_well_formed, _dispatch_by_table(_first_field_error)),
    }
    return (
        _split_fields(records.filter(is_bad_record()))
        .withColumns(error_cols)
        .drop("fields")
    )


def parse_typed_rows(
    records: DataFrame, table: str, *passthrough_cols: str
) -> DataFrame:
    """Parse one table's records into typed columns, keeping ``passthrough_cols``. The records must be valid."""
    split_records = _split_fields(
        records.filter(
            (F.col("source_table") == table) & (F.col("record_no") != HEADER_RECORD)
        )
    )
    return split_records.select(
        *passthrough_cols, *_parse_fields(schemas.SOURCES[table])
    )


@dataclass(frozen=True)
class CsvFolder:
    """A source that reads ``<table>.csv`` files or folders with a header row.

    The read fails on any record that ``is_bad_record`` would flag, including blank ones. Files are split
    across tasks by size, even if quoted fields contain line breaks.
    """

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        schema = schemas.SOURCES[name]
        records = read_file_records(self.spark, f"{self.path}/{name}.csv")
        bad_record_error = F.raise_error(
            F.format_string(f"bad record in {name}.csv: %.200s", "record_text")
        )
        validated_text = F.when(
            _matches_schema(schema), F.col("record_text")
        ).otherwise(bad_record_error)
        return _split_fields(records.withColumn("record_text", validated_text)).select(
            *_parse_fields(schema)
        )


def read_file_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``record_text`` of every non-header record in the CSV files at ``path``.

    A line with an odd number of quotes opens or closes a multiline record. Only the runs of lines
    that overlap such a record are shuffled, to compute a running count of odd-quote lines.
    """
    text = F.col("value")
    quote_parity = (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    ) % 2
    metadata_cols = alias_columns(
        file=F.col("_metadata.file_path"), block=F.col("_metadata.file_block_start")
    )
    lines = spark.read.text(path, lineSep="\n")
    lines = lines.select(
        text,
        *metadata_cols,
        *alias_columns(line=F.monotonically_increasing_id(), odd=quote_parity),
    )
    lines = materialize(lines, codec="zstd")
    file_stats = materialize(
        lines.groupBy("file").agg(
            F.min(F.struct("block", "line")).alias("header"), *sum_columns("odd")
        )
    )
    multiline_file_count, unclosed_quote_file = file_stats.selectExpr(
        "count_if(odd > 0)", "min(IF(odd % 2 = 1, file, NULL))"
    ).first()
    if unclosed_quote_file:
        raise ValueError(
            f"bad record in {unclosed_quote_file}: a quote is never closed"
        )

    records = lines
    if multiline_file_count:
        lines_with_run = lines.withColumn("run", F.expr(f"line DIV {RUN_LINES}"))
        is_multiline = F.expr("odd > 0 OR seen % 2 = 1")
        runs = _count_odd_quote_lines(
            lines_with_run.groupBy("file", "block", "run").agg(*sum_columns("odd")),
            "run",
        )
        candidate_lines, single_line_records = split_by_bloom_filter(
            lines_with_run, runs.filter(is_multiline), ["run"]
        )
        counted_lines = _count_odd_quote_lines(candidate_lines, "line")
        parts = F.sort_array(F.collect_list(F.struct("block", "line", text)))
        multiline_groups = counted_lines.filter(is_multiline).groupBy(
            "file", F.expr("(seen + 1) DIV 2").alias("span")
        )
        record_cols = alias_columns(
            block=parts[0]["block"],
            line=parts[0]["line"],
            value=F.array_join(parts["value"], "\n"),
        )
        records = union_all(
            [
                single_line_records,
                counted_lines.filter(~is_multiline),
                multiline_groups.agg(*record_cols),
            ]
        )
    headers = file_stats.select("header.line")
    data_records = sparse_join(
        records.select("line", text), headers, ["line"], "left_anti"
    )
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return data_records.select(stripped_text.alias("record_text"))


def _count_odd_quote_lines(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``seen``, the per-file running count of odd-quote lines up to and including each line or run."""
    running_count = timelines.running_sum(F.col("odd"))
    counted = timelines.with_window_measures(
        materialize(df, codec="zstd"),
        ["file"],
        ["block", order_col],
        seen=running_count,
    )
    return materialize(counted, codec="zstd")


def _matches_schema(schema: StructType) -> Column:
    return F.col("record_text").rlike(
        _anchor_pattern(",".join(map(_field_pattern, schema)))
    )


def _parse_fields(schema: StructType) -> list[Column]:
    return [
        _cast_field(_unquote(_raw_field(index)), field)
        for index, field in enumerate(schema)
    ]


def _dispatch_by_table(build_expr: Callable[[StructType], Column]) -> Column:
    """Apply ``build_expr`` to the schema of each record's source table. Evaluates to null for an unknown table."""
    table = F.col("source_table")
    return F.coalesce(
        *[
            F.when(table == name, build_expr(schema))
            for name, schema in schemas.SOURCES.items()
        ]
    )


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def _value_pattern(field: StructField) -> str | None:
    """Return the regex for the column's values, or None if any string is valid."""
    return (
        _UUID_PATTERN
        if is_uuid_column(field.name)
        else {NUMBER: _NUMBER_PATTERN, TIME: _TIMESTAMP_PATTERN}.get(field.dataType)
    )


def _field_pattern(field: StructField) -> str:
    """Return the regex for a quoted or unquoted field. Every field except ``id`` is nullable."""
    value_pattern = _value_pattern(field)
    if value_pattern is None:
        return f"(?:{_FIELD_PATTERN})"
    return f'(?:{value_pattern}|"{value_pattern}")' + (
        "" if field.name == "id" else "?"
    )


def _split_fields(records: DataFrame) -> DataFrame:
    """Add ``fields``, an array of each record's raw fields up to the first quoting error."""
    fields = F.regexp_extract_all(
        F.concat("record_text", F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return records.withColumn("fields", fields)


def _raw_field(index: int) -> Column:
    return F.get("fields", index)


def _unquote(raw_value: Column) -> Column:
    unescaped = F.replace(
        F.substr(raw_value, F.lit(2), F.length(raw_value) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(raw_value.startswith('"'), unescaped).when(raw_value != "", raw_value)


def _cast_field(text: Column, field: StructField) -> Column:
    return (
        F.lower(text) if is_uuid_column(field.name) else text.try_cast(field.dataType)
    ).alias(field.name)


def _first_field_error(schema: StructType) -> Column:
    typed_fields = [
        (index, field) for index, field in enumerate(schema) if _value_pattern(field)
    ]
    errors = [
        F.when(
            ~_raw_field(index).rlike(_anchor_pattern(_field_pattern(field))), field.name
        )
        for index, field in typed_fields
    ]
    return F.coalesce(*errors)
