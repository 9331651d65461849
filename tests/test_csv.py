"""Test CSV loading against a character-by-character reference parser. The malformed records are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_table, values
from tests.rows import at, to_arrow, write_tables
from tillage import schemas
from tillage.plans import bronze
from tillage.plans.csv_loading import (
    BAD_ENTRY_RECORDS,
    LOADED_TABLES,
    csv_entries_to_bronze,
    csv_load,
    csv_quarantine,
)
from tillage.sources.csv_exports import CsvFolder

ID = "0A1b2c3d-0000-4000-8000-00000000abcd"

# Raw CSV field values for each column type, as (valid, invalid).
UUIDS = [ID, f'"{ID}"'], ['""', ID[:-1], f" {ID}", f"{ID}\n", f'"{ID}', "NULL"]
NUMBERS = ["-0.5", '"+7"', "9" * 20, "0." + "1" * 18], [
    "1e3",
    ".5",
    "5.",
    "9" * 21,
    "0." + "1" * 19,
    "\u0967",
    '""',
]
TEXTS = (
    [
        '""',
        '"a,b"',
        '"say ""hi"""',
        '"two\r\nlines"',
        " x\\",
        "आशा",
        '"' + 'a""' * 9_000 + '"',
    ],
    ['a"b', '"a"b', '"'],
)
TIMES = (
    [
        "2024-02-29 23:59:59.999999+00",
        '"2025-01-01 01:00:00+05:30"',
        "2000-02-29 00:00:00.5-08",
    ],
    [
        "2025-02-29 00:00:00+00",
        "2100-02-29 00:00:00+00",
        "2025-04-31 00:00:00+00",
        "2025-01-01 24:00:00+00",
    ]
    + [
        "2025-01-01 00:00:60+00",
        "2025-01-01 00:00:00",
        "2025-01-01T00:00:00+00",
        "2025-01-01 00:00:00+25",
    ],
)


def split_fields(text):
    """Split a record into fields, with None for unquoted empty fields. Return None if the quoting is malformed."""
    fields, field, state = [], "", "start"
    for character in text + ",":
        if state == "quoted":
            field, state = (
                (field, "closed") if character == '"' else (field + character, state)
            )
        elif character == ",":
            fields.append(None if state == "start" else field)
            field, state = "", "start"
        elif character == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif character != '"' and state != "closed":
            field, state = field + character, "plain"
        else:
            return None
    return fields if state == "start" else None


def parse_field(text, column):
    def require_match(pattern):
        if not re.fullmatch(pattern, text, re.ASCII):
            raise ValueError(text)
        return text

    if text is None:
        return None
    if schemas.is_uuid_column(column.name):
        return require_match(
            "-".join(f"[0-9a-fA-F]{{{length}}}" for length in (8, 4, 4, 4, 12))
        ).lower()
    if column.dataType == schemas.NUMBER:
        return Decimal(require_match(r"[+-]?\d{1,20}(\.\d{1,18})?"))
    if column.dataType == schemas.TIME:
        return datetime.fromisoformat(
            require_match(
                r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d:\d\d(\.\d{1,6})?[+-]\d\d(:\d\d)?"
            )
        )
    return text


def with_expected_result(record):
    """Return the record with either its parsed ``row`` or its first validation error (``fault``) added."""
    schema = schemas.SOURCES.get(record["source_table"], [])
    fields = split_fields(record["record_text"])
    if fields is None or len(fields) != len(schema):
        return record | {"fault": ("malformed", None)}
    if fields[0] is None:
        return record | {"fault": ("null_id", "id")}
    row = {}
    for text, column in zip(fields, schema):
        try:
            row[column.name] = parse_field(text, column)
        except ValueError:
            return record | {"fault": ("bad_value", column.name)}
    return record | {"row": row}


def generate_records():
    rng = random.Random(0)

    def generate_field(column, error_rate):
        samples_by_type = {
            schemas.NUMBER: NUMBERS,
            schemas.TIME: TIMES,
            schemas.TEXT: TEXTS,
        }
        valid, invalid = (
            UUIDS
            if schemas.is_uuid_column(column.name)
            else samples_by_type[column.dataType]
        )
        if rng.random() < error_rate:
            return rng.choice([*invalid, "", ","])
        return rng.choice(valid if column.name == "id" else [*valid, ""])

    files = {
        ("empty", "retailers"): [],
        ("blank", "draw_entries"): [""],
        ("strange", "no_such_table"): [ID],
    }
    for table, schema in schemas.SOURCES.items():
        for name, error_rate, count in (("clean", 0, 30), ("dirty", 0.1, 300)):
            files[name, table] = [
                ",".join(generate_field(column, error_rate) for column in schema)
                for _ in range(count)
            ]
    files["calendar", "retailer_inventory"] = [
        f"{ID},,,,,{year}-{month:02}-{day:02} 00:00:00+00,"
        for year in (1900, 2000, 2023, 2024)
        for month in range(14)
        for day in (0, 1, 19, 28, 29, 30, 31, 32)
    ]
    records = [
        {
            "file_name": name,
            "source_table": table,
            "record_no": record_no,
            "record_text": text,
        }
        for (name, table), lines in files.items()
        for record_no, text in enumerate(['any "header', *lines, *lines[:2]], start=1)
    ]
    return [
        record | {"record_id": record_id} for record_id, record in enumerate(records)
    ]


@pytest.fixture(scope="module", params=["made up", "sample"])
def exports(request, medium_dir, tmp_path_factory):
    """Return a source directory and the reference parser's result for each non-header record."""
    source_dir = medium_dir
    if request.param == "made up":
        source_dir = write_tables(
            tmp_path_factory.mktemp("exports"), csv_records=generate_records()
        )
    records = (
        pq.read_table(f"{source_dir}/csv_records.parquet")
        .sort_by("record_id")
        .to_pylist()
    )
    return source_dir, [
        with_expected_result(record) for record in records if record["record_no"] != 1
    ]


def test_quarantine_reports_first_error_for_each_invalid_record(spark, exports):
    source_dir, parsed_records = exports
    record_columns = ("record_id", "file_name", "record_no", "record_text")
    expected = [
        (*map(record.get, record_columns), *record["fault"])
        for record in parsed_records
        if "fault" in record
    ]
    assert values(csv_quarantine(spark, source_dir)) == expected


def test_valid_entries_are_ingested_and_invalid_entries_quarantined(
    spark, exports, lake
):
    source_dir, parsed_records = exports
    entries = [
        record for record in parsed_records if record["source_table"] == "draw_entries"
    ]
    valid_rows = {
        record["record_id"]: record["row"] for record in entries if "row" in record
    }

    def to_utc_month(timestamp):
        return timestamp and f"{timestamp - timestamp.utcoffset():%Y-%m}"

    expected = [
        (record_id, *row.values(), to_utc_month(row["created_at"]))
        for record_id, row in valid_rows.items()
    ]
    assert values(csv_entries_to_bronze(spark, source_dir, lake)) == expected
    assert lake.read(BAD_ENTRY_RECORDS).count() == len(entries) - len(valid_rows)


def test_file_load_is_all_or_nothing(spark, exports, lake):
    source_dir, parsed_records = exports
    records_by_file = defaultdict(list)
    expected_by_table = defaultdict(list)
    for record in parsed_records:
        records_by_file[record["file_name"], record["source_table"]].append(record)
    report = values(csv_load(spark, source_dir, lake))
    assert {report_row[:2] for report_row in report} >= set(records_by_file)

    for file_name, table, *metrics in report:
        records = records_by_file[file_name, table]
        invalid_count = sum("fault" in record for record in records)
        rows = [] if invalid_count else [record["row"] for record in records]
        fields = [value for row in rows for value in row.values()]
        times = [row["created_at"] for row in rows if row["created_at"]]
        load_summary = [
            len(records),
            invalid_count,
            "failed" if invalid_count else "loaded",
        ]
        stats = [
            len(rows),
            fields.count(None),
            fields.count(""),
            min(times, default=None),
            max(times, default=None),
        ]
        assert metrics == load_summary + stats
        expected_by_table[table] += rows
    for table, spec in LOADED_TABLES.items():
        assert_same_table(
            lake.read(spec).drop("file_name").toArrow(),
            to_arrow(table, expected_by_table[table]),
        )


def make_csv_source(spark, source_dir, *lines):
    (source_dir / "draw_entries.csv").write_text(
        "\n".join(["," * 11, *lines]) + "\n", encoding="utf-8"
    )
    return CsvFolder(spark, str(source_dir))


def test_csv_read_preserves_nulls_empty_strings_spaces_and_newlines(spark, tmp_path):
    source = make_csv_source(
        spark,
        tmp_path,
        f'{ID},""," a ""b"",\nc\\",,,,,2.5,,,,2025-01-01 05:30:00.000001+05:30',
        f"{ID},, padded ,,,,,,,,,",
    )
    assert values(
        source.read("draw_entries"),
        "id",
        "ticket_number",
        "farmer_name",
        "quantity",
        "created_at",
    ) == [
        (ID.lower(), None, " padded ", None, None),
        (
            ID.lower(),
            "",
            ' a "b",\nc\\',
            Decimal("2.5"),
            at("2025-01-01") + timedelta(microseconds=1),
        ),
    ]


def test_multiline_records_are_parsed_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    names = ["\uffff", "a\r\n\nb", '"\n"', "plain", "\n" * 150] * 2
    escaped = [name.replace('"', '""') for name in names]
    lines = [
        f'{ID},"{index}\n","{name}",,,,,,,,,\r' for index, name in enumerate(escaped)
    ]
    entries_df = make_csv_source(
        session, tmp_path, *lines, f"{ID},last,\uffff,,,,,,,,,\r"
    ).read("draw_entries")
    assert [name for _, name in values(entries_df, "ticket_number", "farmer_name")] == [
        *names,
        "\uffff",
    ]


@pytest.mark.parametrize(
    "line",
    [",x,,,,,,,,,,", f"{ID},too few", f"{ID},,,,,,,12 bags,,,,", ""]
    + [f"{ID},{field},,,,,,,,,," for field in ('"a"b"', 'Ra"m', 'R"a"m')],
)
def test_csv_read_fails_on_single_invalid_record(spark, tmp_path, line):
    with pytest.raises(Exception, match="bad record"):
        make_csv_source(spark, tmp_path, f"{ID},,,,,,,,,,,", line).read(
            "draw_entries"
        ).collect()


def test_failed_load_preserves_existing_bronze_table(spark, tmp_path, lake):
    bronze.land(
        make_csv_source(spark, tmp_path, f"{ID},good,,,,,,,,,,"), lake, bronze.ENTRIES
    )
    with pytest.raises(Exception, match="bad record"):
        bronze.land(
            make_csv_source(spark, tmp_path, ",bad,,,,,,,,,,"), lake, bronze.ENTRIES
        )
    assert values(lake.read(bronze.ENTRIES), "ticket_number") == [("good",)]
