"""Round-trip tests for ARC to WARC conversion. All captures and corrupt records are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.sql import functions as F

from tillage.llm import warc
from tillage.llm.__main__ import main
from tillage.llm.arc import convert_arc_to_warc, mark_revisits, parse_arc, read_arc
from tillage.llm.storage import is_reachable
from tillage.llm.warc import (
    RECORD_SCHEMA,
    DamagedArchiveError,
    parse_warc,
    read_warc,
    serialize_record,
)

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def make_arc_record(
    url, content, version=1, date=b"19961104142103", mime=b"text/html", length=None
):
    v2_fields = b" 200 - - 0 sample.arc" if version == 2 else b""
    return b"%s 192.0.2.7 %s %s%s %d\n%s\n" % (
        url,
        date,
        mime,
        v2_fields,
        length or len(content),
        content,
    )


def make_version_block(version):
    return make_arc_record(
        b"filedesc://sample.arc",
        b"%d 0 sample\nURL IP-address\n" % version,
        version,
        mime=b"text/plain",
    )


def parse_arc_bytes(data, **options):
    return list(parse_arc(io.BytesIO(data), "sample.arc", **options))


@pytest.mark.parametrize("version", [1, 2])
def test_arc_headers_map_to_warc_fields(version):
    embedded_record = make_arc_record(b"http://inner.example/", b"x")
    data = make_version_block(version) + b"".join(
        [
            make_arc_record(
                b"http://a.example/two words",
                HTTP_HEADERS + embedded_record,
                version,
                mime=b"text/html; charset=x",
            ),
            make_arc_record(
                b"dns:a.example",
                b"a.example. IN A",
                version,
                date=b"199611041421",
                mime=b"text/dns",
            ),
            make_arc_record(
                b"ftp://a.example/caf\xe9",
                b"\x00\xff",
                version,
                date=b"19961104142103999",
                mime=b"no-type",
            ),
            make_arc_record(
                b"http://a.example/bare", b"HTTP/1.0 204 No Content\n\n", version
            ),
        ]
    )
    warcinfo, *records = parse_arc_bytes(data)
    assert [
        [row[name] for name in ("record_type", "target_uri", "date", "payload")]
        for row in records
    ] == [
        [
            "response",
            "http://a.example/two%20words",
            "1996-11-04T14:21:03Z",
            embedded_record,
        ],
        ["response", "dns:a.example", "1996-11-04T14:21:00Z", b"a.example. IN A"],
        ["resource", "ftp://a.example/café", "1996-11-04T14:21:03Z", b"\x00\xff"],
        ["response", "http://a.example/bare", "1996-11-04T14:21:03Z", b""],
    ]
    assert [row["content_type"] for row in records[1:3]] == [
        "text/dns",
        "application/octet-stream",
    ]
    assert all(
        row["payload_digest"] == hashlib.sha1(row["payload"]).hexdigest()
        for row in records
    )
    assert warcinfo["record_type"] == "warcinfo" and {
        row["warcinfo_id"] for row in records
    } == {warcinfo["record_id"]}
    assert len({row["record_id"] for row in records}) == 4 and parse_arc_bytes(
        data
    ) == [warcinfo, *records]


@pytest.mark.parametrize(
    "damaged",
    [
        make_arc_record(b"http://bad.example/", HTTP_HEADERS + b"too short", length=3),
        make_arc_record(b"http://bad.example/", b"too long", length=12),
        make_arc_record(b"http://bad.example/", b"beyond the end", length=10**6),
        make_arc_record(b"http://bad.example/", b"no such day", date=b"19960230000000"),
        b"not a header\nat all\n",
    ],
)
def test_corrupt_record_raises_or_is_reported_and_skipped(damaged):
    data = (
        make_version_block(1)
        + damaged
        + make_arc_record(b"http://good.example/", HTTP_HEADERS)
    )
    with pytest.raises(DamagedArchiveError, match=f"at {len(make_version_block(1))}"):
        parse_arc_bytes(data)
    _, error_record, valid_record = parse_arc_bytes(data, keep_going=True)
    assert (
        error_record["problem"] and valid_record["target_uri"] == "http://good.example/"
    )


def test_header_must_match_declared_version():
    for version_block in (b"", make_version_block(2), make_version_block(3)):
        with pytest.raises(DamagedArchiveError):
            parse_arc_bytes(
                version_block
                + make_arc_record(b"http://a.example/", HTTP_HEADERS, version=1)
            )


def test_rejects_modified_or_truncated_warc_record():
    _, record = parse_arc_bytes(
        make_version_block(1)
        + make_arc_record(b"http://a.example/", HTTP_HEADERS + b"payload")
    )
    serialized = serialize_record(dict.fromkeys(RECORD_SCHEMA.names) | record)
    for corrupted in (
        serialized.replace(b"payload", b"Payload"),
        serialized[:-6],
        b"junk\r\n" + serialized,
    ):
        with pytest.raises(DamagedArchiveError):
            list(parse_warc(io.BytesIO(corrupted), "sample.warc"))


def test_conversion_preserves_payloads_and_marks_later_duplicates_as_revisits(
    any_spark, tmp_path
):
    large = b"x" * 1000
    small = b"y" * 999
    huge = bytes(range(256)) * 12_000 + b"\r\n\r\nWARC/1.1\r\n"
    payloads = [large, small, huge, b"", large, small, large, b""]
    captures = [
        make_arc_record(
            b"http://a.example/%d" % n,
            HTTP_HEADERS + payload,
            1 + n // 4,
            b"200%d0101000000" % (9 - n),
        )
        for n, payload in enumerate(payloads)
    ]
    source = tmp_path / "arc"
    target = tmp_path / "warc"
    source.mkdir()
    (source / "plain.arc").write_bytes(b"".join([make_version_block(1), *captures[:4]]))
    (source / "packed.arc.gz").write_bytes(
        b"".join(
            map(gzip.compress, [make_version_block(2), *captures[4:], captures[6]])
        )
    )
    assert convert_arc_to_warc(any_spark, str(source), str(target)) == 11

    records = (
        read_warc(any_spark, str(target))
        .filter("record_type != 'warcinfo'")
        .orderBy("target_uri")
        .collect()
    )
    records_by_id = {row.record_id: row for row in records}
    assert [
        records_by_id[row.refers_to or row.record_id].payload for row in records
    ] == [*payloads[:7], *payloads[6:]]
    revisits = [
        (row.target_uri[-1], row.refers_to_uri[-1], row.payload)
        for row in records
        if row.refers_to
    ]
    assert revisits == [("0", "6", b""), ("4", "6", b""), ("6", "6", b"")]
    assert all(
        row.http_head == HTTP_HEADERS
        and (row.record_type == "revisit") == bool(row.refers_to)
        for row in records
    )
    first_member = zlib.decompressobj(wbits=31).decompress(
        next(target.glob("*.warc.gz")).read_bytes()
    )
    assert len(list(parse_warc(io.BytesIO(first_member), "member"))) == 1


def test_content_length_exceeding_memory_is_treated_as_corruption():
    record = gzip.compress(
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\nshort\r\n\r\n" % 10**17
    )
    with pytest.raises(DamagedArchiveError, match="declared length"):
        list(parse_warc(gzip.GzipFile(fileobj=io.BytesIO(record)), "sample.warc.gz"))


def test_streamed_read_bypasses_size_limit_and_matches_binary_file_reader(
    spark, tmp_path, monkeypatch
):
    data = (
        make_version_block(1)
        + make_arc_record(b"x:a", b"cut", length=10**9)
        + make_arc_record(b"x:b", HTTP_HEADERS + b"z" * 3_000_000)
    )
    (tmp_path / "100% plain.arc").write_bytes(data)
    (tmp_path / "café #2.arc.gz").write_bytes(gzip.compress(data))
    limited_session = spark.newSession()
    limited_session.conf.set("spark.sql.sources.binaryFile.maxLength", 100)
    streamed_rows = (
        read_arc(limited_session, str(tmp_path), keep_going=True)
        .orderBy("archive", "offset")
        .collect()
    )
    assert [row.record_type for row in streamed_rows] == [
        "warcinfo",
        None,
        "response",
    ] * 2

    assert not is_reachable("elsewhere://store/sample.arc")
    monkeypatch.setattr(warc, "is_reachable", lambda uri: False)
    assert (
        read_arc(spark, str(tmp_path), keep_going=True)
        .orderBy("archive", "offset")
        .collect()
        == streamed_rows
    )


def test_mark_revisits_sorts_null_precedence_last_and_ignores_extra_columns(
    spark, tmp_path
):
    captures = [
        make_arc_record(url, HTTP_HEADERS + b"same") for url in (b"x:a", b"x:b")
    ]
    (tmp_path / "sample.arc").write_bytes(b"".join([make_version_block(1), *captures]))
    records_df = read_arc(spark, str(tmp_path)).withColumns(
        {"key": F.lit(1), "original": F.lit(2)}
    )
    marked_df = mark_revisits(records_df, 1, F.nullif("target_uri", F.lit("x:a")))
    assert [
        row.target_uri for row in marked_df.collect() if row.record_type == "revisit"
    ] == ["x:a"]


def test_empty_source_directory_produces_no_archives(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert (
        convert_arc_to_warc(spark, str(tmp_path / "arc"), str(tmp_path / "warc")) == 0
    )
    assert read_warc(spark, str(tmp_path / "warc")).collect() == []


def test_cli_skip_damaged_tolerates_truncated_file(spark, tmp_path, capsys):
    members = map(
        gzip.compress,
        [
            make_version_block(1),
            make_arc_record(b"x:a", HTTP_HEADERS),
            make_arc_record(b"x:b", bytes(range(256))),
        ],
    )
    (tmp_path / "cut.arc.gz").write_bytes(b"".join(members)[:-100])
    main(
        [
            "convert_archives",
            "--source",
            f"{tmp_path}/cut.arc.gz",
            "--target",
            f"{tmp_path}/warc",
            "--skip-damaged",
        ]
    )
    assert capsys.readouterr().out == "2 records written\n"
