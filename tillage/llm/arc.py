"""Convert legacy ARC archives (versions 1 and 2) to WARC.

An ARC file begins with a version block. Each record consists of a header line, the content and a line feed. The
header fields depend on the version and end with the content length in bytes. ARC has no record ids, record types
or reliable digests, so the WARC fields are derived as follows:

- The record id is a name-based UUID of the file and offset, so it is stable across reruns.
- The date is converted from a numeric GMT timestamp to ISO 8601.
- The record type is ``warcinfo`` for the version block, ``response`` for HTTP and DNS, and otherwise ``resource``.
- The payload digest is the SHA-1 of the content after the HTTP headers.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import partial
from gzip import BadGzipFile
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.storage import workspace
from tillage.llm.warc import (
    HTTP_RESPONSE,
    RECORD_SCHEMA,
    DamagedArchiveError,
    read_up_to,
    scan_archives,
    split_http,
    write_warc,
)
from tillage.operators.frames import alias_columns
from tillage.operators.joins import lookup_join
from tillage.operators.scratch import materialize
from tillage.operators.sizing import HotKeys

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Header patterns by version. Old crawlers left spaces in URLs and content types, and truncated or extended dates.
_LEADING_FIELDS = r"(?P<url>.+?) (?P<ip>\S*) (?P<date>\d{12}|\d{14,17}) (?P<mime>.*)"
HEADER_LINES = {
    1: re.compile(rf"{_LEADING_FIELDS} (?P<length>\d{{1,10}})", re.ASCII),
    2: re.compile(
        rf"{_LEADING_FIELDS} (?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d{{1,10}})",
        re.ASCII,
    ),
}

_VERSION_URL = "filedesc://"
_VERSION_BLOCK = re.compile(rb"([12]) \d")
_MISSING_IP_VALUES = ("", "-", "0", "0.0.0.0")


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    skip_damaged: bool = False,
) -> int:
    """Convert the ARC files under ``source`` to WARC in the empty directory ``target`` and return the record count.

    Records are converted in full, including those with empty payloads. Blank ARC fields are omitted. Duplicate
    records are each converted and get distinct ids. If the source has no records, no archives are written.
    See ``mark_revisits`` for payload deduplication and ``read_arc`` for corrupt record handling.
    """
    with workspace(spark):
        records = read_arc(spark, source, keep_going=skip_damaged).filter(
            "problem IS NULL"
        )
        return write_warc(mark_revisits(records, min_revisit_bytes, precedence), target)


def read_arc(spark: SparkSession, path: str, keep_going: bool = False) -> DataFrame:
    """Read all plain or gzipped ARC files under ``path`` as WARC records (see ``RECORD_SCHEMA``).

    An invalid header line, date or length fails the read. With ``keep_going``, each corrupt section yields one row
    with ``problem`` set, and reading resumes at the next valid record. A decompression error stops reading that file.
    """
    return scan_archives(spark, path, partial(parse_arc, keep_going=keep_going))


def mark_revisits(
    records: DataFrame, min_bytes: int, precedence: Column | None = None
) -> DataFrame:
    """Deduplicate response payloads of at least ``min_bytes``, turning duplicates into revisits of one original.

    ``records`` is scanned twice. Only the columns in ``RECORD_SCHEMA`` are returned.

    Args:
        precedence: the response with the lowest value is kept as the original; defaults to the record date.
            Nulls sort last, and ties are broken by record id.
    """
    is_large_response = (F.col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    # All other records get a unique join key, so they match no original and cause no skew.
    join_key = F.coalesce(
        F.when(is_large_response, F.col("payload_digest")), "record_id"
    ).alias("key")
    rank = F.col("date") if precedence is None else precedence
    original = F.struct(
        *alias_columns(is_unranked=rank.isNull(), rank=rank),
        "record_id",
        "target_uri",
        "date",
    )
    index = materialize(
        records.filter(is_large_response).select(join_key, original.alias("original"))
    )
    duplicates = (
        index.groupBy("key")
        .agg(*alias_columns(original=F.min("original"), n=F.count("*")))
        .filter("n > 1")
    )
    joined = lookup_join(
        records.select(*RECORD_SCHEMA.names, join_key),
        materialize(duplicates),
        ["key"],
        hot_keys=HotKeys(index),
    )

    original = F.col("original")
    revisit_fields = {
        "record_type": F.lit("revisit"),
        "profile": F.lit(REVISIT_PROFILE),
        "refers_to": original["record_id"],
        "refers_to_uri": original["target_uri"],
        "refers_to_date": original["date"],
        "payload": F.lit(b""),
    }
    is_revisit = original["record_id"] != F.col("record_id")
    updates = {
        name: F.when(is_revisit, value).otherwise(F.col(name))
        for name, value in revisit_fields.items()
    }
    return joined.withColumns(updates).select(*RECORD_SCHEMA.names)


def parse_arc(
    stream: BinaryIO, archive: str, keep_going: bool = False
) -> Iterator[dict]:
    version, warcinfo_id, is_resyncing, offset = None, None, False, 0

    def handle_error(error: Exception) -> dict:
        if not keep_going:
            raise DamagedArchiveError(f"{archive} at {offset}: {error}") from error
        return {"archive": archive, "offset": offset, "problem": str(error)}

    try:
        while line := stream.readline():
            offset = stream.tell() - len(line)
            if line.isspace():
                continue
            try:
                header, content = _read_record(
                    stream, _decode(line).rstrip(" \r\n"), version
                )
                date = _to_iso_date(header["date"])
            except ValueError as error:
                if not is_resyncing:
                    yield handle_error(error)
                is_resyncing = True
                stream.seek(offset + len(line))
                continue
            record_id, is_resyncing = (
                f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}>",
                False,
            )
            record = {
                "record_id": record_id,
                "date": date,
                "archive": archive,
                "offset": offset,
            }
            if declared_version := _parse_version(header["url"], content):
                version, warcinfo_id = declared_version, record_id
                yield record | _build_warcinfo_record(header["url"], version)
            else:
                yield record | _build_capture_record(header, content) | {
                    "warcinfo_id": warcinfo_id
                }
    except (EOFError, BadGzipFile, zlib.error) as error:
        yield handle_error(error)


def _read_record(
    stream: BinaryIO, line: str, version: int | None
) -> tuple[re.Match, bytes]:
    # A version block declares the version after its header line, so use the version 1 pattern, which always matches.
    pattern = HEADER_LINES.get(1 if line.startswith(_VERSION_URL) else version)
    if not (header := pattern and pattern.fullmatch(line)):
        raise ValueError(
            f"not a version {version} header line" if version else "no version block"
        )
    content = read_up_to(stream, int(header["length"]))
    if len(content) < int(header["length"]):
        raise ValueError("the file ends within the declared length")
    if not _parse_version(header["url"], content):
        if version is None:
            raise ValueError("not a known version")
        if stream.read(1) not in (b"\n", b"\r", b""):
            raise ValueError("the record does not end after the declared length")
    return header, content


def _parse_version(url: str, content: bytes) -> int | None:
    match = url.startswith(_VERSION_URL) and _VERSION_BLOCK.match(content)
    return int(match[1]) if match else None


def _decode(line: bytes) -> str:
    try:
        return line.decode()
    except UnicodeDecodeError:
        return line.decode("latin-1")


def _to_iso_date(digits: str) -> str:
    return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}").isoformat() + "Z"


def _build_warcinfo_record(url: str, version: int) -> dict:
    source = url.removeprefix(_VERSION_URL)
    fields = f"format: WARC File Format 1.1\r\ndescription: converted from {source}, ARC version {version}\r\n"
    return {
        "record_type": "warcinfo",
        "content_type": "application/warc-fields",
        "payload": fields.encode(),
    }


def _build_capture_record(header: Mapping[str, str], content: bytes) -> dict:
    is_http = content.startswith(b"HTTP/")
    http_head, payload = split_http(content) if is_http else (None, content)
    mime_type = header["mime"] if "/" in header["mime"] else "application/octet-stream"
    return {
        "record_type": (
            "response" if is_http or header["url"].startswith("dns:") else "resource"
        ),
        "target_uri": header["url"].replace(" ", "%20"),
        "ip_address": None if header["ip"] in _MISSING_IP_VALUES else header["ip"],
        "content_type": HTTP_RESPONSE if is_http else mime_type,
        "payload_digest": hashlib.sha1(payload).hexdigest(),
        "http_head": http_head,
        "payload": payload,
    }
