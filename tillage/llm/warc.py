"""Read and write WARC 1.1 archives (ISO 28500) as DataFrames of records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Callable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillage.llm.arrays import iter_rows, batch_rows
from tillage.llm.storage import (
    BUFFER_BYTES,
    is_reachable,
    open_file,
    resolve_output_folder,
    whole_file,
)
from tillage.operators.frames import sum_or_zero
from tillage.sources.files import SharedPath

# Maps column names to WARC header field names.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "warcinfo_id": "WARC-Warcinfo-ID",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}

# A record's block is its optional ``http_head`` followed by its ``payload``; ``payload_digest`` is the payload's hex
# SHA-1. ``archive`` and the uncompressed ``offset`` give the source location. ``problem`` marks a corrupt byte range.
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*HEADER_FIELDS, "payload_digest"], pa.string()),
        **dict.fromkeys(["http_head", "payload"], pa.binary()),
        "archive": pa.string(),
        "offset": pa.int64(),
        "problem": pa.string(),
    }
)

HTTP_RESPONSE = "application/http; msgtype=response"

_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HEADERS = re.compile(rb"\n\r?\n")
_END_OF_RECORD = b"\r\n\r\n"

Parser = Callable[[BinaryIO, str], Iterator[dict]]


class DamagedArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers."""


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files under ``path`` with ``RECORD_SCHEMA``. Fails on a length or digest mismatch."""
    return scan_archives(spark, path, parse_warc)


def write_warc(records: DataFrame, folder: str, compression_level: int = 4) -> int:
    """Write ``RECORD_SCHEMA`` rows to an empty folder and return the number of records written.

    Each partition becomes one ``.warc.gz`` file with one gzip member per record, so records can be read
    independently. A ``_SUCCESS`` marker indicates that the output is complete.
    """
    folder = resolve_output_folder(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        if first_row := next(rows, None):
            with whole_file(
                f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
            ) as file:
                for record_count, record in enumerate(chain([first_row], rows), 1):
                    file.write(
                        gzip.compress(
                            serialize_record(record), compression_level, mtime=0
                        )
                    )
            yield pa.record_batch({"written": [record_count]})

    output_records = records.select(
        *HEADER_FIELDS, "payload_digest", "http_head", "payload"
    )
    total_written = (
        output_records.mapInArrow(write_partition, "written bigint")
        .agg(sum_or_zero("written"))
        .first()[0]
    )
    (SharedPath(records.sparkSession, folder) / "_SUCCESS").touch()
    return total_written


def http_header(name: str) -> Column:
    """Extract a header value from a record's ``http_head``, or null if the header is missing."""
    pattern = rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(
        F.regexp_extract(F.col("http_head").cast("string"), pattern, 1), F.lit("")
    )


def scan_archives(spark: SparkSession, path: str, parse: Parser) -> DataFrame:
    """Parse each file as a stream within a task, keeping only a few records in memory at a time.

    On file systems that only Spark can access, each file is loaded whole and is limited to 2 GB.
    """

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for file in iter_rows(batches):
            name = file["path"]
            with (
                io.BufferedReader(io.BytesIO(file["content"]))
                if "content" in file
                else open_file(name)
            ) as stream:
                is_gzipped = stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
                yield from parse(
                    gzip.GzipFile(fileobj=stream, mode="rb") if is_gzipped else stream,
                    name,
                )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batch_rows(
            iter_records(batches),
            RECORD_SCHEMA,
            lambda record: len(record.get("payload", b"")),
        )

    files = spark.read.format("binaryFile").load(path)
    file_paths = files.select("path")
    can_stream = all(is_reachable(file.path) for file in file_paths.take(1))
    return (file_paths if can_stream else files.select("path", "content")).mapInArrow(
        scan_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot allocate more than the stream has left."""
    chunks = []
    while chunk := stream.read(min(length, BUFFER_BYTES)):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head (including the terminating blank line) and its payload."""
    head_end = match.end() if (match := _END_OF_HEADERS.search(block)) else len(block)
    return block[:head_end], block[head_end:]


def serialize_record(record: Mapping) -> bytes:
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    fields = {
        field: record[column]
        for column, field in HEADER_FIELDS.items()
        if record[column] is not None
    }
    if record["payload_digest"]:
        fields["WARC-Payload-Digest"] = _format_sha1_digest(
            bytes.fromhex(record["payload_digest"])
        )
    fields |= {
        "WARC-Block-Digest": _format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        f"{field}: {_escape_control_chars(value)}\r\n"
        for field, value in fields.items()
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + _END_OF_RECORD


def parse_warc(stream: BinaryIO, archive: str) -> Iterator[dict]:
    while version_line := stream.readline():
        offset = stream.tell() - len(version_line)
        fields = _read_fields(stream) if version_line.startswith(b"WARC/") else {}
        if not fields.get("content-length", "").isdecimal():
            raise DamagedArchiveError(f"{archive} at {offset}: no record starts here")
        block = read_up_to(stream, int(fields["content-length"]))
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise DamagedArchiveError(
                f"{archive} at {offset}: the record does not have its declared length"
            )
        if _sha1_hex(fields.get("warc-block-digest", "")) not in (
            None,
            hashlib.sha1(block).hexdigest(),
        ):
            raise DamagedArchiveError(
                f"{archive} at {offset}: the record does not have its declared digest"
            )

        record = {
            column: fields.get(field.lower()) for column, field in HEADER_FIELDS.items()
        }
        is_http = (record["content_type"] or "").startswith("application/http")
        head, payload = split_http(block) if is_http else (None, block)
        digest = _sha1_hex(fields.get("warc-payload-digest", ""))
        yield dict(
            record,
            payload_digest=digest,
            http_head=head,
            payload=payload,
            archive=archive,
            offset=offset,
        )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {"": ""}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def _escape_control_chars(value: str) -> str:
    return (
        value
        if value.isprintable()
        else re.sub(r"[\x00-\x1f]", lambda match: quote(match[0]), value)
    )


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _sha1_hex(digest_header: str) -> str | None:
    """Convert a base32 or hex SHA-1 digest header to hex. Return None for any other algorithm."""
    algorithm, _, value = digest_header.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
