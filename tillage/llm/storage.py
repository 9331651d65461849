"""Helpers for limiting operator disk and memory usage, and for direct file I/O from tasks."""

from __future__ import annotations

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tillage.operators.scratch import ScratchScope, scratch_scope
from tillage.sources.files import SharedPath

BUFFER_BYTES = 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MiB, unless the session already sets a limit.

    A task holds several off-heap copies of each batch. The setting is not restored because evaluation is lazy.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2**23)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchScope]:
    """Open a scratch scope that deletes each step's shuffle files as soon as its result is materialized.

    Peak disk usage is then that of the job's largest step rather than the sum of all steps.
    """
    limit_arrow_batch_size(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope() as scope:
            yield scope
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def resolve_output_folder(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of an output folder, raising ``FileExistsError`` if it is not empty."""
    folder = SharedPath(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    return folder.absolute()


def resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or Hadoop-style URI to a PyArrow filesystem and path."""
    scheme, _, rest = (
        f"file://{address}".partition(":")
        if address.startswith("/")
        else address.partition(":")
    )
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def is_reachable(address: str) -> bool:
    """Check whether PyArrow can find a file listed by Spark. PyArrow may lack scheme support or credentials."""
    try:
        fs, path = resolve_filesystem(address)
        return fs.get_file_info(path).is_file
    except (OSError, pa.ArrowException):
        return False


def open_file(address: str) -> io.BufferedReader:
    fs, path = resolve_filesystem(address)
    return io.BufferedReader(fs.open_input_file(path), BUFFER_BYTES)


@contextmanager
def whole_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by writing to a temporary path and renaming it on success.

    A retried or speculative task overwrites the file and never leaves partial output at the final path.
    """
    fs, path = resolve_filesystem(address)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)
