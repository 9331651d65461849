"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss. Unlike an RDD checkpoint, it is also columnar
and gives the optimiser an actual size instead of an estimate.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillage.operators.sizing import is_broadcastable, is_stored
from tillage.sources.files import SharedPath

_scope: ContextVar[ScratchScope | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillage-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{checkpoint_root(spark).rstrip('/')}/tillage-{purpose}-{uuid.uuid4().hex}"


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a ``rows`` metric that counts rows as the DataFrame is written."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


class ScratchScope:
    """Tracks the tables materialized within one ``scratch_scope``."""

    def __init__(self, outer: ScratchScope | None) -> None:
        self.outer = outer
        self.folders: list[SharedPath] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Return a materialized copy of ``df`` that outlives this scope."""
        if _folders.get(df) not in self.folders:
            df = materialize(df)
        self.folders.remove(_folders[df])
        _register_cleanup(self.outer, _folders[df])
        return df


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Open a scope whose materialized tables are deleted on exit."""
    scope = ScratchScope(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for folder in scope.folders:
            folder.remove()


def _register_cleanup(scope: ScratchScope | None, folder: SharedPath) -> None:
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.folders.append(folder)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage.

    The copy is deleted on release, or when the enclosing ``scratch_scope`` (or, without one, the application) exits.

    Args:
        spark: the session used to read the copy. Defaults to the session of ``df``.
        codec: the Parquet compression codec. Defaults to the session setting.
    """
    spark = spark or df.sparkSession
    folder = SharedPath(spark, new_scratch_path(spark, "step"))
    df.write.parquet(str(folder), compression=codec)
    _register_cleanup(_scope.get(), folder)
    materialized = spark.read.schema(df.schema).parquet(str(folder))
    _folders[materialized] = folder
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _folders.pop(df, None):
            folder.remove()


def materialize_counted(
    df: DataFrame, spark: SparkSession | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the row count observed during the write."""
    observed, observation = observe_row_count(df)
    return materialize(observed, spark), observation.get["rows"]


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is already stored or small enough that recomputing is cheaper."""
    return df if is_broadcastable(df) or is_stored(df) else materialize(df)
