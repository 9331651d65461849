"""Write streams to lake tables, with checkpointing for restarts.

None of the streams has a watermark: tickets arrive days or months late and must still be counted.
Stateful queries therefore keep their state in RocksDB instead of on the JVM heap.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillage.operators.scratch import materialize_counted, scratch_scope
from tillage.sources.lake import Lake
from tillage.sources.tables import StoredTable, TableSpec

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint only each batch's changes, and skip the key lookup that row tracking adds to every write.
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()

BatchHandler = Callable[[StoredTable, DataFrame, int], None]


def run_stream(
    writer: DataStreamWriter, lake: Lake, spec: TableSpec, every: str | None
) -> None:
    """Resume from the checkpoint and process all available data, or keep polling at interval ``every`` if set."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _use_rocksdb_state_store(lake.spark):
        query = (
            writer.option("checkpointLocation", lake.path("progress", spec.name))
            .trigger(**trigger)
            .start()
        )
    query.awaitTermination()


def run_foreach_batch(
    lake: Lake,
    spec: TableSpec,
    stream: DataFrame,
    batch_handler: BatchHandler,
    every: str | None,
) -> DataFrame:
    """Pass each micro-batch of new or updated rows to ``batch_handler``, and return the resulting table.

    Spark can replay the last batch after a restart, so batch processing must be idempotent. For tables
    written using ``with_batch_id``, batches that have already been applied are skipped.
    """
    table = lake.table(spec)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            materialized, row_count = materialize_counted(batch_df, lake.spark)
            table.recover()
            if row_count and not _is_batch_applied(table, batch_id):
                batch_handler(table, materialized, batch_id)

    run_stream(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        lake,
        spec,
        every,
    )
    table.create_if_missing(lambda: lake.spark.createDataFrame([], spec.schema))
    return table.read().drop("batch_id")


def _is_batch_applied(table: StoredTable, batch_id: int) -> bool:
    """Check whether a batch was applied. Updates are atomic, so one row with this or a later batch ID suffices."""
    has_batch_id = "batch_id" in table.spec.schema.names
    return (
        has_batch_id
        and table.exists()
        and not table.read().filter(F.col("batch_id") >= batch_id).isEmpty()
    )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column identifying the micro-batch that wrote each row."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply the RocksDB state store defaults while a query starts, without overriding existing session settings."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
