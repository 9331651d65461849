"""Test that jobs produce the same results when an executor's shuffle files are lost mid-run."""

from __future__ import annotations

import threading
from contextlib import contextmanager
from types import SimpleNamespace

import pytest

from tests.compare import assert_matches_sql_definition
from tillage.jobs import all_jobs
from tillage.operators.scratch import checkpoint_root


@contextmanager
def losing_shuffle_files(spark):
    """Unregister the first map output of each new shuffle, forcing Spark to rerun that task."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffle_server_id = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().shuffleServerId()
    )
    first_id = spark._jsc.sc().newShuffleId() + 1
    lost_shuffle_ids = set()
    stop_event = threading.Event()

    def unregister_map_outputs():
        while not stop_event.wait(0.005):
            latest_id = max(lost_shuffle_ids, default=first_id)
            for shuffle_id in (
                set(range(max(first_id, latest_id - 4), latest_id + 8))
                - lost_shuffle_ids
            ):
                if tracker.containsShuffle(
                    shuffle_id
                ) and tracker.getNumAvailableOutputs(shuffle_id):
                    tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
                    lost_shuffle_ids.add(shuffle_id)

    thread = threading.Thread(target=unregister_map_outputs)
    thread.start()
    try:
        yield lost_shuffle_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "silver_gold_build",
        "silver_ledger_enriched",
        "stock_at_entry",
        "ledger_correction_chains",
    ],
)
def test_job_recovers_from_lost_shuffle_files(spark_at_scale, awkward_dir, name):
    with losing_shuffle_files(spark_at_scale) as lost_shuffle_ids:
        assert_matches_sql_definition(
            all_jobs()[name](spark_at_scale, awkward_dir), name, awkward_dir
        )
    assert lost_shuffle_ids


def test_cluster_requires_shared_checkpoint_directory():
    def make_cluster_session(**conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        checkpoint_root(
            make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(make_cluster_session())
