"""Collect shuffle and task metrics for a block of code from Spark's stage statistics."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_tasks: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the Spark jobs run inside the block. Values are populated when the block exits."""
    sc = spark.sparkContext
    metrics = JobMetrics()
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.most_tasks = max(metrics.most_tasks, stage.numCompleteTasks())
