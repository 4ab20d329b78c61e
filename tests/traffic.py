"""Measure the shuffle writes of a block of Spark code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class TrafficMetrics:
    rows: int = 0
    bytes: int = 0


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[TrafficMetrics]:
    """Collect shuffle write metrics for the jobs run in the block. The metrics are populated only after it exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    shuffle_metrics = TrafficMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield shuffle_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage_data = jvm_sc.statusStore().lastStageAttempt(stage_id)
        shuffle_metrics.rows += stage_data.shuffleWriteRecords()
        shuffle_metrics.bytes += stage_data.shuffleWriteBytes()
