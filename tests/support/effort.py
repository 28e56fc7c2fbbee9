"""Collect job, input and shuffle metrics from Spark's status store."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    jobs: int
    rows_read: int
    rows_shuffled: int
    bytes_read: int
    bytes_shuffled: int


def measure_action(spark: SparkSession, action: Callable[[], object]) -> JobMetrics:
    """Run an action and return the metrics of the Spark jobs it triggers."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return get_job_group_metrics(spark, group_id)


def get_job_group_metrics(spark: SparkSession, group_id: str) -> JobMetrics:
    """Return aggregate metrics for a job group. A streaming query's group ID is its run ID."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(group_id)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return JobMetrics(
        len(job_ids),
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.inputBytes() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )
