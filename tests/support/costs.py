"""Measure job counts and rows read and written using Spark's internal metrics."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    jobs: int
    rows_read: int
    rows_written: int


def measure_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = list(
        map(
            context.statusStore().lastStageAttempt,
            filter(tracker.getStageInfo, stage_ids),
        )
    )
    return JobMetrics(
        len(job_ids),
        sum(stage.inputRecords() for stage in stages),
        sum(stage.outputRecords() for stage in stages),
    )
