"""Measure the size of task results sent to the Spark driver."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def task_results(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, filled on exit with the task result bytes of each stage run in the block."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    result_sizes = []
    sc.addJobTag(job_tag)
    try:
        yield result_sizes
    finally:
        sc.removeJobTag(job_tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Spark may already have evicted skipped stages from the status store.
    for stage_id in filter(sc.statusTracker().getStageInfo, stage_ids):
        result_sizes.append(
            scala_sc.statusStore().lastStageAttempt(stage_id).resultSize()
        )
    assert result_sizes
