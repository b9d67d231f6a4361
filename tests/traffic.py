"""Collect shuffle metrics for a test's Spark jobs, isolated from other jobs in the session."""

import uuid
from collections.abc import Callable
from typing import NamedTuple


class ShuffleMetrics(NamedTuple):
    records: int
    size: int


def measure_shuffle[Result](
    spark, action: Callable[[], Result]
) -> tuple[Result, ShuffleMetrics]:
    """Run `action` and return its result along with the shuffle records and bytes it wrote."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return result, ShuffleMetrics(
        *map(
            sum,
            zip(
                *(
                    (stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
                    for stage in stages
                )
            ),
        )
    )
