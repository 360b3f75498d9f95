"""Helpers for capturing stage metrics (shuffle, I/O, memory) and physical plans from a Spark session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LINES = 4000


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the stages run inside the block."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    stages = []

    def get_last_job_id() -> int:
        context.listenerBus().waitUntilEmpty()
        jobs = context.statusStore().jobsList(None)
        return -1 if jobs.isEmpty() else jobs.head().jobId()

    previous_job_id = get_last_job_id()
    yield stages
    stage_ids = {
        stage_id
        for job_id in range(previous_job_id + 1, get_last_job_id() + 1)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages.extend(
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of the block's queries and writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    previous_execution_id = get_last_execution_id()
    yield plans
    executions = map(
        status_store.execution,
        range(previous_execution_id + 1, get_last_execution_id() + 1),
    )
    plans.extend(
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )


def count_large_shuffles(stages: list, min_rows: int = LINES // 2) -> int:
    """Count the stages that wrote at least `min_rows` shuffle records."""
    assert stages
    return sum(stage.shuffleWriteRecords() >= min_rows for stage in stages)
