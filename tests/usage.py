"""Helpers for collecting Spark stage metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    shuffled_rows: int
    shuffled_bytes: int
    written_rows: int
    memory: int
    read_rows: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run by any thread during the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        # In a long session, Spark evicts skipped stages from the status store first, even recent ones.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id) is None:
            continue
        attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
        if num_tasks := attempt.numCompleteTasks():
            shuffle_metrics = attempt.shuffleWriteRecords(), attempt.shuffleWriteBytes()
            stages.append(
                StageMetrics(
                    num_tasks,
                    *shuffle_metrics,
                    attempt.outputRecords(),
                    attempt.peakExecutionMemory(),
                    attempt.inputRecords(),
                )
            )
