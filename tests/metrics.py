"""Capture the query plans that Spark executes within a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of the block's queries."""

    def get_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
        )
        return [recent.apply(index) for index in range(recent.size())]

    plans = []
    last_id = max((e.executionId() for e in get_executions()), default=-1)
    yield plans
    plans += [
        e.physicalPlanDescription()
        for e in get_executions()
        if e.executionId() > last_id
    ]
