"""Test that PageRank keeps its graph and scores on the executors."""

import pytest

from tests.metrics import executed_plans
from tillhouse.operators.graphs import page_rank


def test_page_rank_does_not_broadcast(spark):
    ring_df = spark.range(5).selectExpr(
        "id AS source", "(id + 1) % 5 AS target", "1 AS weight"
    )
    with executed_plans(spark) as plans:
        scores_df = page_rank(spark.range(5).toDF("node"), ring_df)
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
    assert dict(scores_df.collect()) == pytest.approx(dict.fromkeys(range(5), 0.2))
