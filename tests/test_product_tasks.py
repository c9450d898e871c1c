"""Test that product stats scale aggregation tasks with input size and are written unsorted."""

import re

import pytest

from tests.metrics import executed_plans
from tests.rows import DAY, view
from tillhouse.batch.stats import product_stats_rebuild
from tillhouse.plans.product_stats import ROWS_PER_TASK_SETTING
from tillhouse.session import overriding
from tillhouse.streaming.replays import product_stats_stream


@pytest.mark.parametrize("job", [product_stats_stream, product_stats_rebuild])
def test_product_stats_parallelism_scales_with_input_size(
    spark, few_state_stores, inbox, job
):
    num_tasks = spark.sparkContext.defaultParallelism + 5
    history = [view(n, 0, sku=n // 2) for n in range(10 * num_tasks - 2)]
    inbox.add(page_log=[*history, view(-1, DAY, sku=1), view(-2, DAY, sku=1)])
    with overriding(spark, {ROWS_PER_TASK_SETTING: "10"}), executed_plans(
        spark
    ) as plans:
        stats_df = job(spark, inbox.path)
    assert [row.click_ct for row in stats_df.collect()] == [2] * 5 * num_tasks
    shuffle_pattern = rf"hashpartitioning\(window#\d+, sku_id#\d+L, {num_tasks}\)"
    (aggregation_plan,) = (plan for plan in plans if re.search(shuffle_pattern, plan))
    assert not re.search(r"\[dt#\d+ ASC", aggregation_plan)
