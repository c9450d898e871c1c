"""Jobs avoid unnecessary and repeated topic scans. All messages are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import udf
from tests.metrics import executed_plans
from tests.rows import ms, view
from tillhouse.session import overriding
from tillhouse.streaming.chain import with_upstream_outputs
from tillhouse.streaming.runner import Mode, Run, StreamJob
from tillhouse.streaming.visits import project_page_views

# Synthetic test values, some deliberately malformed.
VALUES = """
    7 "7" -0 7.5 100.0 2.10 "2.10" 1e3 1e999 1234567890123456.78 "1234567890123456.78" 0.005 "19,90"
    99999999999999999999 true null "" "x" "{" "名" [] [1,"a"] {} {"z":1,"a":2} 'a' NaN
    "open""".split()
TEXTS = [
    None,
    "",
    " ",
    "null",
    "7",
    "[]",
    '[{"id":1}]',
    '{"id":1} x',
    '{"_irregular":"","id":1}',
]


def test_flush_rescans_shared_input_only_after_new_data(spark, inbox, tmp_path):
    config = Run(str(tmp_path / "checkpoints"), Mode.FLUSH)

    def flush(job_name):
        with executed_plans(spark) as plans:
            StreamJob(spark, config, job_name).flush_after(
                [project_page_views(inbox.shop)], timedelta(0)
            )
        (marker_file,) = (tmp_path / "checkpoints" / job_name / "flushes").glob(
            "[0-9]*"
        )
        return int(marker_file.read_text()), len(plans)

    inbox.add(page_log=[view(1, 5)])
    assert [flush("first"), flush("second")] == [(ms(6), 1), (ms(6), 0)]
    inbox.add(page_log=[view(2, 50)])
    assert flush("third") == (ms(51), 1)


def test_pruned_dimensions_do_not_recompute_empty_batch(spark, inbox):
    inbox.add(
        dim_sku_info=[{"id": n, "sku_name": str(n), "spu_id": n} for n in range(5000)]
    )
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def is_released(_sku_id):
        udf_calls.add(1)
        return False

    batch_df = spark.range(10).toDF("sku_id").filter(is_released("sku_id"))
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        with inbox.shop.dimensions.cut_to(batch_df) as dimensions:
            skus_df = dimensions.skus()
        assert skus_df.collect() == []
    assert udf_calls.value == 10
