"""Test that date partitions are written without buffering a task's rows in memory."""

from datetime import date

from tests.metrics import executed_plans
from tillhouse.session import overriding, shared_default
from tillhouse.storage.appended import AppendOnlyDataset
from tillhouse.storage.compaction import compact
from tillhouse.storage.files import Location


def test_partitions_are_appended_and_compacted_without_sorting(spark, tmp_path):
    dataset = AppendOnlyDataset(Location(spark, tmp_path), "id bigint", "dt date")
    df = spark.range(600).selectExpr("id", "DATE '2024-02-01' + int(id % 6) AS dt")
    with executed_plans(spark) as plans:
        dataset.append(df, 0)
        compact(dataset, date(2024, 3, 1))
    assert plans and not any(") Sort" in plan for plan in plans)
    assert sorted(dataset.read().collect()) == df.collect()
    task_ids = [
        file.name.split("-")[1] for file in tmp_path.glob("_revised/*/dt=*/part-*")
    ]
    assert len(task_ids) == len(set(task_ids)) == 6


def test_task_can_write_more_partitions_than_max_open_files(spark, tmp_path):
    dataset = AppendOnlyDataset(Location(spark, tmp_path), "id bigint", "dt date")
    df = spark.range(0, 400, 1, 1).selectExpr(
        "id", "DATE '2024-02-01' + int(id % 40) AS dt"
    )
    dataset.append(df, 0)
    assert sorted(dataset.read().collect()) == df.collect()


def test_shared_default_stays_set_until_last_context_exits(spark):
    key = "spark.tillhouse.example"
    first_context = shared_default(spark, key, "1")
    first_context.__enter__()
    with shared_default(spark, key, "1"):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "1"
    assert spark.conf.get(key, None) is None
    with overriding(spark, {key: "2"}), shared_default(spark, key, "1"):
        assert spark.conf.get(key) == "2"
