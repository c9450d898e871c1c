"""Tests for compaction, serving, quarantine replay and seeding across restarts and reruns."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import array, col, lit

from tests.compare import collect_sorted_rows
from tests.rows import change, rule
from tillhouse.sources.seeding import seed_dimensions
from tillhouse.storage import compaction
from tillhouse.storage.appended import AppendOnlyDataset
from tillhouse.storage.compaction import compact
from tillhouse.storage.files import Location
from tillhouse.streaming import chain
from tillhouse.streaming.publishing import start_publishing
from tillhouse.streaming.quarantine import replay_quarantine, read_pending_changes
from tillhouse.streaming.runner import Run
from tillhouse.streaming.serving import (
    FileUpsertSink,
    publish_upserts,
    get_serving_tables,
)
from tillhouse.warehouse import Warehouse

OPEN_DAY = date(2024, 2, 21)
CLOSED_DAY = OPEN_DAY - timedelta(days=1)


@pytest.fixture
def root(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def fail(*_arguments):
    raise OSError("connection lost")


def upsert_user(spark, warehouse, seq, **row):
    schema = "seq bigint, sink_table string, sink_pk string, payload map<string,string>"
    warehouse.dimensions.upsert(
        spark.createDataFrame([(seq, "dim_user_info", "id", row)], schema)
    )


def test_compaction_is_transparent_to_batch_and_streaming_readers(spark, root):
    dataset = AppendOnlyDataset(root / "data", "id bigint", "dt date")
    published = []
    days = array(lit(CLOSED_DAY), lit(OPEN_DAY), lit(None))

    def append_and_compact(batch_id):
        ids_df = spark.range(6 * batch_id, 6 * batch_id + 6, numPartitions=2)
        dataset.append(
            ids_df.withColumn("dt", days[(col("id") % 3).cast("int")]), batch_id
        )
        rows_before = collect_sorted_rows(dataset.read())
        assert compact(dataset, OPEN_DAY) == [f"dt={CLOSED_DAY}"]
        assert collect_sorted_rows(dataset.read()) == rows_before
        config = Run((root / "checkpoints").path)
        query = start_publishing(
            dataset,
            lambda df: published.extend(collect_sorted_rows(df)),
            config,
            "test",
        )
        query.awaitTermination()

    for batch_id in range(2):
        append_and_compact(batch_id)
    assert compact(dataset, OPEN_DAY) == []
    assert sorted(published) == [(n,) for n in range(12)]
    assert [
        len(dataset.read([day]).inputFiles()) for day in (CLOSED_DAY, OPEN_DAY)
    ] == [1, 4]
    assert collect_sorted_rows(dataset.history([CLOSED_DAY], before_batch=1), "id") == [
        (0,),
        (3,),
    ]
    assert len(dataset.superseded()) == 3


def test_compaction_validates_output_and_respects_target_file_size(
    spark, root, monkeypatch
):
    dataset = AppendOnlyDataset(root / "data", "id bigint, tags map<string,string>")
    input_df = spark.range(3000, numPartitions=30).selectExpr(
        "id", "map('k', md5(string(id))) tags"
    )
    dataset.append(input_df, 0)
    original_write = compaction._write_few_files
    with monkeypatch.context() as patch, pytest.raises(OSError, match="other rows"):
        patch.setattr(
            compaction,
            "_write_few_files",
            lambda target, df, *args: original_write(target, df.limit(9), *args),
        )
        compact(dataset, OPEN_DAY)
    assert len(dataset.read().inputFiles()) == 30
    compact(dataset, OPEN_DAY, file_bytes=40_000)
    assert (
        1
        < len(dataset.read().inputFiles())
        <= dataset.revisions.location.size() // 40_000 + 1
    )
    assert dataset.read().count() == 3000


def test_publishes_only_new_and_changed_rows_even_after_failure(
    spark, warehouse, root, monkeypatch
):
    sink = FileUpsertSink(root / "served")

    def publish():
        publish_upserts(get_serving_tables(warehouse).values(), sink, root / "restart")

    upsert_user(spark, warehouse, 1, id="1", name='A "名"\\', note=None)
    upsert_user(spark, warehouse, 2, id="2", name="")
    publish()
    upsert_user(spark, warehouse, 3, id="2", vip="yes")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(sink, "send", fail)
        publish()
    upsert_user(spark, warehouse, 4, id="1", note=None)
    publish()
    publish()
    assert collect_sorted_rows(sink.upserts(), "row_key", "version") == [
        ("1", 1),
        ("2", 1),
        ("2", 2),
    ]
    assert dict(sink.current_rows().select("row_key", "fields").collect()) == {
        "1": {"id": "1", "name": 'A "名"\\', "note": None},
        "2": {"id": "2", "name": "", "vip": "yes"},
    }
    assert "table-hourly_gmv" in (root / "served").names()


def test_quarantined_changes_replay_exactly_once_when_rule_arrives(
    inbox, warehouse, root, monkeypatch
):
    changes = [
        change(1, "user", after={"id": "1", "name": "old", "town": "Ayr"}),
        change(2, "user", "u", {"id": "1", "name": "new"}),
        change(3, "cart", after={"id": "7"}),
        change(4, "other", after={"id": "8"}),
        change(5, "cart", "d", before={"id": "7"}),
    ]
    update_rule = rule(1, "user", "hbase", "users", "id,name", on="update")
    inbox.add(table_process=[update_rule], db_changes=changes)
    chain.run_jobs(["routing"], inbox.shop, warehouse, Run((root / "checkpoints").path))
    insert_rule = rule(2, "user", "hbase", "users", "id,name,town")
    inbox.add(table_process=[insert_rule, rule(3, "cart", "kafka", "carts", "id")])
    rules_df = inbox.shop.table_process.read()
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(warehouse.routed, "append", fail)
        replay_quarantine(warehouse, rules_df)
    for _ in range(2):
        replay_quarantine(warehouse, rules_df)
        assert collect_sorted_rows(warehouse.routed.read(), "seq") == [(1,), (2,), (3,)]
    assert collect_sorted_rows(warehouse.dimensions.table("users")) == [
        ("1", "new", "Ayr")
    ]
    assert collect_sorted_rows(read_pending_changes(warehouse), "seq") == [(4,)]


def test_reseeding_does_not_overwrite_upserts(spark, inbox, warehouse):
    inbox.add(
        dim_user_info=[
            {"id": 1, "gender": "F", "user_level": "2"},
            {"id": 2, "gender": "M"},
        ]
    )
    seed_dimensions(spark, inbox.path, warehouse.dimensions)
    upsert_user(spark, warehouse, -5, id="1", gender=None)
    seed_dimensions(spark, inbox.path, warehouse.dimensions)
    users = collect_sorted_rows(
        warehouse.dimensions.table("dim_user_info"), "id", "gender", "user_level"
    )
    assert users == [("1", None, "2"), ("2", "M", None)]
