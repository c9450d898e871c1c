"""Tests for table storage under retries and failures."""

from collections import Counter
from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.compare import collect_sorted_rows
from tillhouse.functions.clock import DayRange
from tillhouse.storage import keyed
from tillhouse.storage.appended import AppendOnlyDataset
from tillhouse.storage.files import Location
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.replaced import replace_days, replace_table
from tillhouse.storage.scratch import materialize, get_scratch_root

SCHEMA = "id int, name string"


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "table"))


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


def test_append_is_idempotent_for_replayed_batch(folder, frame):
    dataset = AppendOnlyDataset(folder, SCHEMA)
    assert collect_sorted_rows(dataset.read()) == []
    dataset.append(frame((1, "a")), 0)
    dataset.append(frame((2, "b")), 1)
    files = sorted(dataset.read().inputFiles())
    dataset.append(frame((2, "b")), 1)
    assert sorted(dataset.read().inputFiles()) == files
    assert collect_sorted_rows(dataset.read()) == [(1, "a"), (2, "b")]


def test_history_returns_only_earlier_batches_of_requested_partitions(folder, frame):
    dataset = AppendOnlyDataset(folder, "id int", "name string")
    dataset.append(frame((1, "a"), (2, "b")), 0)
    dataset.append(frame((3, "a")), 1)
    assert collect_sorted_rows(
        dataset.history(["a", "never written"], before_batch=1)
    ) == [(1, "a")]


def test_retry_of_interrupted_partitioned_append_commits_original_rows(
    folder, frame, monkeypatch
):
    dataset = AppendOnlyDataset(folder, "id int", "name string")
    original_move_to = Location.move_to

    def fail_on_second_partition(source, target):
        if "name=b" in target.path:
            raise OSError("connection lost")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(Location, "move_to", fail_on_second_partition)
        dataset.append(frame((1, "a"), (2, "b")), 0)
    dataset.append(frame((1, "b"), (2, "a")), 0)
    assert collect_sorted_rows(dataset.read()) == [(1, "a"), (2, "b")]
    assert collect_sorted_rows(dataset.partition("b").read()) == [(2,)]


def test_upserts_replace_by_key_across_snapshots(folder, frame):
    table = KeyedTable(folder, SCHEMA, ["id"], max_change_sets=2)
    expected = {}
    for version, ids in enumerate([(1, None), (1, 2), (2, None), (3,), (1,)]):
        table.upsert(frame(*((n, f"v{version}") for n in ids)))
        expected |= dict.fromkeys(ids, f"v{version}")
        assert Counter(collect_sorted_rows(table.read())) == Counter(expected.items())
    assert len(table.superseded()) == 3


def test_small_upserts_are_merged_without_rewriting_large_table(spark, folder, frame):
    table = KeyedTable(folder, SCHEMA, ["id"], max_change_sets=2)
    table.upsert(
        spark.range(20_000).selectExpr("int(id) AS id", "md5(string(id)) AS name")
    )
    for version in range(5):
        table.upsert(frame((version % 3, f"v{version}")))
    assert collect_sorted_rows(table.read().filter("id < 3")) == [
        (0, "v3"),
        (1, "v4"),
        (2, "v2"),
    ]
    assert table.read().count() == 20_000
    assert sum(name.endswith("full") for name in folder.names()) == 1


def test_writer_deletes_only_its_own_superseded_versions(folder, frame, monkeypatch):
    KeyedTable(folder, SCHEMA, ["id"]).upsert(frame((1, "a")))
    monkeypatch.setattr(keyed, "monotonic", count(step=4000).__next__)
    table = KeyedTable(folder, SCHEMA, ["id"], max_change_sets=0)
    for name in "bcde":
        table.upsert(frame((1, name)))
    versions = {int(name.partition("-")[0]) for name in folder.names()}
    assert {0, 3, 4} <= versions
    assert 1 not in versions
    assert collect_sorted_rows(table.read()) == [(1, "e")]


def test_upsert_is_atomic_and_readers_see_consistent_snapshot(folder, frame):
    table = KeyedTable(folder, SCHEMA, ["id"])
    table.upsert(frame((1, "old"), (2, "old")))
    snapshot_df = table.read()
    failing_col = when(col("id") == 2, raise_error("disk full")).otherwise("new")
    with pytest.raises(Exception, match="disk full"):
        table.upsert(frame((1, ""), (2, "")).withColumn("name", failing_col))
    assert collect_sorted_rows(table.read()) == [(1, "old"), (2, "old")]
    table.upsert(frame((1, "new"), (2, "new")))
    assert collect_sorted_rows(snapshot_df) == [(1, "old"), (2, "old")]
    assert collect_sorted_rows(table.read()) == [(1, "new"), (2, "new")]


def test_noop_upserts_write_no_new_version(folder, frame):
    table = KeyedTable(folder, SCHEMA, ["id"])
    table.upsert(frame((1, None)))
    versions = folder.names()
    table.upsert_changed(frame((1, None)))
    table.insert_missing(frame((1, "other")))
    assert folder.names() == versions


def test_replace_table_preserves_sibling_files(frame, tmp_path):
    sibling_file = tmp_path / "notes.txt"
    sibling_file.write_text("keep")
    replace_table(frame((1, "a")), str(tmp_path), "names")
    assert collect_sorted_rows(
        replace_table(frame((2, "b")), str(tmp_path), "names")
    ) == [(2, "b")]
    assert sibling_file.read_text() == "keep"


def test_replace_days_overwrites_only_partitions_in_range(spark, tmp_path):
    day1, day2 = date(2024, 2, 20), date(2024, 2, 21)

    def make_df(version):
        return spark.createDataFrame(
            [(day1, version), (day2, version)], "dt date, version int"
        )

    replace_days(make_df(1), str(tmp_path), "days")
    stored_df = replace_days(make_df(2), str(tmp_path), "days", DayRange(first=day2))
    assert collect_sorted_rows(stored_df) == [(day1, 1), (day2, 2)]
    assert Path(tmp_path, "days", "dt=2024-02-20").is_dir()


def test_materialize_writes_to_shared_scratch_directory(spark, frame):
    (file,) = materialize(frame((1, "a"))).inputFiles()
    assert get_scratch_root(spark).path.removeprefix("file:") in file


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
