"""Tests for reruns, backfills and incremental runs of the batch jobs."""

from datetime import date

import pytest

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.rows import DAY, HOUR, Inbox, change, header, line, ms, rule, view
from tillhouse.batch.changes import order_status_timeline
from tillhouse.batch.dimensions import (
    dim_table_definitions,
    dim_user_merge,
    sku_catalog_export,
)
from tillhouse.batch.orders import order_wide_backfill
from tillhouse.batch.stats import (
    product_stats_daily,
    product_stats_rebuild,
    visitor_stats_daily,
    visitor_stats_late_repair,
)
from tillhouse.definitions import definition
from tillhouse.functions.clock import DayRange
from tillhouse.reports.revenue import gmv_on_day
from tillhouse.streaming import chain
from tillhouse.streaming.runner import Mode, Run
from tillhouse.warehouse import Warehouse


@pytest.mark.parametrize(
    "job", [product_stats_daily, visitor_stats_daily, order_wide_backfill]
)
def test_single_day_rebuild_matches_full_rebuild(spark, odd_shop, job):
    day = date(2024, 2, 25)
    rebuilt_df = job(spark, odd_shop.path, days=DayRange(day, day))
    assert not rebuilt_df.isEmpty()
    expected_sql = f"SELECT * FROM ({definition(job.__name__)}) WHERE dt = '{day}'"
    assert_matches_sql(rebuilt_df, expected_sql, odd_shop.path)


@pytest.mark.parametrize(
    "job", [dim_user_merge, order_status_timeline, visitor_stats_late_repair]
)
def test_merge_rerun_writes_no_files(spark, odd_shop, tmp_path, job):
    job(spark, odd_shop.path, str(tmp_path))
    files_before = sorted(tmp_path.rglob("*"))
    rerun_df = job(spark, odd_shop.path, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == files_before
    assert_matches_sql(rerun_df, definition(job.__name__), odd_shop.path)


def test_timeline_merges_incremental_changes(spark, tmp_path):
    for seq, status in enumerate(["1001", "1002"]):
        input_dir = Inbox(spark, tmp_path / f"input-{seq}")
        order = {"id": "1", "order_status": status}
        input_dir.add(db_changes=[change(seq, "order_info", "u", order, at=seq)])
        timeline_df = order_status_timeline(spark, input_dir.path, str(tmp_path))
    assert collect_sorted_rows(timeline_df, "unpaid_ms", "paid_ms", "last_status") == [
        (ms(0), ms(1), "1002")
    ]


def test_rerun_repairs_finalized_window_with_late_data(spark, inbox, tmp_path):
    inbox.add(page_log=[view(1, 0), view(2, 11.999), view(3, 1), view(4, 12)])
    assert (
        collect_sorted_rows(visitor_stats_late_repair(spark, inbox.path, str(tmp_path)))
        == []
    )
    inbox.add(page_log=[view(5, 9.999, came_from="home")])
    repaired_df = visitor_stats_late_repair(spark, inbox.path, str(tmp_path))
    assert collect_sorted_rows(
        repaired_df, "on_time_ct", "late_ct", "pv_ct", "sv_ct"
    ) == [(2, 1, 3, 2)]


def test_creates_missing_dimension_tables_without_altering_existing(
    spark, inbox, tmp_path
):
    inbox.add(table_process=[rule(5, "t", "hbase", "old", "id,,name,id")])
    dim_table_definitions(spark, inbox.path, str(tmp_path))
    rules = [rule(1, "t", "hbase", "old", "x"), rule(6, "u", "hbase", "new", "a.b")]
    inbox.add(table_process=rules)
    dim_table_definitions(spark, inbox.path, str(tmp_path))
    store = Warehouse(spark, str(tmp_path)).dimensions
    assert store.table("old").dtypes == [("id", "string"), ("name", "string")]
    assert (store.table("new").columns, store.table("new").count()) == (["a.b"], 0)
    Warehouse(spark, str(tmp_path)).create_views()
    assert spark.sql("SELECT name FROM old").isEmpty()


def test_catalog_export_uses_camel_case_field_names(spark, odd_shop, tmp_path):
    sku_catalog_export(spark, odd_shop.path, str(tmp_path))
    fields = spark.read.json(str(tmp_path / "sku_catalog")).columns
    assert {"skuId", "tmName", "category3Name", "complete"} < set(fields)


def test_backfill_clears_partition_with_no_remaining_rows(spark, tmp_path):
    for day in (0, 1):
        input_dir = Inbox(spark, tmp_path / f"input-{day}")
        input_dir.add(
            order_info=[header(1, day * DAY)], order_detail=[line(1, 1, day * DAY)]
        )
        stored_df = order_wide_backfill(spark, input_dir.path, str(tmp_path))
    assert collect_sorted_rows(stored_df, "detail_id", "dt") == [(1, date(2024, 2, 21))]


@pytest.mark.usefixtures("few_state_stores")
def test_rebuild_includes_late_order_in_dashboard_gmv(spark, inbox, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    day = date(2024, 2, 20)
    inbox.add(
        order_info=[header(n, n * DAY) for n in range(2)],
        order_detail=[line(n, n, n * DAY) for n in range(2)],
    )
    jobs = ["wide_orders", "wide_payments", "product_stats"]
    config = Run(str(tmp_path), Mode.FLUSH)
    chain.run_jobs(jobs, inbox.shop, Warehouse(spark, warehouse_dir), config)
    inbox.add(
        order_info=[header(5, -HOUR)], order_detail=[line(5, 5, -HOUR, price="7.00")]
    )
    assert collect_sorted_rows(gmv_on_day(spark, warehouse_dir, [20240220]), "gmv") == [
        (10,)
    ]

    product_stats_rebuild(spark, inbox.path, warehouse_dir, DayRange(day, day))
    gmv_rows = collect_sorted_rows(
        gmv_on_day(spark, warehouse_dir, [20240220, 20240221]), "date_key", "gmv"
    )
    assert gmv_rows == [(20240220, 17), (20240221, 10)]
    (file,) = gmv_on_day(spark, warehouse_dir, [20240220]).inputFiles()
    assert "/product_stats/" in file and f"/dt={day}/" in file


@pytest.mark.usefixtures("few_state_stores")
def test_late_view_repair_updates_warehouse_idempotently(spark, inbox, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    warehouse = Warehouse(spark, str(warehouse_dir))
    inbox.add(page_log=[view(1, 0), view(2, DAY)])
    jobs = ["unique_visits", "jumps", "visitor_stats"]
    config = Run(str(tmp_path), Mode.FLUSH)
    chain.run_jobs(jobs, inbox.shop, warehouse, config)
    inbox.add(page_log=[view(3, 1, came_from="home")])

    visitor_stats_late_repair(spark, inbox.path, str(warehouse_dir))
    assert collect_sorted_rows(
        warehouse.visitor_stats.read(), "dt", "pv_ct", "uj_ct"
    ) == [
        (date(2024, 2, 20), 2, 0),
        (date(2024, 2, 21), 1, 1),
    ]
    assert list(warehouse.visitor_stats.revisions.current()) == ["dt=2024-02-20"]
    files_before = sorted(warehouse_dir.rglob("*"))
    visitor_stats_late_repair(spark, inbox.path, str(warehouse_dir))
    assert sorted(warehouse_dir.rglob("*")) == files_before
