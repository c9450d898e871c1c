"""Tests for streaming jobs as input arrives incrementally."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows
from tests.rows import (
    DAY,
    HOUR,
    change,
    header,
    line,
    log_line,
    ms,
    payment,
    rule,
    time_text,
    view,
)
from tillhouse.session import overriding
from tillhouse.sources.shop import Shop
from tillhouse.streaming import chain
from tillhouse.streaming.routing import start_routing
from tillhouse.streaming.runner import Mode, Run, StreamJob
from tillhouse.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("few_state_stores")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def feed(inbox, warehouse, tmp_path):
    """Return a function that adds input rows and restarts the given jobs to process them."""

    def add_input_and_run(*jobs, mode=Mode.CATCH_UP, options=None, **tables):
        inbox.add(**tables)
        config = Run(str(tmp_path / "checkpoints"), mode)
        chain.run_jobs(jobs, inbox.shop, warehouse, config, **options or {})

    return add_input_and_run


def test_device_is_flagged_new_at_most_once(feed, warehouse):
    def make_log_line(seq, is_new, **fields):
        return log_line(seq, {"common": {"mid": "m", "is_new": is_new}, **fields})

    # The third line is deliberately truncated.
    feed(
        "log_split",
        app_log=[
            make_log_line(1, "0"),
            make_log_line(2, "1", start={"x": 1}),
            log_line(3, '{"co'),
        ],
    )
    feed("log_split", app_log=[make_log_line(4, "1", start={})])
    assert collect_sorted_rows(warehouse.starts.read(), "seq", "is_new") == [(2, "1")]
    assert collect_sorted_rows(warehouse.pages.read(), "seq", "is_new") == [
        (1, "0"),
        (4, "0"),
    ]
    assert collect_sorted_rows(warehouse.dirty_lines.read()) == [
        (3, "not_object", '{"co')
    ]


def test_visits_are_deduplicated_per_day_and_dropped_past_retention(feed, warehouse):
    feed("unique_visits", page_log=[view(1, 60), view(2, 0), view(3, DAY)])
    feed(
        "unique_visits",
        page_log=[view(4, -60), view(5, 0, mid="late"), view(6, 5 * DAY)],
    )
    feed("unique_visits", page_log=[view(7, 5 * DAY)])
    feed("unique_visits", page_log=[view(8, 0)])
    assert collect_sorted_rows(warehouse.unique_visits.read(), "seq") == [
        (1,),
        (3,),
        (5,),
        (6,),
    ]


def test_pending_entry_views_survive_restart(feed, warehouse):
    feed("jumps", page_log=[view(n, 9, mid=mid) for n, mid in enumerate("abcd")])
    assert collect_sorted_rows(warehouse.jumps.read(), "seq") == []
    next_views = [
        view(4, 18.999, mid="a", came_from="home"),
        view(5, 19, mid="b", came_from="home"),
        view(6, 14, mid="c"),
        view(7, 14, mid="c", came_from="home"),
        view(8, 40, mid="e"),
    ]
    feed("jumps", page_log=next_views)
    expected = [(1, "timeout"), (2, "next_entry"), (3, "timeout")]
    assert collect_sorted_rows(warehouse.jumps.read(), "seq", "reason") == expected
    feed("jumps", mode=Mode.FLUSH)
    assert collect_sorted_rows(warehouse.jumps.read(), "seq", "reason") == [
        *expected,
        (8, "timeout"),
    ]


def test_window_is_emitted_once_and_job_resumes_after_flush(feed, warehouse, caplog):
    def read_counts():
        return collect_sorted_rows(warehouse.keyword_stats.read(), "stt", "ct")

    feed(
        "keyword_stats",
        page_log=[view(1, 0, search="tea"), view(2, 11.9, search="tea")],
    )
    assert read_counts() == []
    feed(
        "keyword_stats",
        page_log=[view(3, 9.999, search="TEA"), view(4, 12, search="tea")],
    )
    assert read_counts() == [(time_text(0), 2)]
    feed("keyword_stats", mode=Mode.FLUSH, page_log=[view(5, 5, search="tea")])
    assert read_counts() == [(time_text(0), 2), (time_text(10), 2)]
    assert "keyword_stats dropped 1 " in caplog.text
    feed("keyword_stats", mode=Mode.FLUSH, page_log=[view(6, 30, search="tea")])
    assert read_counts() == [(time_text(0), 2), (time_text(10), 2), (time_text(30), 1)]


def test_interrupted_flush_completes_on_rerun(feed, warehouse, monkeypatch):
    original_settings = StreamJob._settings
    skip_final_batch = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    with monkeypatch.context() as patch:
        patch.setattr(
            StreamJob,
            "_settings",
            lambda job: original_settings(job) | skip_final_batch,
        )
        feed("keyword_stats", mode=Mode.FLUSH, page_log=[view(1, 0, search="tea")])
    assert collect_sorted_rows(warehouse.keyword_stats.read(), "keyword") == []
    feed("keyword_stats", mode=Mode.FLUSH)
    assert collect_sorted_rows(warehouse.keyword_stats.read(), "keyword") == [("tea",)]


def test_visitor_windows_wait_for_upstream_jumps_job(feed, warehouse):
    jobs = ("unique_visits", "jumps", "visitor_stats")
    feed(*jobs, page_log=[view(1, 0, mid="a"), view(2, 15, mid="b")])
    feed(*jobs, page_log=[view(3, 60, mid="c")])
    stored = collect_sorted_rows(
        warehouse.visitor_stats.read(), "stt", "uv_ct", "pv_ct", "sv_ct", "uj_ct"
    )
    assert stored == [(time_text(0), 1, 1, 1, 1)]


def test_late_view_merges_two_sessions(feed, warehouse):
    options = {"lateness": timedelta(hours=2)}
    feed(
        "sessions",
        options=options,
        page_log=[view(1, 0), view(2, HOUR), view(3, 5400.001)],
    )
    feed("sessions", options=options, mode=Mode.FLUSH, page_log=[view(4, 1800)])
    sessions = collect_sorted_rows(warehouse.sessions.read(), "start_ts", "pv_ct")
    assert sessions == [(ms(0), 3), (ms(5400.001), 1)]


def test_cdc_from_newest_skips_only_records_before_first_start(feed, warehouse):
    options = {"start_at": "newest"}
    feed(
        "change_capture",
        options=options,
        db_changes=[change(1, "t", after={"id": "1"})],
    )
    feed(
        "change_capture",
        options=options,
        db_changes=[change(2, "t", after={"id": None})],
    )
    ((message,),) = collect_sorted_rows(warehouse.change_messages.read(), "message")
    images = {"before": {}, "after": {"id": None}}
    assert json.loads(message) == {
        "database": "shop",
        "tableName": "t",
        **images,
        "type": "insert",
    }


def test_running_router_picks_up_new_rules_and_columns(inbox, warehouse, tmp_path):
    inbox.add(table_process=[rule(1, "user", "hbase", "users", "id,name,note")])
    config = Run(
        str(tmp_path / "checkpoints"), Mode.LIVE, interval=timedelta(milliseconds=100)
    )
    query = start_routing(inbox.shop, warehouse, config)
    try:
        user = {"id": "1", "name": "Ada", "note": "x", "vip": "no"}
        inbox.add(
            db_changes=[
                change(1, "user", after=user),
                change(2, "cart", after={"id": "1"}),
            ]
        )
        query.processAllAvailable()
        new_rules = [
            rule(2, "cart", "kafka", "carts", "id, sku"),
            rule(3, "user", "hbase", "users", "id,note,vip", on="update"),
        ]
        user_update = change(
            3, "user", "u", {"id": "1", "name": "Bo", "note": None, "vip": "yes"}
        )
        cart_insert = change(4, "cart", after={"id": "2", "sku": "7"})
        inbox.add(table_process=new_rules, db_changes=[user_update, cart_insert])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.unrouted.read(), "seq", "reason") == [
        (2, "no_rule")
    ]
    assert warehouse.routed.partition("carts").read().first().payload == {"id": "2"}
    stored = warehouse.dimensions.table("users").first().asDict()
    assert stored == {"id": "1", "name": "Ada", "note": None, "vip": "yes"}


def test_late_change_is_routed_by_rule_as_of_event_time(feed, warehouse):
    feed("timed_routing", table_process=[rule(1, "t", "kafka", "old", "id", at=0)])
    feed("timed_routing", table_process=[rule(2, "t", "kafka", "new", "id", at=10)])
    changes = [
        change(seq, "t", after={"id": "1"}, at=offset)
        for seq, offset in enumerate([10, 9.999, -1])
    ]
    feed("timed_routing", db_changes=changes)
    assert collect_sorted_rows(warehouse.routed.read(), "seq", "sink_table") == [
        (0, "new"),
        (1, "old"),
    ]
    assert collect_sorted_rows(warehouse.unrouted.read(), "seq", "reason") == [
        (2, "no_rule")
    ]


def test_running_order_job_picks_up_dimension_updates(feed, inbox, warehouse, tmp_path):
    start_job, _ = chain.JOBS["wide_orders"]
    shop = chain.with_upstream_outputs(["dimension_upsert"], inbox.shop, warehouse)
    config = Run(
        str(tmp_path / "checkpoints"), Mode.LIVE, interval=timedelta(milliseconds=100)
    )
    inbox.add(
        table_process=[rule(1, "sku_info", "hbase", "dim_sku_info", "id,sku_name")]
    )
    query = start_job(shop, warehouse, config)
    try:
        for n, name in enumerate(["first name", "second name"]):
            sku_change = change(n, "sku_info", after={"id": "1", "sku_name": name})
            feed("dimension_upsert", db_changes=[sku_change])
            inbox.add(order_info=[header(n, n)], order_detail=[line(n, n, n)])
            query.processAllAvailable()
    finally:
        query.stop()
    names = collect_sorted_rows(warehouse.wide_orders.read(), "order_id", "sku_name")
    assert names == [(0, "first name"), (1, "second name")]


def test_wide_orders_are_enriched_from_all_six_routed_dimensions(feed, warehouse):
    time_fields = {"create_time": time_text(0)}
    rows = {
        "user_info": {"id": "1", "gender": "F", "birthday": "2000-01-01"},
        "base_province": {"id": "2", "name": "North"},
        "sku_info": dict(
            id="3", sku_name="Tea", spu_id="4", tm_id="5", category3_id="6"
        ),
        "spu_info": {"id": "4", "spu_name": "Teas"},
        "base_trademark": {"id": "5", "tm_name": "Leaf"},
        "base_category3": {"id": "6", "name": "Drinks"},
    }
    sinks = {table: ("hbase", f"dim_{table}") for table in rows}
    rows["order_info"] = {"id": "7", "user_id": "1", "province_id": "2", **time_fields}
    rows["order_detail"] = {"id": "8", "order_id": "7", "sku_id": "3", **time_fields}
    rules, changes = [], []
    for seq, (table, row) in enumerate(rows.items()):
        rules.append(
            rule(
                seq, table, *sinks.get(table, ("kafka", f"dwd_{table}")), ",".join(row)
            )
        )
        changes.append(change(seq, table, after=row))
    feed("routing", "wide_orders", table_process=rules, db_changes=changes)
    dim_columns = (
        "user_age",
        "province_name",
        "sku_name",
        "spu_name",
        "tm_name",
        "category3_name",
    )
    expected = (24, "North", "Tea", "Teas", "Leaf", "Drinks")
    assert collect_sorted_rows(warehouse.wide_orders.read(), *dim_columns) == [expected]


def test_large_dimensions_are_pruned_to_micro_batch_keys(spark, inbox):
    inbox.add(
        dim_sku_info=[{"id": n, "spu_id": n + 1} for n in range(20_000)],
        dim_spu_info=[{"id": n, "spu_name": str(n)} for n in range(20_000)],
    )
    batch_df = spark.createDataFrame([(7,), (7,), (None,), (-1,)], "sku_id bigint")
    with (
        overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}),
        inbox.shop.dimensions.cut_to(batch_df) as dimensions,
    ):
        assert collect_sorted_rows(dimensions.skus(), "sku_id") == [(7,)]
        assert collect_sorted_rows(dimensions.spus()) == [(8, "8")]


def test_interval_joins_enforce_bounds_and_keep_state_across_restart(feed, warehouse):
    jobs = ("wide_orders", "wide_payments")
    order = header(1, 0, user_id=5, total_amount=Decimal(10))
    feed(*jobs, order_info=[order], order_detail=[line(1, 1, -6), line(2, 1, -5)])
    payments = [
        payment(offset, 1, offset, total_amount=Decimal(9))
        for offset in (-1, 0, 900, 901)
    ]
    feed(*jobs, order_detail=[line(3, 1, 5), line(4, 1, 6)], payment_info=payments)
    order_rows = collect_sorted_rows(
        warehouse.wide_orders.read(), "detail_id", "create_hour"
    )
    assert order_rows == [(2, "12"), (3, "12")]
    columns = ("payment_id", "detail_id", "user_id", "total_amount")
    payment_rows = collect_sorted_rows(warehouse.wide_payments.read(), *columns)
    assert payment_rows == [
        (offset, detail_id, None, 9) for offset in (0, 900) for detail_id in (2, 3)
    ]


def test_order_is_reported_unpaid_only_after_deadline(feed, warehouse):
    feed(
        "unpaid_orders",
        order_info=[header(1, 0), header(2, 0)],
        payment_info=[payment(1, 9, 60)],
    )
    assert collect_sorted_rows(warehouse.unpaid_orders.read(), "order_id") == []
    payments = [payment(2, 2, 900), payment(3, 1, 901), payment(4, 9, 1000)]
    feed(
        "unpaid_orders",
        order_info=[header(1, 0), header(3, 1000)],
        payment_info=payments,
    )
    assert collect_sorted_rows(
        warehouse.unpaid_orders.read(), "order_id", "deadline"
    ) == [(1, time_text(900))]


def test_salting_heavily_duplicated_rows_preserves_join_results(feed, warehouse):
    feed(
        "wide_orders",
        "wide_payments",
        "unpaid_orders",
        mode=Mode.FLUSH,
        order_info=[header(1, 0), header(2, 0)] * 20,
        order_detail=[line(1, 1, 0)] * 30,
        payment_info=[payment(1, 1, 901), payment(2, 2, 901)] * 40
        + [payment(3, 1, 60)],
    )
    assert warehouse.wide_orders.read().count() == 20 * 30
    assert warehouse.wide_payments.read().count() == 20 * 30
    assert collect_sorted_rows(warehouse.unpaid_orders.read(), "order_id") == [(2,)]


def test_join_state_is_evicted_once_no_match_can_arrive(spark, feed, tmp_path):
    for n in range(3):
        feed(
            "wide_orders",
            order_info=[header(n, n * HOUR)],
            order_detail=[line(n, n, n * HOUR)],
        )
    for side, id_column in (("left", "order_id"), ("right", "detail_id")):
        reader = spark.read.format("statestore").option("joinSide", side)
        state_df = reader.load(str(tmp_path / "checkpoints" / "wide_orders" / "query"))
        assert set(collect_sorted_rows(state_df, f"value.{id_column}")) == {(1,), (2,)}


def test_late_order_updates_hourly_and_cumulative_gmv(feed, warehouse):
    def read_hourly_gmv():
        return collect_sorted_rows(
            warehouse.hourly_gmv.read(), "hour_of_day", "gmv", "order_ct", "day_gmv"
        )

    orders = [header(1, 0), header(2, 2 * HOUR)]
    feed(
        "running_gmv",
        order_info=orders,
        order_detail=[line(1, 1, 0), line(2, 2, 2 * HOUR)],
    )
    assert read_hourly_gmv() == [(12, 10, 1, 10), (14, 10, 1, 20)]
    feed(
        "running_gmv",
        order_info=[header(3, 0)],
        order_detail=[line(3, 1, 0), line(4, 3, 0)],
    )
    assert read_hourly_gmv() == [(12, 30, 2, 30), (14, 10, 1, 40)]


def test_order_line_uses_price_as_of_start_of_day(feed, warehouse):
    def make_price_update(seq, offset, price):
        return change(seq, "sku_info", "u", {"id": "1", "price": price}, at=offset)

    snapshot = [{"id": 1, "price": Decimal(1)}]
    feed(
        "priced_lines", dim_sku_info=snapshot, db_changes=[make_price_update(1, 0, "2")]
    )
    feed(
        "priced_lines",
        db_changes=[make_price_update(2, DAY, "3")],
        order_detail=[line(1, 1, DAY + HOUR)],
    )
    lines = [line(2, 1, 2 * DAY), line(3, 1, HOUR), line(1, 1, DAY + HOUR)]
    feed("priced_lines", order_detail=lines)
    assert collect_sorted_rows(warehouse.priced_lines.read(), "detail_id", "price") == [
        (1, 2),
        (2, 3),
        (3, 1),
    ]


def test_stale_change_does_not_overwrite_tombstone(feed, warehouse):
    feed("mirror", db_changes=[change(2, "t", "d", before={"id": "1"})])
    feed("mirror", db_changes=[change(1, "t", after={"id": "1"})])
    assert collect_sorted_rows(warehouse.mirrored(), "pk") == []
    assert collect_sorted_rows(warehouse.mirror.read(), "last_seq", "deleted") == [
        (2, True)
    ]
    newer_update = change(3, "t", "u", {"id": "1", "new": None})
    feed("mirror", db_changes=[newer_update, change(4, "other", after={"id": "1"})])
    assert collect_sorted_rows(warehouse.mirrored("t"), "attrs") == [
        ({"id": "1", "new": None},)
    ]


def test_rejects_new_checkpoint_for_non_empty_output(feed, inbox, warehouse, tmp_path):
    feed("log_intake", app_log=[log_line(1, "text")])
    with pytest.raises(FileExistsError, match="raw_log"):
        chain.run_jobs(
            ["log_intake"], inbox.shop, warehouse, Run(str(tmp_path / "elsewhere"))
        )


def test_jobs_respect_state_store_provider_and_preserve_session_conf(spark, feed):
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with overriding(
        spark, {"spark.sql.streaming.stateStore.providerClass": hdfs_provider}
    ):
        original_conf = spark.conf.getAll
        feed("wide_orders", order_info=[header(1, 0)], order_detail=[line(1, 1, 0)])
        assert spark.conf.getAll == original_conf


def test_max_files_splits_backlog_into_micro_batches(inbox, warehouse, tmp_path):
    for seq in range(2):
        inbox.add(app_log=[log_line(seq, "text")])
    chain.run_jobs(
        ["log_intake"], inbox.shop, warehouse, Run(str(tmp_path / "c"), max_files=1)
    )
    assert (
        len({file.split("/")[-2] for file in warehouse.raw_log.read().inputFiles()})
        == 2
    )


@pytest.mark.parametrize(
    ("jobs", "options", "complaint"),
    [
        (["nothing"], {}, "unknown jobs"),
        (["mirror"], {"lateness": timedelta(0)}, "has the options"),
        (["routing", "timed_routing"], {}, "only one of"),
        (["table_capture"], {"table": "orders"}, "database.table"),
    ],
)
def test_rejects_invalid_jobs_and_options(feed, jobs, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        feed(*jobs, options=options)


def test_rejects_flush_without_upstream_jobs(feed):
    with pytest.raises(ValueError, match="'jumps'. must run before"):
        feed("unique_visits", "visitor_stats", mode=Mode.FLUSH)


def test_each_captured_table_has_separate_output(feed, warehouse):
    changes = [change(1, "a", after={"id": "1"}), change(2, "b", after={"id": "1"})]
    feed("table_capture", options={"table": "shop.a"}, db_changes=changes)
    feed("table_capture", options={"table": "shop.b"})
    assert collect_sorted_rows(warehouse.followed("shop.a").read(), "seq") == [(1,)]
    assert collect_sorted_rows(warehouse.followed("shop.b").read(), "seq") == [(2,)]


def test_rejects_restart_with_different_database_or_time_zone(
    feed, inbox, warehouse, tmp_path
):
    feed("change_capture")
    with pytest.raises(ValueError, match="database 'shop', not 'other'"):
        feed("change_capture", options={"database": "other"})
    paris_shop = Shop.open(inbox.shop.spark, inbox.path, "Europe/Paris")
    with pytest.raises(ValueError, match="zone '.08:00', not 'Europe/Paris'"):
        chain.run_jobs(
            ["change_capture"],
            paris_shop,
            warehouse,
            Run(str(tmp_path / "checkpoints")),
        )


def test_hot_order_key_is_salted_after_empty_first_run(spark, feed, tmp_path):
    feed("wide_orders", "unpaid_orders")
    feed(
        "wide_orders",
        "unpaid_orders",
        order_info=[header(1, 0)],
        order_detail=[line(n, 1, 0) for n in range(200)],
        payment_info=[payment(n, 1, 60) for n in range(200)],
    )
    for job in ("wide_orders", "unpaid_orders"):
        reader = spark.read.format("statestore").option("joinSide", "right")
        state_df = reader.load(str(tmp_path / "checkpoints" / job / "query"))
        assert state_df.groupBy("key").count().agg({"count": "max"}).first()[0] < 100
