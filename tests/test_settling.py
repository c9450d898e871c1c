"""Incremental runs match a full recomputation, regardless of late-arriving data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import substring

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.rows import (
    DAY,
    HOUR,
    Inbox,
    change,
    header,
    line,
    log_line,
    ms,
    payment,
    rule,
    view,
)
from tillhouse.catalog import queries
from tillhouse.definitions import definition
from tillhouse.streaming import chain
from tillhouse.streaming.replays import order_wide_stream, province_stats_stream
from tillhouse.streaming.runner import Mode, Run
from tillhouse.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("few_state_stores")

MIDNIGHT = 12 * HOUR

# Batches after the first contain rows in closed windows, rows that invalidate a bounce (jump),
# rows that are hours or days late, and join matches that cross midnight.
INPUT_BATCHES = [
    {
        "page_log": [view(1, -DAY), view(2, 0, "a"), view(3, 60, "b", sku=1)],
        "order_info": [header(1, 60, province_id=1), header(2, -DAY)],
        "order_detail": [line(1, 1, 60)],
    },
    {
        "page_log": [
            view(4, 61, "c", sku=1),
            view(5, 65, "d"),
            view(6, MIDNIGHT - 1, "e"),
        ],
        "order_info": [header(3, -1800), header(4, MIDNIGHT - 1)],
        "order_detail": [line(2, 1, 61), line(3, 3, -1800)],
    },
    {
        "page_log": [
            view(7, MIDNIGHT + 2, "e", came_from="home"),
            view(8, 3 * DAY, "a"),
        ],
        "order_detail": [line(4, 4, MIDNIGHT + 3)],
        "payment_info": [payment(1, 4, MIDNIGHT + 800)],
    },
    {
        "page_log": [
            view(9, 5, "a", came_from="home"),
            view(10, -5 * HOUR, "f", sku=2),
        ],
        "order_detail": [line(5, 2, -DAY)],
        "payment_info": [payment(2, 1, 70)],
    },
]

CATCH_UP_QUERIES = [
    "warehouse_full_run",
    "product_stats_stream",
    "visitor_stats_stream",
    "province_stats_stream",
    "order_wide_stream",
    "user_jump_stream",
]


def add_raw_inputs(tables: dict[str, list], batch_index: int) -> dict[str, list]:
    """Add the same rows as raw log lines and CDC events, plus routing rules for the events."""
    facts = [
        (name, row)
        for name, rows in tables.items()
        if name != "page_log"
        for row in rows
    ]
    facts = [
        (name, {key: str(value) for key, value in row.items()}) for name, row in facts
    ]
    numbered = list(enumerate(facts, 100 * batch_index))
    columns = "id,order_id,sku_id,province_id,order_price,create_time"
    views = tables["page_log"]
    return tables | {
        "app_log": [
            log_line(v["seq"], {"common": {"mid": v["mid"]}, **v}) for v in views
        ],
        "db_changes": [change(seq, name, after=row) for seq, (name, row) in numbered],
        "table_process": [
            rule(seq, n, "kafka", f"dwd_{n}", columns) for seq, (n, _) in numbered
        ],
    }


def catch_up_after_each_delivery(spark, name: str, folder: Path) -> None:
    inbox = Inbox(spark, folder / "input")
    for batch_index, tables in enumerate(INPUT_BATCHES):
        inbox.add(**add_raw_inputs(tables, batch_index))
        result_df = queries()[name](spark, inbox.path, str(folder))
        sql_name = name
        if name == "province_stats_stream":
            day = substring("stt", 1, 10).cast("date")
            result_df = result_df.drop("ts").withColumn("dt", day)
            sql_name = "province_stats_rebuild"
        assert_matches_sql(result_df, definition(sql_name), inbox.path)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run the scenarios concurrently, since each leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            catch_up_after_each_delivery, spark, name, tmp_path_factory.mktemp(name)
        )
        for name in CATCH_UP_QUERIES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CATCH_UP_QUERIES)
def test_incremental_runs_match_full_recomputation(name, outcomes):
    outcomes[name].result()


def test_state_holds_only_latest_day_and_only_affected_days_are_rebuilt(
    spark, inbox, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def process_orders(mode, *orders):
        inbox.add(
            order_info=[header(n, offset) for n, offset in orders],
            order_detail=[line(n, n, offset) for n, offset in orders],
        )
        config = Run(str(tmp_path / "checkpoints"), mode, slice_days=2)
        chain.run_jobs(["wide_orders"], inbox.shop, warehouse, config)
        return {
            day.day: state.revision
            for day, state in warehouse.wide_orders.days().items()
        }

    initial_revisions = process_orders(Mode.SETTLE, *((n, n * DAY) for n in range(4)))
    assert initial_revisions == {20: 0, 21: 0, 22: 1, 23: None}
    reader = spark.read.format("statestore").options(joinSide="left", batchId=0)
    state_df = reader.load(str(tmp_path / "checkpoints" / "wide_orders" / "query"))
    assert set(collect_sorted_rows(state_df, "value.event_ms")) == {(ms(3 * DAY),)}

    assert process_orders(Mode.SETTLE, (4, DAY)) == initial_revisions | {21: 3}
    process_orders(Mode.CATCH_UP, (5, 3 * DAY + 60))
    assert collect_sorted_rows(warehouse.wide_orders.read(), "order_id") == [
        (n,) for n in range(6)
    ]
    assert warehouse.wide_orders.read([date(2024, 2, 21)]).count() == 2


def test_province_stats_run_persists_fully_enriched_wide_orders(
    spark, odd_shop, tmp_path
):
    province_stats_stream(spark, odd_shop.path, str(tmp_path))
    wide_orders_df = order_wide_stream(spark, odd_shop.path, str(tmp_path))
    assert_matches_sql(wide_orders_df, definition("order_wide_stream"), odd_shop.path)
