"""Check that every streaming job gives the same result with incremental input and crash recovery.

The input arrives in three batches. After each of the first two, the jobs process the available data
and their last micro-batch commit is deleted, simulating a crash between the write and the commit.
The jobs then recover and stop cleanly. The replay that processes the final batch must store exactly
what the SQL definition returns for the full input.
"""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import substring

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.odd_shop import generate_edge_case_tables
from tests.rows import Inbox, time_text, view
from tillhouse.catalog import queries
from tillhouse.definitions import definition
from tillhouse.streaming import chain, replays
from tillhouse.streaming.runner import Mode, Run
from tillhouse.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("few_state_stores")

# The edge-case dataset has rows from 1970 and 2099, and none should be treated as late data.
MAX_LATENESS = timedelta(days=50_000)

SCENARIOS = {
    "warehouse_full_run": (
        chain.CORE_JOBS,
        {"lateness": MAX_LATENESS, "retention": MAX_LATENESS},
    ),
    "log_to_visitor_stats": (
        chain.LOG_PIPELINE_JOBS,
        {"lateness": MAX_LATENESS, "retention": MAX_LATENESS},
    ),
    "product_stats_stream": (
        ["wide_orders", "wide_payments", "product_stats"],
        {"lateness": MAX_LATENESS, "spread": 3},
    ),
    "province_stats_stream": (
        ["wide_orders", "province_stats"],
        {"lateness": MAX_LATENESS},
    ),
    "log_intake_stream": (["log_intake"], {}),
    "cdc_single_table_stream": (["table_capture"], {"table": "shop.base_trademark"}),
    "cdc_table_mirror": (["mirror"], {}),
    "route_live_rules_stream": (["timed_routing"], {}),
    "dim_upsert_stream": (["dimension_upsert"], {}),
    "device_sessions_stream": (["sessions"], {"lateness": MAX_LATENESS}),
    "page_dedup_stream": (["view_dedup"], {}),
    "unpaid_order_stream": (["unpaid_orders"], {"lateness": MAX_LATENESS}),
    "order_lines_dim_refresh_stream": (["priced_lines"], {}),
    "search_keyword_stream": (["keyword_stats"], {"lateness": MAX_LATENESS}),
    "trending_skus_stream": (["trending_skus"], {"retention": MAX_LATENESS}),
    "gmv_running_stream": (["running_gmv"], {"retention": MAX_LATENESS}),
}


@pytest.fixture(scope="module", autouse=True)
def only_streamed_rows():
    """Run replays in flush mode. Settle mode would rebuild missing rows and mask data loss."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(replays, "_MODE", Mode.FLUSH)
        yield


def get_input_batch(
    tables: dict[str, list], batch_index: int, query_name: str
) -> dict[str, list]:
    """Return one third of each topic. Lookup data is needed up front, so batch 0 has all of it."""
    lookup_tables = {
        "table_process",
        *(name for name in tables if name.startswith("dim_")),
    }
    if query_name == "order_lines_dim_refresh_stream":
        lookup_tables.add("db_changes")
    batch = {
        name: rows[batch_index * len(rows) // 3 : (batch_index + 1) * len(rows) // 3]
        for name, rows in tables.items()
        if name not in lookup_tables
    }
    return batch | {name: tables[name] for name in lookup_tables if batch_index == 0}


def delete_last_commits(checkpoint_dir: Path) -> None:
    for commits_dir in checkpoint_dir.glob("*/query/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def run_scenario(spark, name: str, folder: Path) -> None:
    jobs, options = SCENARIOS[name]
    inbox = Inbox(spark, folder / "input")
    tables = generate_edge_case_tables(seed=2)
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    config = Run(str(folder / "checkpoints"))
    for batch_index in (0, 1):
        inbox.add(**get_input_batch(tables, batch_index, name))
        chain.run_jobs(jobs, inbox.shop, warehouse, config, **options)
        delete_last_commits(folder / "checkpoints")
    chain.run_jobs(jobs, inbox.shop, warehouse, config, **options)
    inbox.add(**get_input_batch(tables, 2, name))
    result_df = queries()[name](spark, inbox.path, str(folder))
    if name == "province_stats_stream":
        # The ts column holds processing time; all other columns match the batch rebuild.
        window_date = substring("stt", 1, 10).cast("date")
        name = "province_stats_rebuild"
        result_df = result_df.drop("ts").withColumn("dt", window_date)
    assert_matches_sql(result_df, definition(name), inbox.path)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected scenarios concurrently, since each leaves most cores idle."""
    selected_scenarios = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_result_survives_crashes
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_scenario, spark, name, tmp_path_factory.mktemp(name))
        for name in selected_scenarios
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SCENARIOS)
def test_result_survives_crashes(name, outcomes):
    outcomes[name].result()


def test_concurrent_core_jobs_match_sql_definition(spark, inbox, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    config = Run(
        str(tmp_path / "checkpoints"), Mode.LIVE, interval=timedelta(milliseconds=500)
    )
    jobs, options = SCENARIOS["warehouse_full_run"]
    inbox.add(**get_input_batch(tables, 0, "warehouse_full_run"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            chain.run_jobs, jobs, inbox.shop, warehouse, config, **options
        )
        try:
            while len(spark.streams.active) < len(jobs) and not future.done():
                time.sleep(0.2)
            inbox.add(**get_input_batch(tables, 1, "warehouse_full_run"))
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()
    inbox.add(**get_input_batch(tables, 2, "warehouse_full_run"))
    counts_df = queries()["warehouse_full_run"](spark, inbox.path, str(tmp_path))
    assert_matches_sql(counts_df, definition("warehouse_full_run"), inbox.path)


def test_windows_closed_by_default_watermark_survive_crash(spark, inbox, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    jobs = ["unique_visits", "jumps", "visitor_stats"]
    config = Run(str(tmp_path / "checkpoints"))
    for start in (0, 3):
        inbox.add(
            page_log=[view(n, 60 * n, mid=str(n)) for n in range(start, start + 3)]
        )
        chain.run_jobs(jobs, inbox.shop, warehouse, config)
        assert warehouse.visitor_stats.read().count() == start + 1
        delete_last_commits(tmp_path / "checkpoints")
    chain.run_jobs(jobs, inbox.shop, warehouse, config)
    stored_rows = collect_sorted_rows(
        warehouse.visitor_stats.read(), "stt", "uv_ct", "pv_ct", "uj_ct"
    )
    assert stored_rows == [(time_text(60 * n), 1, 1, 1) for n in range(4)]
