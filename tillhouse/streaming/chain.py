"""Orchestrate jobs so that each layer reads the stored output of its upstream layer."""

import inspect
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import SHOP_ZONE
from tillhouse.plans.daily import DAILY_PLANS, MAX_EVENT_TIME_SPAN
from tillhouse.session import run_concurrently
from tillhouse.sources import stored
from tillhouse.sources.base import DerivedSource
from tillhouse.sources.parquet import InputTable
from tillhouse.sources.seeding import SEED_TABLES, seed_dimensions
from tillhouse.sources.shop import Shop
from tillhouse.streaming import (
    capture,
    dashboards,
    logs,
    orders,
    pricing,
    routing,
    stats,
    visits,
)
from tillhouse.streaming.group import JobGroup
from tillhouse.streaming.runner import Mode, Run, StreamJob
from tillhouse.streaming.settling import (
    count_arrivals,
    mark_complete,
    rebuild_stale_days,
)
from tillhouse.warehouse import Warehouse

_ROUTING_JOBS = ("routing", "timed_routing")

# Job name -> (start function, possible upstream jobs). Must be in topological order.
JOBS = {
    "log_intake": (logs.start_log_intake, ()),
    "change_capture": (capture.start_change_capture, ()),
    "table_capture": (capture.start_table_capture, ()),
    "log_split": (logs.start_log_split, ("log_intake",)),
    "routing": (routing.start_routing, ("change_capture",)),
    "timed_routing": (routing.start_timed_routing, ("change_capture",)),
    "dimension_upsert": (routing.start_dimension_upsert, ("change_capture",)),
    "mirror": (capture.start_mirror, ("change_capture",)),
    "unique_visits": (visits.start_unique_visits, ("log_split",)),
    "jumps": (visits.start_jumps, ("log_split",)),
    "sessions": (visits.start_sessions, ("log_split",)),
    "view_dedup": (visits.start_view_dedup, ("log_split",)),
    "keyword_stats": (stats.start_keyword_stats, ("log_split",)),
    "trending_skus": (dashboards.start_trending_skus, ("log_split",)),
    "wide_orders": (orders.start_wide_orders, (*_ROUTING_JOBS, "dimension_upsert")),
    "unpaid_orders": (orders.start_unpaid_orders, _ROUTING_JOBS),
    "running_gmv": (dashboards.start_running_gmv, _ROUTING_JOBS),
    "priced_lines": (pricing.start_priced_lines, (*_ROUTING_JOBS, "change_capture")),
    "visitor_stats": (
        stats.start_visitor_stats,
        ("log_split", "unique_visits", "jumps"),
    ),
    "wide_payments": (orders.start_wide_payments, (*_ROUTING_JOBS, "wide_orders")),
    "province_stats": (stats.start_province_stats, ("wide_orders",)),
    "product_stats": (
        stats.start_product_stats,
        (*_ROUTING_JOBS, "log_split", "wide_orders", "wide_payments"),
    ),
}

# Jobs whose stored output replaces input topics for downstream jobs.
_UPSTREAM_TOPIC_READERS = {
    "log_intake": stored.landed_log,
    "log_split": stored.split_pages,
    "change_capture": stored.captured_changes,
    "routing": stored.routed_facts,
    "timed_routing": stored.routed_facts,
    "dimension_upsert": stored.upserted_dimensions,
}

LOG_PIPELINE_JOBS = ("log_split", "unique_visits", "jumps", "visitor_stats")
DATABASE_PIPELINE_JOBS = (
    "change_capture",
    "routing",
    "wide_orders",
    "wide_payments",
    "product_stats",
)
CORE_JOBS = (*LOG_PIPELINE_JOBS, *DATABASE_PIPELINE_JOBS, "province_stats")
RAW_INPUTS = ("app_log", "db_changes", "table_process")


def build_warehouse(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    run: Run,
    zone: str = SHOP_ZONE,
    seed: bool = False,
    **options: object,
) -> DataFrame:
    """Build or incrementally update all core layers from the raw inputs and return row counts.

    If ``seed`` is set, initialize the dimension store from the input dimension tables.
    """
    for name in (*RAW_INPUTS, *(SEED_TABLES if seed else ())):
        InputTable(spark, input_dir, name).validate()
    warehouse = Warehouse(spark, warehouse_dir)
    if seed:
        seed_dimensions(spark, input_dir, warehouse.dimensions)
    run_jobs(CORE_JOBS, Shop.open(spark, input_dir, zone), warehouse, run, **options)
    return warehouse.row_counts()


def run_jobs(
    names: Collection[str],
    shop: Shop,
    warehouse: Warehouse,
    run: Run,
    **options: object,
) -> None:
    """Run jobs, chained through the warehouse, until all finish or one fails.

    In live mode all jobs run concurrently. In other modes each job waits for its upstream jobs.
    Each job receives only the ``options`` that its start function accepts.
    """
    _validate_job_request(names, options)
    _validate_upstream_jobs(names, warehouse, run.mode)
    for name in names:
        StreamJob(shop.spark, run, name).pin("zone", shop.clock.zone)
    (_backfill_history if run.mode == Mode.SETTLE else _run_streaming_jobs)(
        names, shop, warehouse, run, options
    )


def _backfill_history(
    names: Collection[str],
    shop: Shop,
    warehouse: Warehouse,
    run: Run,
    options: dict[str, object],
) -> None:
    """Backfill history with the batch plans, using stateful streaming only for the latest day.

    Streaming that day builds the state the jobs need to go live. A first run sees the whole day
    at once; later runs may drop late rows, so they rebuild that day in batch like the others.
    """
    flush_config = replace(run, mode=Mode.FLUSH, max_files=None)
    upstream_jobs = _UPSTREAM_TOPIC_READERS.keys() & names
    daily_jobs = DAILY_PLANS.keys() & names
    _run_streaming_jobs(
        upstream_jobs, shop, warehouse, replace(run, mode=Mode.CATCH_UP), options
    )
    shop = with_upstream_outputs(upstream_jobs, shop, warehouse)
    _run_streaming_jobs(
        set(names) - upstream_jobs - daily_jobs, shop, warehouse, flush_config, options
    )
    if not daily_jobs:
        return
    arrivals = count_arrivals(daily_jobs, shop, run)
    latest_day = arrivals.newest_day
    is_first_run = not any(
        StreamJob(shop.spark, run, name).has_run() for name in daily_jobs
    )
    streamed_day = latest_day if is_first_run else None
    recent_inputs = (
        shop if latest_day is None else shop.since(latest_day, MAX_EVENT_TIME_SPAN)
    )
    run_concurrently(
        shop.spark,
        lambda: _run_streaming_jobs(
            daily_jobs, recent_inputs, warehouse, flush_config, options
        ),
        lambda: rebuild_stale_days(
            daily_jobs, shop, warehouse, arrivals, run.slice_days, streamed_day
        ),
    )
    if streamed_day is not None:
        mark_complete(daily_jobs, warehouse, arrivals, streamed_day)


def _run_streaming_jobs(
    names: Collection[str],
    shop: Shop,
    warehouse: Warehouse,
    run: Run,
    options: dict[str, object],
) -> None:
    with JobGroup() as group:
        for name, (start_job, dependencies) in JOBS.items():
            if name not in names:
                continue
            upstream_jobs = [
                dependency for dependency in dependencies if dependency in names
            ]
            if run.mode != Mode.LIVE:
                group.wait_for(upstream_jobs)
            job_options = {
                key: options[key] for key in _get_job_parameters(name) & options.keys()
            }
            group.add(
                name,
                start_job(
                    with_upstream_outputs(upstream_jobs, shop, warehouse),
                    warehouse,
                    run,
                    **job_options,
                ),
            )
        group.wait_for(names)


def with_upstream_outputs(
    names: Collection[str], shop: Shop, warehouse: Warehouse
) -> Shop:
    """Return the shop with its input topics replaced by the named jobs' stored output."""
    for name in _UPSTREAM_TOPIC_READERS.keys() & names:
        shop = replace(shop, **_UPSTREAM_TOPIC_READERS[name](warehouse))
    return shop


def _get_job_parameters(name: str) -> set[str]:
    return set(inspect.signature(JOBS[name][0]).parameters)


def _validate_job_request(names: Collection[str], options: Collection[str]) -> None:
    if unknown_jobs := set(names) - JOBS.keys():
        raise ValueError(f"unknown jobs: {sorted(unknown_jobs)}")
    if unused_options := set(options).difference(*map(_get_job_parameters, names)):
        raise ValueError(f"none of the jobs has the options {sorted(unused_options)}")
    if (
        len(
            conflicting_jobs := {*_ROUTING_JOBS, "dimension_upsert"}.intersection(names)
        )
        > 1
    ):
        raise ValueError(
            f"only one of {sorted(conflicting_jobs)} can write to a warehouse"
        )


def _validate_upstream_jobs(
    names: Collection[str], warehouse: Warehouse, mode: Mode
) -> None:
    """Raise if the run would finalize windows without a required upstream job's output."""
    required_jobs = {
        dependency for name in names for dependency in JOBS[name][1]
    } - _UPSTREAM_TOPIC_READERS.keys()
    external_inputs = {
        job: warehouse.datasets()[job]
        for job in sorted(required_jobs.difference(names))
    }
    if mode == Mode.SETTLE and external_inputs:
        raise ValueError(f"{list(external_inputs)} must be settled with these jobs")
    materialized_inputs = {
        job: dataset
        for job, dataset in external_inputs.items()
        if not isinstance(dataset, DerivedSource)
    }
    missing_jobs = [
        job for job, dataset in materialized_inputs.items() if not dataset.has_batches()
    ]
    if mode == Mode.FLUSH and missing_jobs:
        raise ValueError(f"{missing_jobs} must run before or with this flush")
