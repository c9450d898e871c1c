"""Streaming aggregations over ten-second windows. Each window is written once, after it closes.

Each input has its own watermark, and the minimum across inputs closes the windows. Rows delayed by
an upstream job, such as bounce detection (``start_jumps``), are therefore not dropped as late.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.event_time import LIVE_LATENESS, STATS_WINDOW, event_window
from tillhouse.operators.columns import union_all
from tillhouse.plans import product_stats, visitor_stats
from tillhouse.plans.orders import timed
from tillhouse.plans.province_stats import LINE_COLUMNS, province_windows
from tillhouse.plans.traffic import (
    VIEW_COLUMNS,
    aggregate_keyword_windows,
    page_views,
    search_words,
)
from tillhouse.sources.base import Source
from tillhouse.sources.shop import Shop
from tillhouse.streaming.orders import get_wide_order_lateness
from tillhouse.streaming.runner import Run, StreamJob
from tillhouse.streaming.visits import project_page_views
from tillhouse.warehouse import Warehouse


def start_visitor_stats(
    shop: Shop, warehouse: Warehouse, run: Run, lateness: timedelta = LIVE_LATENESS
) -> StreamingQuery:
    """Count views, unique visits and bounces by app version, channel, area and new-visitor flag."""
    job = StreamJob(shop.spark, run, "visitor_stats", warehouse.visitor_stats)
    job.flush_after([project_page_views(shop)], STATS_WINDOW + lateness)

    def read_views(source: Source) -> DataFrame:
        return page_views(
            job.follow(source.needing(*VIEW_COLUMNS, *visitor_stats.DIMENSION_COLUMNS))
        )

    inputs = (
        visitor_stats.view_events(read_views(shop.page_log)),
        visitor_stats.visitor_events(read_views(warehouse.unique_visits)),
        visitor_stats.bounce_events(read_views(warehouse.jumps)),
    )
    events = union_all(*(job.watermarked(df, lateness) for df in inputs))
    windows = visitor_stats.visitor_windows(events, shop.clock)
    return job.start(windows, warehouse.visitor_stats.append)


def start_product_stats(
    shop: Shop, warehouse: Warehouse, run: Run, lateness: timedelta = LIVE_LATENESS
) -> StreamingQuery:
    """Aggregate displays, clicks, favourites, carts, orders, payments, refunds and comments by SKU."""
    job = StreamJob(shop.spark, run, "product_stats", warehouse.product_stats)
    views = project_page_views(shop, "displays")
    sku_events = shop.sku_events.map(timed, shop.clock)
    order_lines = _project_order_lines(shop, warehouse, *product_stats.ORDER_COLUMNS)
    payments = warehouse.wide_payments.needing(
        "payment_create_time", *product_stats.PAYMENT_COLUMNS
    )
    paid_lines = payments.map(timed, shop.clock, "payment_create_time")
    joined_lateness = get_wide_order_lateness(lateness)
    flush_sources = [
        project_page_views(shop),
        sku_events,
        _project_order_lines(shop, warehouse),
        paid_lines,
    ]
    job.flush_after(flush_sources, STATS_WINDOW + joined_lateness)
    events = union_all(
        job.watermarked(product_stats.page_events(job.follow(views)), lateness),
        job.watermarked(
            product_stats.customer_events(job.follow(sku_events)), lateness
        ),
        job.watermarked(
            product_stats.order_events(job.follow(order_lines)), joined_lateness
        ),
        job.watermarked(
            product_stats.payment_events(job.follow(paid_lines)), joined_lateness
        ),
    )

    def enrich_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with shop.dimensions.cut_to(batch_df) as dimensions:
            windows = product_stats.product_windows(batch_df, dimensions, shop.clock)
            warehouse.product_stats.append(windows, batch_id)

    return job.start(
        product_stats.aggregate_subtotals(events, event_window()), enrich_and_write
    )


def start_province_stats(
    shop: Shop,
    warehouse: Warehouse,
    run: Run,
    lateness: timedelta = timedelta(seconds=1),
) -> StreamingQuery:
    """Aggregate wide orders by province."""
    job = StreamJob(shop.spark, run, "province_stats", warehouse.province_stats)
    order_lines = _project_order_lines(shop, warehouse, *LINE_COLUMNS)
    lateness = get_wide_order_lateness(lateness)
    job.flush_after([_project_order_lines(shop, warehouse)], STATS_WINDOW + lateness)
    windows = province_windows(
        job.watermarked(job.follow(order_lines), lateness), shop.clock
    )
    return job.start(windows, warehouse.province_stats.append)


def start_keyword_stats(
    shop: Shop, warehouse: Warehouse, run: Run, lateness: timedelta = LIVE_LATENESS
) -> StreamingQuery:
    """Count keyword occurrences in search queries."""
    job = StreamJob(shop.spark, run, "keyword_stats", warehouse.keyword_stats)
    keywords = shop.page_log.map(page_views).map(search_words)
    job.flush_after([keywords], STATS_WINDOW + lateness)
    windows = aggregate_keyword_windows(
        job.watermarked(job.follow(keywords), lateness), shop.clock
    )
    return job.start(windows, warehouse.keyword_stats.append)


def _project_order_lines(shop: Shop, warehouse: Warehouse, *columns: str) -> Source:
    return warehouse.wide_orders.needing("create_time", *columns).map(timed, shop.clock)
