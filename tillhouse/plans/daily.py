"""Batch plans that compute full days of the streaming datasets from their complete input.

Each plan produces the same rows as the streaming job of the same name when no data arrives late.
"""

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tillhouse.functions.event_time import with_event_time
from tillhouse.operators.columns import filter_not_null, union_all
from tillhouse.operators.salting import UNSALTED
from tillhouse.plans import orders, product_stats, traffic, visitor_stats
from tillhouse.plans.province_stats import province_windows
from tillhouse.sources.shop import Shop

# Upper bound on the event-time gap between an input row and any output row it affects.
MAX_EVENT_TIME_SPAN = orders.PAYMENT_TIMEOUT + timedelta(minutes=1)


class DailyPlan(NamedTuple):
    """A dataset's batch transformation and dependencies.

    ``rows`` takes the shop and the ``upstream`` datasets. ``topics`` lists every source topic that
    affects the result.
    """

    rows: Callable[..., DataFrame]
    topics: tuple[str, ...]
    upstream: tuple[str, ...] = ()


def unique_visits(shop: Shop) -> DataFrame:
    """Return each device's first entry page of each day."""
    return traffic.get_first_daily_visits(
        traffic.entries(shop.page_log.read()), shop.clock
    )


def jumps(shop: Shop) -> DataFrame:
    """Return entry page views that bounced. Non-entry views are sorted without their payload."""
    views_df = traffic.page_views(shop.page_log.read()).withColumn(
        "is_entry", traffic.is_entry()
    )
    record = when(col("is_entry"), struct("*")).alias("record")
    classified_df = traffic.with_bounce_reason(
        views_df.select("mid", "ts", "seq", "is_entry", record)
    )
    day = shop.clock.day(col("ts")).alias("dt")
    return filter_not_null(classified_df, "reason").select("record.*", "reason", day)


def wide_orders(shop: Shop) -> DataFrame:
    """Return order lines enriched with dimension attributes."""
    return orders.enrich_orders(orders.order_lines(shop), shop.dimensions)


def wide_payments(shop: Shop, lines: DataFrame) -> DataFrame:
    """Join wide order lines to payments made within the payment timeout."""
    return orders.join_payments(lines, shop.payment_info.read(), shop.clock)


def unpaid_orders(shop: Shop) -> DataFrame:
    """Return orders with no payment within the payment timeout."""
    join_inputs = (
        with_event_time(orders.timed(topic.read(), shop.clock))
        for topic in (shop.order_info, shop.payment_info)
    )
    return orders.unpaid_orders(
        orders.find_unpaid_headers(*join_inputs, UNSALTED), UNSALTED[1], shop.clock
    )


def keyword_windows(shop: Shop) -> DataFrame:
    """Return search keyword counts per window."""
    keywords_df = traffic.search_words(traffic.page_views(shop.page_log.read()))
    return traffic.aggregate_keyword_windows(with_event_time(keywords_df), shop.clock)


def visitor_windows(shop: Shop, visits: DataFrame, bounces: DataFrame) -> DataFrame:
    """Return visitor statistics per window."""
    events_df = union_all(
        visitor_stats.view_events(traffic.page_views(shop.page_log.read())),
        visitor_stats.visitor_events(traffic.page_views(visits)),
        visitor_stats.bounce_events(traffic.page_views(bounces)),
    )
    return visitor_stats.visitor_windows(with_event_time(events_df), shop.clock)


def product_windows(shop: Shop, lines: DataFrame, paid_lines: DataFrame) -> DataFrame:
    """Return product statistics per window."""
    events_df = union_all(
        product_stats.page_events(traffic.page_views(shop.page_log.read())),
        product_stats.customer_events(orders.timed(shop.sku_events.read(), shop.clock)),
        product_stats.order_events(orders.timed(lines, shop.clock)),
        product_stats.payment_events(
            orders.timed(paid_lines, shop.clock, "payment_create_time")
        ),
    )
    return product_stats.aggregate_batch_windows(events_df, shop)


def province_totals(shop: Shop, lines: DataFrame) -> DataFrame:
    """Return province statistics per window."""
    return province_windows(
        with_event_time(orders.timed(lines, shop.clock)), shop.clock
    )


_PAGE_TOPICS = ("page_log",)
_ORDER_TOPICS = ("order_info", "order_detail")
_SALES_TOPICS = (*_ORDER_TOPICS, "payment_info")

# Keyed by dataset name, in dependency order: each plan follows those of its upstream datasets.
DAILY_PLANS = {
    "unique_visits": DailyPlan(unique_visits, _PAGE_TOPICS),
    "jumps": DailyPlan(jumps, _PAGE_TOPICS),
    "keyword_stats": DailyPlan(keyword_windows, _PAGE_TOPICS),
    "wide_orders": DailyPlan(wide_orders, _ORDER_TOPICS),
    "unpaid_orders": DailyPlan(unpaid_orders, ("order_info", "payment_info")),
    "visitor_stats": DailyPlan(
        visitor_windows, _PAGE_TOPICS, ("unique_visits", "jumps")
    ),
    "wide_payments": DailyPlan(wide_payments, _SALES_TOPICS, ("wide_orders",)),
    "province_stats": DailyPlan(province_totals, _ORDER_TOPICS, ("wide_orders",)),
    "product_stats": DailyPlan(
        product_windows,
        (*_PAGE_TOPICS, *_SALES_TOPICS, "sku_events"),
        ("wide_orders", "wide_payments"),
    ),
}
