"""Streaming jobs for orders and payments."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.event_time import LIVE_LATENESS
from tillhouse.plans import orders
from tillhouse.sources.shop import Shop
from tillhouse.streaming.runner import Run, StreamJob
from tillhouse.warehouse import Warehouse

# Salt buckets per order. Every order is salted in case it becomes a hot key later.
DEFAULT_SALT_BUCKETS = 4


def get_wide_order_lateness(lateness: timedelta) -> timedelta:
    """Return the allowed lateness for rows produced by the order join.

    A wide row has its header's event time but is not written until its order line arrives.
    """
    return lateness + orders.LINE_JOIN_TOLERANCE


def join_order_streams(
    job: StreamJob, shop: Shop, lateness: timedelta, spread: int
) -> DataFrame:
    """Join the order header and order line streams, salting the join key to handle skew.

    Hot keys in the backlog are split across many tasks. To handle future hot keys, every order's
    lines are salted into ``spread`` buckets. Both settings are fixed on the job's first start.
    """
    salt_configs = (
        job.salting("headers", shop.order_info, "id"),
        job.salting("lines", shop.order_detail, "order_id", spread),
    )
    headers = job.follow(shop.order_info)
    lines = job.follow(shop.order_detail)
    return orders.join_lines(headers, lines, shop.clock, lateness, salt_configs)


def start_wide_orders(
    shop: Shop,
    warehouse: Warehouse,
    run: Run,
    lateness: timedelta = LIVE_LATENESS,
    spread: int = DEFAULT_SALT_BUCKETS,
) -> StreamingQuery:
    """Join order headers to their lines and enrich them with dimensions as of processing time."""
    job = StreamJob(shop.spark, run, "wide_orders", warehouse.wide_orders)

    def write_enriched_orders(batch: DataFrame, batch_id: int) -> None:
        with shop.dimensions.cut_to(batch) as dimensions:
            warehouse.wide_orders.append(
                orders.enrich_orders(batch, dimensions), batch_id
            )

    return job.start(
        join_order_streams(job, shop, lateness, spread), write_enriched_orders
    )


def start_wide_payments(
    shop: Shop,
    warehouse: Warehouse,
    run: Run,
    lateness: timedelta = LIVE_LATENESS,
    spread: int = DEFAULT_SALT_BUCKETS,
) -> StreamingQuery:
    """Join payments to the wide order lines created up to fifteen minutes before them."""
    job = StreamJob(shop.spark, run, "wide_payments", warehouse.wide_payments)
    salt_configs = (
        job.salting("lines", warehouse.wide_orders, "order_id", spread),
        job.salting("payments", shop.payment_info, "order_id"),
    )
    lines = job.follow(warehouse.wide_orders)
    payments = job.follow(shop.payment_info)
    lateness = get_wide_order_lateness(lateness)
    paid_lines = orders.join_payments(
        lines, payments, shop.clock, lateness, salt_configs
    )
    return job.start(paid_lines, warehouse.wide_payments.append)


def start_unpaid_orders(
    shop: Shop,
    warehouse: Warehouse,
    run: Run,
    lateness: timedelta = LIVE_LATENESS,
    spread: int = DEFAULT_SALT_BUCKETS,
) -> StreamingQuery:
    """Emit one alert for each order that is not paid within fifteen minutes."""
    job = StreamJob(shop.spark, run, "unpaid_orders", warehouse.unpaid_orders)
    headers = shop.order_info.map(orders.timed, shop.clock)
    payments = shop.payment_info.map(orders.timed, shop.clock)
    job.flush_after([headers], orders.PAYMENT_TIMEOUT + lateness)
    salt_configs = (
        job.salting("headers", shop.order_info, "id"),
        job.salting("payments", shop.payment_info, "order_id", spread),
    )
    watermarked_streams = [
        job.watermarked(job.follow(source), lateness) for source in (headers, payments)
    ]

    def write_alerts(unmatched_headers: DataFrame, batch_id: int) -> None:
        # All salted copies of a header share a deadline, so they are emitted in one micro-batch.
        unpaid_orders = orders.unpaid_orders(
            unmatched_headers, salt_configs[1], shop.clock
        )
        warehouse.unpaid_orders.append(unpaid_orders, batch_id)

    return job.start(
        orders.find_unpaid_headers(*watermarked_streams, salt_configs), write_alerts
    )
