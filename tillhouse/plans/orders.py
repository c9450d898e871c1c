"""Event-time joins of order headers, lines and payments, with dimension enrichment."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, substring, when

from tillhouse import schemas
from tillhouse.functions.clock import ShopClock, age_on, millis
from tillhouse.functions.event_time import with_event_time
from tillhouse.functions.values import parse_birthday
from tillhouse.operators.columns import with_non_null_column
from tillhouse.operators.intervals import interval_join
from tillhouse.operators.joins import inner_lookup, lookup
from tillhouse.operators.salting import (
    SALT_COLUMNS,
    UNSALTED,
    SaltingSpec,
    salt_join_sides,
)
from tillhouse.plans.catalog import with_sku_labels
from tillhouse.sources.dimensions import Dimensions
from tillhouse.sources.shop import Shop

# Maximum difference, in either direction, between the creation times of a line and its header.
LINE_JOIN_TOLERANCE = timedelta(seconds=5)

# Maximum time after order creation within which a payment is matched.
PAYMENT_TIMEOUT = timedelta(minutes=15)
_PAYMENT_INTERVAL = (timedelta(0), PAYMENT_TIMEOUT)


def timed(rows: DataFrame, clock: ShopClock, column: str = "create_time") -> DataFrame:
    """Parse the timestamp string in ``column`` into ``event_ms``, dropping invalid rows."""
    return with_non_null_column(rows, "event_ms", clock.epoch_ms(col(column)))


def deduplicate_by_id(rows: DataFrame, id_alias: str) -> DataFrame:
    """Deduplicate redelivered fact rows and rename ``id`` to ``id_alias``."""
    return rows.dropDuplicates(["id"]).withColumnRenamed("id", id_alias)


def is_within_line_tolerance(line_ms: Column, header_ms: Column) -> Column:
    """Return whether the timestamps fit the ``join_lines`` interval; false if either is null."""
    return coalesce(
        F.abs(line_ms - header_ms) <= millis(LINE_JOIN_TOLERANCE), lit(False)
    )


def is_paid_in_time(payment_ms: Column, header_ms: Column) -> Column:
    """Return whether the timestamps fit the ``join_payments`` interval; false if either is null."""
    return coalesce(
        (payment_ms - header_ms).between(0, millis(PAYMENT_TIMEOUT)), lit(False)
    )


def join_lines(
    headers_df: DataFrame,
    lines_df: DataFrame,
    clock: ShopClock,
    watermark_delay: timedelta | None = None,
    salting_specs: tuple[SaltingSpec, SaltingSpec] = UNSALTED,
) -> DataFrame:
    """Join each order header to its lines created within ``LINE_JOIN_TOLERANCE``.

    Output timestamps and the date ``dt`` come from the header. Streaming inputs require a
    ``watermark_delay`` to bound the join state.
    """
    headers_df = timed(headers_df, clock).withColumnRenamed("id", "order_id")
    headers_df = with_event_time(
        headers_df.drop("expire_time", "operate_time"), watermark_delay
    )
    lines_df = timed(lines_df, clock).withColumnRenamed("id", "detail_id")
    lines_df = with_event_time(lines_df.drop("create_time"), watermark_delay)
    joined_df = interval_join(
        *salt_join_sides(headers_df, lines_df, "order_id", salting_specs),
        -LINE_JOIN_TOLERANCE,
        LINE_JOIN_TOLERANCE
    )
    return joined_df.drop("matched_ms", *SALT_COLUMNS).withColumn(
        "dt", clock.day(col("event_ms"))
    )


def order_lines(shop: Shop) -> DataFrame:
    """Apply ``join_lines`` to the current snapshot of the shop's orders."""
    return join_lines(shop.order_info.read(), shop.order_detail.read(), shop.clock)


def order_lines_with_product_ids(shop: Shop) -> DataFrame:
    """Return ``order_lines`` with the product, trademark and category ids of their SKUs."""
    product_ids_df = shop.dimensions.skus().select(
        "sku_id", "spu_id", "tm_id", "category3_id"
    )
    return lookup(order_lines(shop), product_ids_df, "sku_id")


def purchases(shop: Shop) -> DataFrame:
    """Return lines with their header's ``user_id`` and ``event_ms``, ignoring line timestamps."""
    headers_df = timed(shop.order_info.read(), shop.clock).select(
        "id", "user_id", "event_ms"
    )
    return inner_lookup(
        shop.order_detail.read(), deduplicate_by_id(headers_df, "order_id"), "order_id"
    )


def join_payments(
    lines_df: DataFrame,
    payments_df: DataFrame,
    clock: ShopClock,
    watermark_delay: timedelta | None = None,
    salting_specs: tuple[SaltingSpec, SaltingSpec] = UNSALTED,
) -> DataFrame:
    """Join order lines, already joined to their headers, to payments within ``PAYMENT_TIMEOUT``.

    ``user_id`` and ``total_amount`` in the result come from the payment.
    """
    lines_df = timed(lines_df, clock).withColumnRenamed(
        "create_time", "order_create_time"
    )
    lines_df = with_event_time(
        lines_df.drop("user_id", "total_amount"), watermark_delay
    )
    payments_df = with_event_time(
        timed(payments_df, clock), watermark_delay
    ).withColumnsRenamed({"id": "payment_id", "create_time": "payment_create_time"})
    joined_df = interval_join(
        *salt_join_sides(lines_df, payments_df, "order_id", salting_specs),
        *_PAYMENT_INTERVAL
    )
    return joined_df.drop("event_ms", "matched_ms", *SALT_COLUMNS)


def enrich_orders(lines_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Enrich joined order lines with user, province, SKU, product, trademark and category.

    User age is calculated as of the order date, so replays are deterministic. The catalogue's SKU
    name takes precedence over the name on the order line.
    """
    enriched_df = lines_df.withColumnRenamed("sku_name", "line_sku_name")
    enriched_df = lookup(enriched_df, dimensions.users(), "user_id")
    enriched_df = lookup(enriched_df, dimensions.provinces(), "province_id")
    enriched_df = with_sku_labels(enriched_df, dimensions)
    sku_name = when(col("in_catalog"), col("sku_name")).otherwise(col("line_sku_name"))
    return enriched_df.withColumns(
        {
            "sku_name": sku_name,
            "user_age": age_on(col("dt"), parse_birthday(col("birthday"))),
            "create_date": substring("create_time", 1, 10),
            "create_hour": substring("create_time", 12, 2),
            # Part of the published schema, but not populated when an order is placed.
            "split_feight_fee": lit(None).cast("decimal(18,2)"),
            "expire_time": lit(None).cast("string"),
            "operate_time": lit(None).cast("string"),
        }
    ).select(*schemas.column_names(schemas.WIDE_ORDERS))


def find_unpaid_headers(
    headers_df: DataFrame,
    payments_df: DataFrame,
    salting_specs: tuple[SaltingSpec, SaltingSpec],
) -> DataFrame:
    """Return headers with no on-time payment, per payment salt bucket (``share``).

    Both inputs need event time. A stream emits a header once the watermark passes its deadline.
    """
    orders_df = headers_df.withColumnRenamed("id", "order_id")
    payments_df = payments_df.select("order_id", "event_ms", "event_time")
    join_args = salt_join_sides(orders_df, payments_df, "order_id", salting_specs)
    joined_df = interval_join(*join_args, *_PAYMENT_INTERVAL, "left")
    salt_bucket = col("right_salt") if salting_specs[1].splits else lit(0)
    return joined_df.filter(col("matched_ms").isNull()).select(
        "order_id",
        "user_id",
        "total_amount",
        "create_time",
        "event_ms",
        salt_bucket.alias("share"),
    )


def unpaid_orders(
    unmatched_df: DataFrame, payment_salting: SaltingSpec, clock: ShopClock
) -> DataFrame:
    """Return one row per order unmatched in every salt bucket, with its payment deadline."""
    return (
        unmatched_df.groupBy(*unmatched_df.drop("share").columns)
        .agg(count_distinct("share").alias("shares"))
        .filter(col("shares") == payment_salting.ways("order_id"))
        .withColumn("deadline", clock.text(col("event_ms") + millis(PAYMENT_TIMEOUT)))
        .select(*schemas.column_names(schemas.UNPAID_ORDERS))
    )
