"""Batch jobs that rebuild the wide order and payment tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse import schemas
from tillhouse.batch.rebuilt import overwrite_day_partitions
from tillhouse.functions.clock import ALL_DAYS, SHOP_ZONE, DayRange
from tillhouse.functions.values import parse_day
from tillhouse.operators.joins import inner_lookup, lookup
from tillhouse.plans import daily, orders
from tillhouse.sources.shop import Shop
from tillhouse.storage.replaced import replace_days


def order_wide_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Rebuild wide orders for the given days using the same join logic as the streaming job."""
    shop = Shop.open(spark, data_dir, zone).around(days)
    wide_orders = daily.wide_orders(shop).withColumn(
        "dt", col("create_date").cast("date")
    )
    return overwrite_day_partitions(
        wide_orders, output_dir, "wide_orders", "rebuilt_orders", days
    )


def payment_wide_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Rebuild wide payments for the given days using the same join logic as the streaming job."""
    shop = Shop.open(spark, data_dir, zone).around(days)
    payments = daily.wide_payments(shop, daily.wide_orders(shop)).select(
        *schemas.column_names(schemas.WIDE_PAYMENTS),
        parse_day(col("payment_create_time")).alias("dt"),
    )
    return overwrite_day_partitions(
        payments, output_dir, "wide_payments", "rebuilt_payments", days
    )


def order_wide_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Backfill deduplicated order lines, including those dropped by the streaming join.

    Lines outside the join's time tolerance or without a valid timestamp are marked ``recovered``.
    """
    shop = Shop.open(spark, data_dir, zone)
    clock = shop.clock
    headers = orders.timed(shop.around(days).order_info.read(), clock).select(
        "id", "user_id", "province_id", "event_ms"
    )
    lines = shop.order_detail.read().select(
        "id",
        "order_id",
        "sku_id",
        "sku_num",
        "order_price",
        "split_total_amount",
        clock.epoch_ms(col("create_time")).alias("line_ms"),
    )
    joined = inner_lookup(
        orders.deduplicate_by_id(lines, "detail_id"),
        orders.deduplicate_by_id(headers, "order_id"),
        "order_id",
    )
    enriched = lookup(joined, shop.dimensions.provinces(), "province_id")
    backfill = lookup(enriched, shop.dimensions.skus(), "sku_id").select(
        "detail_id",
        "order_id",
        clock.day(col("event_ms")).alias("dt"),
        "user_id",
        "province_id",
        "province_name",
        "sku_id",
        "sku_num",
        "order_price",
        "split_total_amount",
        "spu_id",
        "tm_id",
        "category3_id",
        (~orders.is_within_line_tolerance(col("line_ms"), col("event_ms"))).alias(
            "recovered"
        ),
    )
    return replace_days(backfill, output_dir, "order_backfill", days)
