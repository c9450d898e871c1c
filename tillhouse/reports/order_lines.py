"""Order lines enriched with order headers, SKU attributes and click attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillhouse.functions.clock import DAY_MS, SHOP_ZONE
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.joins import lookup
from tillhouse.plans.catalog import parse_sku_changes
from tillhouse.plans.orders import (
    is_within_line_tolerance,
    deduplicate_by_id,
    purchases,
    timed,
)
from tillhouse.plans.traffic import extract_clicks, page_views
from tillhouse.sources.shop import Shop
from tillhouse.storage.scratch import materialize

_HEADER_COLUMNS = (
    "order_status",
    "create_time",
    "create_date",
    "coupon_reduce_amount",
    "activity_reduce_amount",
    "original_total_amount",
    "feight_fee",
    "total_amount",
    "user_id",
)


def order_wide_partial_merge(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Merge two versions of each order line's wide row, taking the first non-null value per column.

    The primary version mirrors the streaming join: the line, plus its header if that is within
    the time tolerance. The fallback comes from the order table and the catalog. ``filled_ct``
    counts the columns filled from the fallback.
    """
    shop = Shop.open(spark, data_dir, zone)
    created_ms = shop.clock.epoch_ms(col("create_time"))
    lines = (
        shop.order_detail.read().withColumn("line_ms", created_ms).drop("create_time")
    )
    headers = shop.order_info.read().withColumn("header_ms", created_ms)
    headers = headers.withColumn(
        "create_date", shop.clock.day(col("header_ms")).cast("string")
    )
    catalog = shop.dimensions.skus().select(
        "sku_id", struct("sku_name", "price").alias("sku")
    )
    joined = lookup(
        deduplicate_by_id(lines, "detail_id"),
        deduplicate_by_id(headers, "order_id"),
        "order_id",
    )

    in_tolerance = is_within_line_tolerance(col("line_ms"), col("header_ms"))
    versions = {
        **{
            name: (when(in_tolerance, col(name)), col(name)) for name in _HEADER_COLUMNS
        },
        "sku_id": (col("sku_id"), lit(None)),
        "sku_name": (col("sku_name"), col("sku.sku_name")),
        "order_price": (col("order_price"), col("sku.price")),
    }
    fill_flags = [
        primary.isNull() & fallback.isNotNull()
        for primary, fallback in versions.values()
    ]
    return lookup(joined, catalog, "sku_id").select(
        "detail_id",
        "order_id",
        *(coalesce(*pair).alias(name) for name, pair in versions.items()),
        "sku_num",
        "split_activity_amount",
        "split_coupon_amount",
        "split_total_amount",
        sum(flag.cast("int") for flag in fill_flags).alias("filled_ct"),
    )


def order_lines_sku_as_of(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Enrich each order line with its SKU attributes as of order time and their ``origin``."""
    shop = Shop.open(spark, data_dir, zone)
    attributes = ["sku_name", "price", "category3_id"]
    lines = timed(filter_not_null(shop.order_detail.read(), "sku_id"), shop.clock)
    lines = deduplicate_by_id(
        lines.select("id", "sku_id", "order_price", "event_ms"), "detail_id"
    )
    changes = parse_sku_changes(shop.changes.read()).select(
        "sku_id", col("ts_ms").alias("event_ms"), "seq", "deleted", *attributes
    )
    matched = as_of_join(
        materialize(lines),
        materialize(changes),
        ["sku_id"],
        row_id="detail_id",
        event_id="seq",
    )
    change = col("match")
    origin = (
        when(change["deleted"], "deleted")
        .when(change.isNotNull(), "change")
        .when(col("in_snapshot"), "snapshot")
        .otherwise("unknown")
    )
    return lookup(
        matched, shop.dimensions.skus(), "sku_id", found="in_snapshot"
    ).select(
        "detail_id",
        "sku_id",
        "order_price",
        origin.alias("origin"),
        *(
            when(change.isNull(), col(name)).otherwise(change[name]).alias(name)
            for name in attributes
        ),
    )


def order_source_attribution(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Attribute each order line to the buyer's last click on its SKU, with a 24-hour lookback."""
    shop = Shop.open(spark, data_dir, zone)
    lines = purchases(shop).select(
        "id", "order_id", "user_id", "sku_id", "split_total_amount", "event_ms"
    )
    clicks = extract_clicks(page_views(shop.page_log.read())).select(
        col("uid").alias("user_id"),
        "sku_id",
        "event_ms",
        "seq",
        "ch",
        "page.source_type",
    )
    matched = as_of_join(
        materialize(deduplicate_by_id(lines, "detail_id")),
        clicks,
        ["user_id", "sku_id"],
        row_id="detail_id",
        event_id="seq",
    )
    last_click = when(col("event_ms") - col("match.event_ms") <= DAY_MS, col("match"))
    return matched.select(
        "detail_id",
        "order_id",
        "sku_id",
        col("split_total_amount").alias("amount"),
        last_click["seq"].alias("click_seq"),
        last_click["ch"].alias("ch"),
        last_click["source_type"].alias("source_type"),
        (col("event_ms") - last_click["event_ms"]).alias("lag_ms"),
    )
