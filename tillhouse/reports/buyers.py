"""Reports on buyer demographics, repeat purchases and cart conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, floor, when

from tillhouse import codes
from tillhouse.functions.clock import DAY_MS, SHOP_ZONE, age_on
from tillhouse.functions.measures import sum_money, ratio
from tillhouse.functions.values import parse_birthday
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import first_after
from tillhouse.plans.orders import (
    order_lines_with_product_ids,
    deduplicate_by_id,
    purchases,
    timed,
)
from tillhouse.sources.shop import Shop
from tillhouse.storage.scratch import materialize


def buyer_demographics(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Break down each category's buyers and revenue by gender and age at order time."""
    shop = Shop.open(spark, data_dir, zone)
    users = shop.dimensions.users().withColumn(
        "birthday", parse_birthday(col("birthday"))
    )
    birthday = col("birthday")
    age = age_on(col("dt"), birthday)
    age_band = (
        when(birthday.isNull() | (birthday > col("dt")), "unknown")
        .when(age < 25, "under_25")
        .when(age < 35, "25_34")
        .when(age < 50, "35_49")
        .otherwise("50_plus")
    )
    return (
        lookup(order_lines_with_product_ids(shop), users, "user_id")
        .groupBy(
            "category3_id",
            col("user_gender").alias("gender"),
            age_band.alias("age_band"),
        )
        .agg(
            count_distinct("user_id").alias("buyer_ct"),
            count_distinct("order_id").alias("order_ct"),
            sum_money("split_total_amount").alias("amount"),
        )
    )


def trademark_repeat_buyers(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Compute repeat buyer counts and the repeat purchase rate for each trademark."""
    shop = Shop.open(spark, data_dir, zone)
    buyers = (
        filter_not_null(order_lines_with_product_ids(shop), "tm_id", "user_id")
        .groupBy("tm_id", "user_id")
        .agg(
            (F.min("order_id") != F.max("order_id")).alias("ordered_again"),
            (F.min("dt") != F.max("dt")).alias("came_back"),
        )
    )
    trademark_stats = buyers.groupBy("tm_id").agg(
        count("*").alias("buyer_ct"),
        count_if("ordered_again").alias("repeat_buyer_ct"),
        count_if("came_back").alias("later_day_buyer_ct"),
    )
    return lookup(trademark_stats, shop.dimensions.trademarks(), "tm_id").select(
        "tm_id",
        "tm_name",
        "buyer_ct",
        "repeat_buyer_ct",
        "later_day_buyer_ct",
        ratio("repeat_buyer_ct", "buyer_ct").alias("repeat_rate"),
    )


def cart_conversion(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Report whether and how soon each add-to-cart event converted to an order within 24 hours."""
    shop = Shop.open(spark, data_dir, zone)
    join_keys = ["user_id", "sku_id"]
    cart_events = shop.sku_events.read().filter(col("source_table") == codes.CARTS)
    carts = timed(filter_not_null(cart_events, *join_keys), shop.clock).select(
        "id", *join_keys, "event_ms"
    )
    matched = as_of_join(
        materialize(deduplicate_by_id(carts, "cart_id")),
        materialize(
            purchases(shop).select(*join_keys, "order_id", "event_ms").distinct()
        ),
        join_keys,
        row_id="cart_id",
        event_id="order_id",
        pick=first_after,
    )
    wait_ms = col("match.event_ms") - col("event_ms")
    is_converted = wait_ms <= DAY_MS
    return matched.select(
        "cart_id",
        *join_keys,
        shop.clock.day(col("event_ms")).alias("dt"),
        when(is_converted, col("match.order_id")).alias("order_id"),
        when(is_converted, floor(wait_ms / 1000)).alias("wait_seconds"),
    )
