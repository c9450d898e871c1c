"""Reports on gross merchandise value (GMV), payments and discounts.

The shop's dashboard defines GMV as the sum of order line unit prices, not multiplied by quantity.
The amount actually charged for a line is its ``split_total_amount``.
"""

import time
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    day,
    desc,
    expr,
    floor,
    grouping_id,
    lit,
    month,
    unix_date,
    year,
)

from tillhouse.functions.clock import SHOP_ZONE, ShopClock
from tillhouse.functions.measures import MONEY_TOTAL_TYPE, sum_money, ratio
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.joins import inner_lookup, lookup
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans.daily import MAX_EVENT_TIME_SPAN
from tillhouse.plans.orders import (
    order_lines_with_product_ids,
    is_paid_in_time,
    deduplicate_by_id,
    order_lines,
    timed,
)
from tillhouse.plans.product_stats import all_product_windows
from tillhouse.sources.shop import Shop
from tillhouse.storage.revisions import PartitionRevision
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.warehouse import Warehouse

TODAY = 0


def parse_date_keys(date_keys: Sequence[int], clock: ShopClock) -> list[date]:
    """Parse ``yyyyMMdd`` keys into sorted, distinct dates. ``TODAY`` is the shop's current date."""
    today = clock.text_of(time.time_ns() // 1_000_000)[:10]
    return sorted(
        {date.fromisoformat(today if key == TODAY else str(key)) for key in date_keys}
    )


def query_gmv_by_date(
    product_stats: DataFrame, clock: ShopClock, date_keys: Sequence[int] = (TODAY,)
) -> DataFrame:
    """Query dashboard GMV from stored product statistics, reading only the requested dates.

    Date keys are ``yyyyMMdd`` integers. ``gmv`` is null for dates with no statistics.
    """
    days = parse_date_keys(date_keys, clock)
    date_spine = product_stats.sparkSession.tvf.explode(
        lit(days).cast("array<date>")
    ).toDF("dt")
    totals = (
        product_stats.filter(col("dt").isin(*days))
        .groupBy("dt")
        .agg(sum_money("order_amount").alias("gmv"))
    )
    date_key = year("dt") * 10_000 + month("dt") * 100 + day("dt")
    return lookup(date_spine, totals, "dt").select(
        date_key.alias("date_key"), lit(0).alias("status"), "gmv"
    )


def gmv_on_day(
    spark: SparkSession,
    data_dir: str,
    date_keys: Sequence[int] = (20240229, 20240301, 20240401),
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Return dashboard GMV for the requested dates from stored product statistics.

    If ``data_dir`` has no product statistics table, statistics for just those dates are first
    computed and written to a scratch location.
    """
    clock = ShopClock(zone)
    days = parse_date_keys(date_keys, clock)
    stats = Warehouse(spark, data_dir).product_stats
    if not stats.location.exists():
        stats = Warehouse(spark, new_scratch_path(spark).path).product_stats
        windows = all_product_windows(
            Shop.open(spark, data_dir, zone).near(days, MAX_EVENT_TIME_SPAN)
        )
        stats.replace_days(windows, dict.fromkeys(days, PartitionRevision()))
    return query_gmv_by_date(stats.read(days), clock, date_keys)


def gmv_by_day(spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE) -> DataFrame:
    """Report daily GMV with net revenue, cumulative GMV and the day-over-day ratio."""
    daily_totals = (
        filter_not_null(order_lines(Shop.open(spark, data_dir, zone)), "sku_id")
        .groupBy("dt")
        .agg(
            sum_money("order_price").alias("gmv"),
            sum_money("split_total_amount").alias("net_amount"),
            count_distinct("order_id").alias("order_ct"),
        )
    )
    # An unpartitioned window is safe here: one row per day fits in a single task.
    date_window = Window.orderBy(unix_date("dt"))
    return daily_totals.withColumns(
        {
            "running_gmv": F.sum("gmv").over(date_window).cast(MONEY_TOTAL_TYPE),
            "ratio_to_prior": ratio(
                "gmv", F.sum("gmv").over(date_window.rangeBetween(-1, -1))
            ),
        }
    )


def trademark_top_gmv(
    spark: SparkSession, data_dir: str, top: int = 10, zone: str = SHOP_ZONE
) -> DataFrame:
    """Rank the trademarks with the highest GMV on each day."""
    shop = Shop.open(spark, data_dir, zone)
    totals = (
        filter_not_null(order_lines_with_product_ids(shop), "tm_id")
        .groupBy("dt", "tm_id")
        .agg(
            sum_money("order_price").alias("gmv"),
            count_distinct("order_id").alias("order_ct"),
        )
    )
    top_trademarks = top_per_group(totals, ["dt"], [desc("gmv"), "tm_id"], top)
    return lookup(top_trademarks, shop.dimensions.trademarks(), "tm_id").select(
        "dt", "rank_no", "tm_id", "tm_name", "gmv", "order_ct"
    )


def gmv_rollup(spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE) -> DataFrame:
    """Roll up revenue, orders and buyers by shop (level 0), category, trademark and product (3)."""
    hierarchy = ["category3_id", "tm_id", "spu_id"]
    level = lit(len(hierarchy)) - bit_count(grouping_id())
    return (
        order_lines_with_product_ids(Shop.open(spark, data_dir, zone))
        .rollup(*hierarchy)
        .agg(
            level.alias("level"),
            sum_money("order_price").alias("gmv"),
            sum_money("split_total_amount").alias("net_amount"),
            count_distinct("order_id").alias("order_ct"),
            count_distinct("user_id").alias("buyer_ct"),
        )
        .select("level", *hierarchy, "gmv", "net_amount", "order_ct", "buyer_ct")
    )


def payment_stats_daily(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Report on-time payment totals and median payment delay per day and payment method."""
    shop = Shop.open(spark, data_dir, zone)
    orders = (
        order_lines(shop).groupBy("order_id").agg(F.min("event_ms").alias("header_ms"))
    )
    payments = timed(shop.payment_info.read(), shop.clock).select(
        "id", "order_id", "event_ms", "payment_type", "total_amount", "callback_time"
    )
    paid_ms = col("event_ms")
    header_ms = col("header_ms")
    totals = (
        inner_lookup(deduplicate_by_id(payments, "payment_id"), orders, "order_id")
        .filter(is_paid_in_time(paid_ms, header_ms))
        .withColumn("delay", floor((paid_ms - header_ms) / 1000))
        .groupBy(shop.clock.day(paid_ms).alias("dt"), "payment_type")
        .agg(
            count("*").alias("payment_ct"),
            count("callback_time").alias("confirmed_ct"),
            count_distinct("order_id").alias("order_ct"),
            sum_money("total_amount").alias("amount"),
            # The exact percentile keeps one counter per distinct value; delay has at most 901.
            expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias(
                "median_delay"
            ),
        )
    )
    labels = shop.dimensions.code_labels().withColumnRenamed("code", "payment_type")
    return lookup(totals, labels, "payment_type").select(
        "dt",
        "payment_type",
        "label",
        "payment_ct",
        "confirmed_ct",
        "order_ct",
        "amount",
        col("median_delay").cast("bigint"),
    )


def discount_stats_daily(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Report promotion and coupon discounts and their share of list value per day and category."""
    is_discounted = (col("split_activity_amount") > 0) | (
        col("split_coupon_amount") > 0
    )
    amounts = {
        "list_amount": col("order_price") * col("sku_num"),
        "activity_amount": col("split_activity_amount"),
        "coupon_amount": col("split_coupon_amount"),
    }
    order_totals = (
        order_lines_with_product_ids(Shop.open(spark, data_dir, zone))
        .groupBy("dt", "category3_id", "order_id")
        .agg(
            *(F.sum(amount).alias(name) for name, amount in amounts.items()),
            bool_or(is_discounted).alias("is_discounted"),
        )
    )
    totals = order_totals.groupBy("dt", "category3_id").agg(
        *(sum_money(name).alias(name) for name in amounts),
        count("*").alias("order_ct"),
        count_if("is_discounted").alias("discounted_order_ct"),
    )
    discount_amount = col("activity_amount") + col("coupon_amount")
    return totals.withColumn("discount_rate", ratio(discount_amount, "list_amount"))
