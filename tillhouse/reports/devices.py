"""Reports on active devices, retention and app startup time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tillhouse.functions.clock import SHOP_ZONE
from tillhouse.functions.measures import ratio
from tillhouse.operators.quantiles import mark_percentile
from tillhouse.plans.app_log import parse_lines, start_records
from tillhouse.plans.traffic import entries
from tillhouse.sources.shop import Shop
from tillhouse.storage.scratch import materialize

_DAYS_PER_WEEK = 7
_MISSING_TIME = -1


def device_retention(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Compute day-N device retention, with cohorts defined by first active date."""
    active_counts = (
        _get_active_days(Shop.open(spark, data_dir, zone))
        .withColumn("cohort_dt", F.min("dt").over(Window.partitionBy("mid")))
        .groupBy("cohort_dt", datediff("dt", "cohort_dt").alias("day_offset"))
        .agg(count("*").alias("active_ct"))
    )
    # The whole cohort is active on day 0, so the maximum active count is the cohort size.
    cohort_ct = (
        F.max("active_ct").over(Window.partitionBy("cohort_dt")).alias("cohort_ct")
    )
    cohort_stats = active_counts.select(
        "cohort_dt", "day_offset", cohort_ct, "active_ct"
    )
    return cohort_stats.withColumn("retention", ratio("active_ct", "cohort_ct"))


def rolling_active_devices(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Compute exact daily and trailing seven-day active device counts per channel.

    Each active date expands to a seven-day range, truncated before the device's next active date.
    A device therefore appears at most once per day and channel, which avoids distinct counts.
    """
    day = col("dt")
    next_active_day = lead(day).over(Window.partitionBy("mid", "ch").orderBy(day))
    range_end = least(date_add(day, _DAYS_PER_WEEK - 1), date_sub(next_active_day, 1))
    return (
        _get_active_days(Shop.open(spark, data_dir, zone), "ch")
        .withColumn("covered", sequence(lit(0), datediff(range_end, day)))
        .select("ch", "dt", explode("covered").alias("days_later"))
        .groupBy(date_add(day, col("days_later")).alias("dt"), "ch")
        .agg(
            count_if(col("days_later") == 0).alias("day_ct"),
            count("*").alias("week_ct"),
        )
        .filter(col("day_ct") > 0)
        .withColumn("stickiness", ratio("day_ct", "week_ct"))
    )


def app_start_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report startup times and splash ad skips per operating system and app version."""
    starts = start_records(
        parse_lines(Shop.open(spark, data_dir).app_log.read(), page_parts=())
    )
    loading_bucket = greatest("loading_time", lit(_MISSING_TIME)).alias("loading_ms")
    has_ad = col("open_ad_id").isNotNull()
    histogram = starts.groupBy("os", "vc", loading_bucket).agg(
        count("*").alias("start_ct"),
        count_if(col("loading_time") >= 0).alias("timed_ct"),
        count_if(has_ad).alias("ad_ct"),
        count_if(has_ad & (col("open_ad_skip_ms") > 0)).alias("skip_ct"),
    )
    loading_ms = col("loading_ms")
    total_loading_ms = F.sum(loading_ms.cast("double") * col("timed_ct"))
    reaches_p95 = col("reaches_percentile") & (loading_ms != _MISSING_TIME)
    return (
        mark_percentile(
            materialize(histogram), ["os", "vc"], "loading_ms", "timed_ct", 95
        )
        .groupBy("os", "vc")
        .agg(
            F.sum("start_ct").alias("start_ct"),
            F.sum("timed_ct").alias("timed_ct"),
            ratio(total_loading_ms, F.sum("timed_ct")).alias("avg_loading_ms"),
            F.min(when(reaches_p95, loading_ms)).alias("p95_loading_ms"),
            F.sum("ad_ct").alias("ad_ct"),
            F.sum("skip_ct").alias("skip_ct"),
        )
    )


def _get_active_days(shop: Shop, *dimensions: str) -> DataFrame:
    """Return each device's distinct entry dates. Even a high-traffic device yields few rows."""
    day = shop.clock.day(col("ts")).alias("dt")
    return entries(shop.page_log.read()).select("mid", day, *dimensions).distinct()
