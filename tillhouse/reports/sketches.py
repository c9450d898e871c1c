"""Approximate reports that use fixed-size sketches to avoid the large shuffles of exact queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.clock import ALL_DAYS, SHOP_ZONE, DayRange
from tillhouse.functions.text import phrase
from tillhouse.operators.columns import union_all, with_computed_column
from tillhouse.plans.traffic import (
    extract_clicks,
    entries,
    page_views,
    extract_searches,
    explode_sku_displays,
)
from tillhouse.sources.shop import Shop
from tillhouse.storage.replaced import replace_days

# 2^14 HLL registers give a standard error of 0.8% in at most 8 KB. Small sets use far less space.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# With this many counters, the error in a phrase's count is well under 0.05% of all searches.
_MAX_TRACKED_PHRASES = 10_000
_FREQUENT_SHARE = 0.0015
_HOUR_MS = 3_600_000

_ROLLUP_LEVELS = {
    "day_channel_area": ("dt", "ch", "ar"),
    "day_channel": ("dt", "ch"),
    "day": ("dt",),
    "channel": ("ch",),
}


def approx_visitors_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Estimate distinct devices per day, channel and area, with rollup subtotals.

    Only ``days`` are read from the log. Their sketches are stored alongside those of earlier runs,
    and estimates are computed from all stored sketches. If no range is given, only dates with
    entry views in the log are overwritten.
    """
    shop = Shop.open(spark, data_dir, zone).around(days)
    daily_sketches = (
        entries(shop.page_log.read())
        .groupBy(shop.clock.day(col("ts")).alias("dt"), "ch", "ar")
        .agg(count("*").alias("entry_ct"), _device_sketch(lit(True)).alias("devices"))
    )
    stored = replace_days(
        daily_sketches,
        output_dir,
        "visitor_sketches",
        days,
        keep_absent=days == ALL_DAYS,
    )
    return combine_visitor_sketches(stored)


def combine_visitor_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily HLL sketches to estimate distinct devices at each rollup level."""
    keys = _ROLLUP_LEVELS["day_channel_area"]
    grouping_sets = [
        struct(
            lit(level).alias("level"),
            *(when(lit(key in level_keys), col(key)).alias(key) for key in keys),
        )
        for level, level_keys in _ROLLUP_LEVELS.items()
    ]
    return (
        sketches.select(inline(array(*grouping_sets)), "entry_ct", "devices")
        .groupBy("level", *keys)
        .agg(
            F.sum("entry_ct").alias("entry_ct"),
            hll_sketch_estimate(hll_union_agg("devices")).alias("device_ct"),
        )
    )


def approx_sku_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct device counts for each SKU's impressions and clicks."""
    views = page_views(Shop.open(spark, data_dir).page_log.read())
    interactions = union_all(
        explode_sku_displays(views).select(
            "sku_id", "mid", lit(False).alias("is_click")
        ),
        extract_clicks(views).select("sku_id", "mid", lit(True).alias("is_click")),
    )
    is_click = col("is_click")
    return interactions.groupBy("sku_id").agg(
        count_if(~is_click).alias("display_ct"),
        count_if(is_click).alias("click_ct"),
        hll_sketch_estimate(_device_sketch(~is_click)).alias("shown_devices"),
        hll_sketch_estimate(_device_sketch(is_click)).alias("click_devices"),
    )


def approx_dwell_percentiles(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time per day and page."""
    shop = Shop.open(spark, data_dir, zone)
    percentiles = (50, 90, 99)
    dwell_ms = col("page.during_time")
    quantiles = percentile_approx(
        dwell_ms, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        page_views(shop.page_log.read())
        .filter(dwell_ms >= 0)
        .groupBy(shop.clock.day(col("ts")).alias("dt"), "page.page_id")
        .agg(count("*").alias("view_ct"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}_ms": col("quantiles")[i] for i, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def approx_top_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the search phrases that make up about 0.15% or more of all searches, in one pass."""
    queries = extract_searches(page_views(Shop.open(spark, data_dir).page_log.read()))
    phrases = with_computed_column(queries, "phrase", phrase(col("text"))).filter(
        col("phrase") != ""
    )
    # Pre-aggregate by hour so a single task does not have to merge every input task's sketch.
    hourly_sketches = phrases.groupBy(floor(col("event_ms") / _HOUR_MS)).agg(
        expr(f"approx_top_k_accumulate(phrase, {_MAX_TRACKED_PHRASES})").alias(
            "sketch"
        ),
        count("*").alias("search_ct"),
    )
    combine_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_PHRASES})"
    # Request twice as many phrases as can meet the threshold, to allow for estimation error.
    top_k = int(2 / _FREQUENT_SHARE)
    # Group by a constant so empty input yields no rows instead of an empty sketch, which Spark rejects.
    summary = hourly_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_estimate({combine_sql}, {top_k})").alias("leaders"),
        F.sum("search_ct").alias("total_ct"),
    )
    top_phrases = summary.select(
        inline("leaders").alias("phrase", "search_ct"), "total_ct"
    )
    return top_phrases.filter(col("search_ct") >= _FREQUENT_SHARE * col("total_ct"))


def _device_sketch(condition: Column) -> Column:
    # Hash the device ID first, because the sketch would skip an empty string.
    return hll_sketch_agg(when(condition, xxhash64("mid")), _HLL_LG_CONFIG_K)
