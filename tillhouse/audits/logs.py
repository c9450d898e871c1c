"""Data quality checks for the app log and the page topic."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    input_file_name,
    is_variant_null,
    lit,
    struct,
    try_variant_get,
)

from tillhouse.functions.clock import SHOP_ZONE
from tillhouse.functions.json_text import allow_duplicate_keys, parse_document, text_at
from tillhouse.functions.measures import ratio, total
from tillhouse.functions.values import epoch_ms_or_null
from tillhouse.operators.columns import with_computed_column
from tillhouse.plans.traffic import page_views, with_late_flag
from tillhouse.sources.shop import Shop
from tillhouse.storage.appended import AppendOnlyDataset

_SECTION_PATHS = {
    "root": "$",
    "common": "$.common",
    "page": "$.page",
    "start": "$.start",
}


def log_field_profile(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Count daily occurrences and nulls of each field in valid log lines to detect schema drift."""
    shop = Shop.open(spark, data_dir, zone)
    sections = [
        struct(
            lit(section).alias("section"),
            try_variant_get("document", path, "map<string,variant>").alias("members"),
        )
        for section, path in _SECTION_PATHS.items()
    ]
    day = shop.clock.day(epoch_ms_or_null(col("received_ms")))
    allow_duplicate_keys(spark)
    return (
        with_computed_column(shop.app_log.read(), "document", parse_document("line"))
        .filter(text_at("document", "$.common.mid").isNotNull())
        .select(day.alias("dt"), inline(array(*sections)))
        .select("dt", "section", explode("members").alias("field", "value"))
        .groupBy("dt", "section", "field")
        .agg(
            count("*").alias("line_ct"),
            count_if(is_variant_null("value")).alias("null_ct"),
        )
    )


def late_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page views that arrived after their ten-second window could have been closed."""
    views = page_views(Shop.open(spark, data_dir).page_log.read()).select(
        "seq", "mid", "ts"
    )
    late_views = with_late_flag(views).filter("is_late").drop("is_late")
    return late_views.withColumn("behind_ms", col("high_ts") - col("ts"))


def lateness_loss_curve(
    spark: SparkSession,
    data_dir: str,
    lateness_thresholds: Sequence[int] = (2, 10, 60, 600, 3600, 21600, 86400),
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Report the maximum daily number of views dropped at each lateness threshold (in seconds)."""
    shop = Shop.open(spark, data_dir, zone)
    lateness_ms = col("high_ts") - col("window_end")
    late_counts = [
        struct(
            lit(seconds).alias("lateness_seconds"),
            count_if(lateness_ms >= seconds * 1000).alias("late_ct"),
        )
        for seconds in lateness_thresholds
    ]
    return (
        with_late_flag(page_views(shop.page_log.read()).select("seq", "ts"))
        .groupBy(shop.clock.day(col("ts")).alias("dt"))
        .agg(count("*").alias("view_ct"), array(*late_counts).alias("losses"))
        .select("dt", "view_ct", inline("losses"))
        .withColumn("late_share", ratio("late_ct", "view_ct"))
        .select("dt", "lateness_seconds", "view_ct", "late_ct", "late_share")
    )


def new_visitor_flag_audit(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Compare, per day, the devices flagged as new with those seen for the first time."""
    shop = Shop.open(spark, data_dir, zone)
    device_days = (
        page_views(shop.page_log.read())
        .groupBy("mid", shop.clock.day(col("ts")).alias("dt"))
        .agg(bool_or(col("is_new").eqNullSafe("1")).alias("claims"))
        # Aggregating to one row per device and day keeps hot devices from skewing the window.
        .withColumn(
            "is_first", col("dt") == F.min("dt").over(Window.partitionBy("mid"))
        )
    )
    is_flagged_new = col("claims")
    is_first = col("is_first")
    return device_days.groupBy("dt").agg(
        count("*").alias("device_ct"),
        count_if(is_first).alias("first_seen_ct"),
        count_if(is_flagged_new).alias("claimed_ct"),
        count_if(is_flagged_new & ~is_first).alias("false_claim_ct"),
        count_if(is_first & ~is_flagged_new).alias("unclaimed_ct"),
    )


def stored_page_days(pages: AppendOnlyDataset, first_open_day: date) -> DataFrame:
    """Summarize each daily partition of stored page records, including its file count."""
    daily_stats = (
        pages.read()
        .withColumn("file", input_file_name())
        .groupBy("dt")
        .agg(
            count("*").alias("row_ct"),
            count_distinct("mid").alias("device_ct"),
            total(array_size("displays.pos_id")).alias("display_ct"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count_distinct("file").alias("file_ct"),
        )
    )
    is_closed = coalesce(col("dt") < first_open_day, lit(False)).alias("closed")
    return daily_stats.select("dt", is_closed, *daily_stats.columns[1:])
