"""Batch jobs that rebuild and repair statistics.

A job that takes ``days`` reads only the input near that range and overwrites only its partitions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    substring,
    when,
)

from tillhouse.batch.rebuilt import overwrite_day_partitions
from tillhouse.functions.clock import ALL_DAYS, SHOP_ZONE, DayRange
from tillhouse.functions.event_time import event_window, window_bounds, with_event_time
from tillhouse.functions.measures import sum_money, ratio, total
from tillhouse.operators.joins import lookup
from tillhouse.plans import product_stats, visitor_stats
from tillhouse.plans.orders import order_lines
from tillhouse.plans.province_stats import province_windows
from tillhouse.plans.traffic import is_entry, page_views, with_late_flag
from tillhouse.session import cached
from tillhouse.sources.shop import Shop
from tillhouse.storage.daily import DailyDataset
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.replaced import replace_days
from tillhouse.storage.scratch import resolve_output_dir
from tillhouse.warehouse import Warehouse

_REPAIRED_WINDOW_SCHEMA = """
    stt string, edt string, vc string, ch string, ar string, is_new string, on_time_ct bigint,
    late_ct bigint, pv_ct bigint, sv_ct bigint, dur_sum bigint"""


def product_stats_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Rebuild the ten-second product statistics, with product names."""
    windows = product_stats.all_product_windows(
        Shop.open(spark, data_dir, zone).around(days)
    )
    return overwrite_day_partitions(
        windows, output_dir, "product_stats", "product_windows", days
    )


def visitor_stats_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Rebuild the ten-second visitor statistics."""
    shop = Shop.open(spark, data_dir, zone).around(days)
    events = visitor_stats.all_events(page_views(shop.page_log.read()), shop.clock)
    windows = visitor_stats.visitor_windows(with_event_time(events), shop.clock)
    stats = _with_window_day(windows)
    return overwrite_day_partitions(
        stats, output_dir, "visitor_stats", "visitor_windows", days
    )


def province_stats_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Rebuild the ten-second province statistics, omitting the processing timestamp."""
    shop = Shop.open(spark, data_dir, zone).around(days)
    lines = lookup(order_lines(shop), shop.dimensions.provinces(), "province_id")
    stats = _with_window_day(province_windows(with_event_time(lines), shop.clock))
    columns = stats.drop("ts").columns
    return overwrite_day_partitions(
        stats, output_dir, "province_stats", "province_windows", days, columns
    )


def product_stats_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Rebuild daily product statistics, counting distinct orders over the whole day."""
    shop = Shop.open(spark, data_dir, zone).around(days)
    totals = product_stats.aggregate_daily_totals(
        product_stats.all_events(shop), shop.clock
    )
    return replace_days(totals, output_dir, "product_days", days)


def visitor_stats_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Rebuild daily traffic per channel and new-visitor flag, with bounce rate and visit depth."""
    shop = Shop.open(spark, data_dir, zone).around(days)
    totals = (
        visitor_stats.all_events(page_views(shop.page_log.read()), shop.clock)
        .groupBy(shop.clock.day(col("event_ms")).alias("dt"), "ch", "is_new")
        .agg(*visitor_stats.measure_aggregates())
        .withColumns(
            {
                "jump_rate": ratio("uj_ct", "sv_ct"),
                "pages_per_visit": ratio("pv_ct", "sv_ct"),
                "ms_per_visit": ratio("dur_sum", "sv_ct"),
            }
        )
    )
    return replace_days(totals, output_dir, "visitor_days", days)


def province_stats_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Rebuild daily orders, buyers and revenue per province, with its share of daily revenue."""
    shop = Shop.open(spark, data_dir, zone).around(days)
    totals = (
        order_lines(shop)
        .groupBy("dt", "province_id")
        .agg(
            count("*").alias("line_ct"),
            count_distinct("order_id").alias("order_ct"),
            count_distinct("user_id").alias("buyer_ct"),
            sum_money("split_total_amount").alias("order_amount"),
        )
    )
    daily_revenue = F.sum("order_amount").over(Window.partitionBy("dt"))
    report = lookup(totals, shop.dimensions.provinces(), "province_id").select(
        "dt",
        "province_id",
        "province_name",
        "province_iso_code",
        "line_ct",
        "order_ct",
        "buyer_ct",
        "order_amount",
        ratio("order_amount", daily_revenue).alias("share"),
    )
    return replace_days(report, output_dir, "province_days", days)


def visitor_stats_late_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Correct the stored visitor windows that missed late page views, and return those windows.

    Missing windows are first inserted with on-time views only, as a streaming job would emit them.
    Windows with late views are then upserted only if they changed, so a rerun writes nothing.

    If ``output_dir`` is a warehouse, its stale ``visitor_stats`` partitions are also rebuilt. Each
    day is rebuilt in full because a late view can invalidate a bounce in another window.
    """
    shop = Shop.open(spark, data_dir, zone)
    dimension_cols = visitor_stats.DIMENSION_COLUMNS
    table = KeyedTable(
        resolve_output_dir(spark, output_dir) / "repaired_windows",
        _REPAIRED_WINDOW_SCHEMA,
        ["stt", *dimension_cols],
    )
    views = page_views(shop.page_log.read()).select(
        "seq",
        "ts",
        "event_ms",
        *dimension_cols,
        "page.during_time",
        is_entry().alias("is_entry"),
    )
    is_on_time = ~col("is_late")
    windows = (
        with_event_time(with_late_flag(views))
        .groupBy(event_window(), *dimension_cols)
        .agg(
            count_if(is_on_time).alias("on_time_ct"),
            count_if("is_late").alias("late_ct"),
            count("*").alias("pv_ct"),
            count_if("is_entry").alias("sv_ct"),
            total("during_time").alias("dur_sum"),
            count_if(is_on_time & col("is_entry")).alias("on_time_sv_ct"),
            total(when(is_on_time, col("during_time"))).alias("on_time_dur_sum"),
        )
        .withColumns(window_bounds(shop.clock))
    )
    on_time_measures = {
        "late_ct": lit(0).cast("bigint"),
        "pv_ct": col("on_time_ct"),
        "sv_ct": col("on_time_sv_ct"),
        "dur_sum": col("on_time_dur_sum"),
    }
    with cached(windows):
        table.insert_missing(
            windows.filter(col("on_time_ct") > 0).withColumns(on_time_measures)
        )
        table.upsert_changed(windows.filter(col("late_ct") > 0))
    corrected = table.read().filter(col("late_ct") > 0)
    if output_dir is not None:
        for day in _find_stale_days(
            corrected, Warehouse(spark, output_dir).visitor_stats
        ):
            visitor_stats_rebuild(spark, data_dir, output_dir, DayRange(day, day), zone)
    return corrected


def _find_stale_days(corrected: DataFrame, dataset: DailyDataset) -> list[date]:
    """Return the stored days where a corrected window is missing or has different measures."""
    if not (days := list(dataset.days())):
        return []
    comparison_cols = [
        "dt",
        "stt",
        *visitor_stats.DIMENSION_COLUMNS,
        "pv_ct",
        "sv_ct",
        "dur_sum",
    ]
    expected = (
        _with_window_day(corrected).filter(col("dt").isin(days)).select(comparison_cols)
    )
    unmatched = expected.subtract(dataset.read().select(comparison_cols))
    return sorted(row.dt for row in unmatched.select("dt").distinct().collect())


def _with_window_day(windows: DataFrame) -> DataFrame:
    return windows.withColumn("dt", substring("stt", 1, 10).cast("date"))
