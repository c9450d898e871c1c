"""Streaming jobs that update dashboard tables while their windows are still open."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.event_time import event_window, window_bounds, with_event_time
from tillhouse.functions.measures import MONEY_TOTAL_TYPE, sum_money
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.joins import null_safe_semi_join, null_safe_anti_join
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans.traffic import extract_clicks, page_views
from tillhouse.session import cached
from tillhouse.sources.shop import Shop
from tillhouse.streaming.orders import DEFAULT_SALT_BUCKETS, join_order_streams
from tillhouse.streaming.runner import Run, StreamJob, read_affected_partitions
from tillhouse.warehouse import Warehouse

TREND_WINDOW_DURATION = timedelta(hours=1)
TREND_SLIDE_DURATION = timedelta(minutes=10)
TREND_TOP_N = 10


def start_trending_skus(
    shop: Shop,
    warehouse: Warehouse,
    run: Run,
    retention: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Maintain the top ten SKUs by clicks in one-hour windows that slide every ten minutes.

    Late clicks update a window until ``retention`` after it ends. Counts only increase, so it is
    enough to re-rank the stored top ten together with the SKUs whose counts just changed.
    """
    job = StreamJob(shop.spark, run, "trending_skus")
    table = warehouse.trending_skus
    clicks = extract_clicks(page_views(job.follow(shop.page_log))).select(
        "sku_id", "event_ms"
    )
    counts = (
        with_event_time(clicks, retention)
        .groupBy(event_window(TREND_WINDOW_DURATION, TREND_SLIDE_DURATION), "sku_id")
        .agg(count("*").alias("click_ct"))
        .withColumns(window_bounds(shop.clock))
        .drop("window")
    )

    def upsert_rankings(updated_counts: DataFrame, _batch_id: int) -> None:
        with cached(updated_counts):
            stored_top_skus = null_safe_semi_join(
                table.read(), updated_counts.select("stt").distinct(), ["stt"]
            )
            unchanged_counts = null_safe_anti_join(
                stored_top_skus.drop("rank_no"), updated_counts, ["stt", "sku_id"]
            )
            order_by = [desc("click_ct"), "sku_id"]
            table.upsert(
                top_per_group(
                    updated_counts.unionByName(unchanged_counts),
                    ["stt"],
                    order_by,
                    TREND_TOP_N,
                )
            )

    return job.start(counts, upsert_rankings, "update")


def start_running_gmv(
    shop: Shop,
    warehouse: Warehouse,
    run: Run,
    retention: timedelta = timedelta(hours=24),
    spread: int = DEFAULT_SALT_BUCKETS,
) -> StreamingQuery:
    """Maintain hourly gross merchandise value (GMV) and its daily running total.

    Orders that arrive up to ``retention`` late update their hour and the later hours of that day.
    Hourly totals are recomputed from stored per-order values rather than incremented, so
    micro-batch retries are idempotent.
    """
    order_values = warehouse.order_values
    table = warehouse.hourly_gmv
    job = StreamJob(shop.spark, run, "running_gmv", order_values)
    hour = F.hour(shop.clock.wall_time(col("event_ms"))).alias("hour_of_day")
    sales = filter_not_null(join_order_streams(job, shop, retention, spread), "sku_id")

    def upsert_hourly_gmv(batch: DataFrame, batch_id: int) -> None:
        per_order = batch.groupBy(*table.keys, "order_id")
        with cached(per_order.agg(sum_money("order_price").alias("gmv"))) as new_values:
            existing_values = read_affected_partitions(
                order_values, new_values, batch_id
            )
            table.upsert(
                _recompute_affected_days(new_values, existing_values, table.read())
            )
            order_values.append(new_values, batch_id)

    return job.start(
        sales.select("dt", hour, "order_id", "order_price"), upsert_hourly_gmv
    )


def _recompute_affected_days(
    new_values: DataFrame, existing_values: DataFrame, hourly_gmv: DataFrame
) -> DataFrame:
    """Return updated GMV rows for all hours of the days that have new order values."""
    key_columns = ["dt", "hour_of_day"]
    affected_hours = new_values.select(*key_columns).distinct()
    recomputed_hours = (
        new_values.unionByName(
            null_safe_semi_join(existing_values, affected_hours, key_columns)
        )
        .groupBy(*key_columns)
        .agg(
            sum_money("gmv").alias("gmv"), count_distinct("order_id").alias("order_ct")
        )
    )
    unchanged_hours = null_safe_anti_join(
        null_safe_semi_join(hourly_gmv, affected_hours, ["dt"]),
        affected_hours,
        key_columns,
    ).drop("day_gmv")
    running_total = F.sum("gmv").over(Window.partitionBy("dt").orderBy("hour_of_day"))
    return recomputed_hours.unionByName(unchanged_hours).withColumn(
        "day_gmv", running_total.cast(MONEY_TOTAL_TYPE)
    )
