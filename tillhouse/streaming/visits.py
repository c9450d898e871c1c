"""Per-device page view jobs: unique visits, bounce detection, sessionization and deduplication."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    first,
    min_by,
    session_window,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse import schemas
from tillhouse.functions.clock import millis
from tillhouse.functions.event_time import (
    LIVE_LATENESS,
    format_interval,
    from_event_time,
    event_window,
    with_event_time,
)
from tillhouse.functions.measures import total
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.joins import build_pushdown_filter, unseen
from tillhouse.plans import traffic
from tillhouse.session import cached
from tillhouse.sources.base import Source
from tillhouse.sources.shop import Shop
from tillhouse.streaming.runner import Run, StreamJob, read_affected_partitions
from tillhouse.warehouse import Warehouse


def project_page_views(shop: Shop, *columns: str) -> Source:
    """Return a page view source for queries that need only device, page, time and ``columns``."""
    return shop.page_log.needing(*traffic.VIEW_COLUMNS, *columns).map(
        traffic.page_views
    )


def start_unique_visits(
    shop: Shop,
    warehouse: Warehouse,
    run: Run,
    retention: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Write the first entry page view per device and day as soon as it arrives.

    State for a day expires ``retention`` after the day ends; entries arriving later are dropped.

    ``dropDuplicates`` would keep an arbitrary entry within a micro-batch and shuffle all entries of
    a high-traffic device to one task. An aggregation avoids both. It also tracks the min and max
    batch timestamp per device and day, so an entry is emitted only in that key's first micro-batch.
    """
    job = StreamJob(shop.spark, run, "unique_visits", warehouse.unique_visits)
    record = struct(*schemas.column_names(schemas.PAGE_LOG))
    # Use local wall-clock time so that epoch-aligned daily windows match the shop's calendar days.
    entries = traffic.entries(job.follow(shop.page_log)).withColumns(
        {"event_ms": shop.clock.wall_ms(col("ts")), "batch_time": current_timestamp()}
    )
    first_entries = (
        with_event_time(entries, retention)
        .groupBy("mid", event_window(timedelta(days=1)))
        .agg(
            min_by(record, "seq").alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_news"),
        )
        .filter("is_news")
        .select("first.*")
        .withColumn("dt", shop.clock.day(col("ts")))
    )
    return job.start(first_entries, warehouse.unique_visits.append, "update")


def start_jumps(
    shop: Shop,
    warehouse: Warehouse,
    run: Run,
    lateness: timedelta = LIVE_LATENESS,
    cadence: timedelta = timedelta(seconds=10),
) -> StreamingQuery:
    """Write bounces: entry page views with no further view in the same visit within ten seconds.

    Views are buffered in the state store, in windows that slide by ``cadence`` and overlap by ten
    seconds. When the watermark closes a window, it holds every view needed to classify the entries
    before the overlap. State is thus partitioned by view, and no task buffers all of a device's
    views. Full records are kept only for entries, and only in the window that classifies them.

    A longer cadence duplicates fewer views in state but adds latency. It is fixed at first start.
    """
    job = StreamJob(shop.spark, run, "jumps", warehouse.jumps)
    cadence = timedelta(
        milliseconds=job.decide_once("cadence", lambda: millis(cadence))
    )
    window_duration = cadence + traffic.BOUNCE_TIMEOUT
    views = shop.page_log.map(traffic.page_views)
    job.flush_after([project_page_views(shop)], window_duration + lateness)

    record = struct(*schemas.column_names(schemas.PAGE_LOG))
    is_before_overlap = col("ts") < from_event_time(col("window.start")) + millis(
        cadence
    )
    windowed_views = (
        job.watermarked(job.follow(views), lateness)
        .withColumns(
            {
                "window": event_window(window_duration, cadence),
                "is_entry": traffic.is_entry(),
            }
        )
        .withColumn("candidate", when(col("is_entry") & is_before_overlap, record))
        .groupBy("window", "mid", "seq")
        .agg(*(first(name).alias(name) for name in ("ts", "is_entry", "candidate")))
    )

    def write_bounces(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.withColumn("window", col("window.start"))) as views:
            classified_df = traffic.with_bounce_reason(views, ["mid", "window"])
            bounces = filter_not_null(classified_df, "candidate", "reason").select(
                "candidate.*", "reason"
            )
            warehouse.jumps.append(
                bounces.withColumn("dt", shop.clock.day(col("ts"))), batch_id
            )

    return job.start(windowed_views, write_bounces)


def start_sessions(
    shop: Shop, warehouse: Warehouse, run: Run, lateness: timedelta = timedelta(hours=6)
) -> StreamingQuery:
    """Write each device's sessions once they close after thirty minutes of inactivity.

    A single late view can merge two sessions, so the default watermark delay is several hours.
    """
    job = StreamJob(shop.spark, run, "sessions", warehouse.sessions)
    views = shop.page_log.map(traffic.page_views)
    job.flush_after([views], traffic.SESSION_TIMEOUT + lateness)
    events = job.follow(views).select(
        "mid", "event_ms", "page.during_time", traffic.is_entry().alias("is_entry")
    )
    sessions = (
        job.watermarked(events, lateness)
        .groupBy(
            "mid",
            session_window("event_time", format_interval(traffic.SESSION_TIMEOUT)),
        )
        .agg(
            F.min("event_ms").alias("start_ts"),
            F.max("event_ms").alias("end_ts"),
            count("*").alias("pv_ct"),
            count_if("is_entry").alias("entry_ct"),
            total("during_time").alias("dur_sum"),
        )
    )
    return job.start(sessions, warehouse.sessions.append)


def start_view_dedup(shop: Shop, warehouse: Warehouse, run: Run) -> StreamingQuery:
    """Deduplicate page views, keeping the first occurrence no matter how late duplicates arrive.

    Duplicates differ only in ``seq``, so they share a date partition. Checking each batch against
    the stored partitions avoids a state store as large as the log. Output is sorted by timestamp,
    so a small micro-batch reads only the Parquet pages that contain its timestamps.
    """
    dataset = warehouse.distinct_views
    job = StreamJob(shop.spark, run, "view_dedup", dataset)
    dedup_cols = [
        name for name in schemas.column_names(schemas.PAGE_LOG) if name != "seq"
    ]
    sort_cols = ["dt", "ts"]

    def write_new_views(views: DataFrame, batch_id: int) -> None:
        deduplicated_df = views.groupBy(*dedup_cols).agg(F.min("seq").alias("seq"))
        incoming_df = deduplicated_df.withColumn("dt", shop.clock.day(col("ts")))
        if batch_id == 0:
            # The first micro-batch may be the entire backlog and has no history to check against.
            dataset.append(incoming_df.sortWithinPartitions(sort_cols), batch_id)
            return
        with cached(incoming_df):
            history = read_affected_partitions(dataset, incoming_df, batch_id)
            history = history.filter(
                build_pushdown_filter("ts", incoming_df.select("ts"))
            )
            dataset.append(
                unseen(incoming_df, history, dedup_cols).sortWithinPartitions(
                    sort_cols
                ),
                batch_id,
            )

    return job.start(traffic.page_views(job.follow(shop.page_log)), write_new_views)
