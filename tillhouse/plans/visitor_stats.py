"""Unique visitor, page view, session, bounce and dwell time metrics per audience segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse import schemas
from tillhouse.functions.clock import ShopClock
from tillhouse.functions.event_time import event_window, window_bounds
from tillhouse.functions.measures import total
from tillhouse.operators.columns import union_all
from tillhouse.plans.traffic import get_first_daily_visits, is_entry, with_bounce_reason
from tillhouse.storage.scratch import materialize

DIMENSION_COLUMNS = ("vc", "ch", "ar", "is_new")
MEASURES = ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")


def view_events(views: DataFrame) -> DataFrame:
    """Map each view to an event with page view, session start and dwell time measures."""
    return views.select(*DIMENSION_COLUMNS, "event_ms", *_view_measures())


def visitor_events(unique_visits: DataFrame) -> DataFrame:
    """Map each first daily visit to a unique visitor event."""
    return unique_visits.select(*DIMENSION_COLUMNS, "event_ms", lit(1).alias("uv_ct"))


def bounce_events(bounces: DataFrame) -> DataFrame:
    """Map each bounce to an event with ``uj_ct`` set to 1."""
    return bounces.select(*DIMENSION_COLUMNS, "event_ms", lit(1).alias("uj_ct"))


def all_events(views: DataFrame, clock: ShopClock) -> DataFrame:
    """Derive view, visitor and bounce events from a complete batch of page views."""
    projected = views.select(
        "seq",
        "mid",
        "ts",
        "event_ms",
        *DIMENSION_COLUMNS,
        is_entry().alias("is_entry"),
        *_view_measures()
    )
    # Materialize the projection: hot device keys are found, aggregated and scanned in separate passes.
    projected = materialize(projected)
    flagged = with_bounce_reason(projected).withColumn(
        "uj_ct", col("reason").isNotNull().cast("int")
    )
    entries = projected.filter("is_entry").select(
        "seq", "mid", "ts", "event_ms", *DIMENSION_COLUMNS
    )
    events = union_all(flagged, visitor_events(get_first_daily_visits(entries, clock)))
    return events.select(*DIMENSION_COLUMNS, "event_ms", *MEASURES)


def measure_aggregates() -> list[Column]:
    """Return an aggregate expression that sums each measure."""
    return [total(name).alias(name) for name in MEASURES]


def visitor_windows(events: DataFrame, clock: ShopClock) -> DataFrame:
    """Aggregate batch or streaming events by audience segment and event-time window."""
    return (
        events.groupBy(event_window(), *DIMENSION_COLUMNS)
        .agg(*measure_aggregates(), F.min("event_ms").alias("ts"))
        .withColumns(window_bounds(clock))
        .select(*schemas.column_names(schemas.VISITOR_STATS))
    )


def _view_measures() -> list[Column]:
    return [
        lit(1).alias("pv_ct"),
        is_entry().cast("int").alias("sv_ct"),
        col("page.during_time").alias("dur_sum"),
    ]
