"""Event-time and windowing helpers shared by batch and streaming queries.

Rows store their time as epoch milliseconds in ``event_ms``. Spark's windows, watermarks and
stream joins use the derived ``event_time`` timestamp.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_millis, unix_millis, window

from tillhouse.functions.clock import DAY_MS, ShopClock, millis

STATS_WINDOW = timedelta(seconds=10)

# How far out of order live input may arrive before it counts as late.
LIVE_LATENESS = timedelta(seconds=2)

# A new stream starts with its watermark at the epoch and would drop the first hours of 1970, shop
# time, as late. Event time is therefore shifted forward by one day, which keeps windows aligned.
_LEAD_MS = DAY_MS


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{millis(duration)} milliseconds"


def to_event_time(ms: Column) -> Column:
    """Convert epoch milliseconds to the shifted event timestamp."""
    return timestamp_millis(ms + _LEAD_MS)


def from_event_time(event_time: Column) -> Column:
    """Convert a shifted event timestamp back to epoch milliseconds."""
    return unix_millis(event_time) - _LEAD_MS


def with_event_time(rows: DataFrame, lateness: timedelta | None = None) -> DataFrame:
    """Add ``event_time`` and, if ``lateness`` is given, a watermark with that delay."""
    events_df = rows.withColumn("event_time", to_event_time(col("event_ms")))
    return (
        events_df
        if lateness is None
        else events_df.withWatermark("event_time", format_interval(lateness))
    )


def event_window(
    duration: timedelta = STATS_WINDOW, slide: timedelta | None = None
) -> Column:
    """Return an epoch-aligned tumbling or sliding ``window`` over ``event_time``."""
    return window(
        "event_time", format_interval(duration), format_interval(slide or duration)
    )


def window_bounds(clock: ShopClock) -> dict[str, Column]:
    """Return the ``window`` start (``stt``) and end (``edt``) as shop-local timestamp strings."""
    return {
        "stt": clock.text(from_event_time(col("window.start"))),
        "edt": clock.text(from_event_time(col("window.end"))),
    }
