"""Derive views, entries, clicks, searches, first visits and bounces from the page log."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from tillhouse.codes import PRODUCT_PAGE
from tillhouse.functions.clock import ShopClock, millis
from tillhouse.functions.event_time import (
    LIVE_LATENESS,
    STATS_WINDOW,
    event_window,
    window_bounds,
)
from tillhouse.functions.text import words
from tillhouse.functions.values import is_epoch_ms, parse_id
from tillhouse.operators.columns import filter_not_null, with_non_null_column
from tillhouse.operators.ordered import first_after, max_before, scan_in_order
from tillhouse.operators.ranking import first_per_key

# An entry view is a bounce unless the session continues within this timeout.
BOUNCE_TIMEOUT = timedelta(seconds=10)

# A session ends when the device is inactive for longer than this.
SESSION_TIMEOUT = timedelta(minutes=30)

# Columns required to identify a page view and its event time.
VIEW_COLUMNS = ("mid", "page", "ts")


def page_views(page_log: DataFrame) -> DataFrame:
    """Return records with a device ID, a page and a valid timestamp, copied to ``event_ms``."""
    # The first predicate is logically redundant but enables nested column pruning. Unless a field
    # value is referenced, Spark reads every field of a struct just to check whether it is null.
    has_page = (col("page.page_id") != "") | col("page").isNotNull()
    views = filter_not_null(page_log, "mid").filter(has_page & is_epoch_ms(col("ts")))
    return views.withColumn("event_ms", col("ts"))


def is_entry() -> Column:
    """Return whether a view starts a session, i.e. has no previous page."""
    return coalesce("page.last_page_id", lit("")) == ""


def entries(page_log: DataFrame) -> DataFrame:
    """Return the page views that start a session."""
    return page_views(page_log).filter(is_entry())


def extract_sku_id(item_struct: Column) -> Column:
    """Return the SKU ID of a page, display or action struct, or null for other item types."""
    return when(item_struct["item_type"] == "sku_id", parse_id(item_struct["item"]))


def clicked_sku() -> Column:
    """Return the SKU ID of a product page view, or null for other views."""
    return when(col("page.page_id") == PRODUCT_PAGE, extract_sku_id(col("page")))


def extract_clicks(views: DataFrame) -> DataFrame:
    """Filter to product page views and add their ``sku_id``."""
    product_pages = views.filter(col("page.page_id") == PRODUCT_PAGE)
    return with_non_null_column(product_pages, "sku_id", extract_sku_id(col("page")))


def explode_sku_displays(views: DataFrame, *fields: str) -> DataFrame:
    """Explode views into one row per displayed SKU, adding ``sku_id`` and ``display.<field>``."""
    # Zip only the required fields; exploding the array directly would read all of them from storage.
    field_arrays = (
        col(f"displays.{name}").alias(name) for name in ("item", "item_type", *fields)
    )
    displays = views.withColumn("display", explode(arrays_zip(*field_arrays)))
    return with_non_null_column(displays, "sku_id", extract_sku_id(col("display")))


def extract_searches(views: DataFrame) -> DataFrame:
    """Return the query ``text`` and event time of each search results view."""
    search_views = views.filter(col("page.item_type") == "keyword")
    return filter_not_null(
        search_views.select("event_ms", col("page.item").alias("text")), "text"
    )


def search_words(views: DataFrame) -> DataFrame:
    """Tokenize search queries into one row per ``keyword``, with its event time."""
    return extract_searches(views).select(
        "event_ms", explode(words(col("text"))).alias("keyword")
    )


def aggregate_keyword_windows(keywords: DataFrame, clock: ShopClock) -> DataFrame:
    """Count search keywords per event-time window, for batch or streaming input."""
    counts = keywords.groupBy(event_window(), "keyword").agg(count("*").alias("ct"))
    return counts.withColumns({**window_bounds(clock), "source": lit("SEARCH")})


def get_first_daily_visits(entry_views: DataFrame, clock: ShopClock) -> DataFrame:
    """Return the first entry view, by arrival order, per device and shop-local date ``dt``."""
    dated_entries = entry_views.withColumn("dt", clock.day(col("ts")))
    return first_per_key(dated_entries, ["mid", "dt"], "seq")


def with_bounce_reason(views: DataFrame, keys: Sequence[str] = ("mid",)) -> DataFrame:
    """Add a bounce ``reason`` column, which is null for views that are not bounces.

    Requires an ``is_entry`` column. An entry view gets 'next_entry' if the device starts a new
    session within ``BOUNCE_TIMEOUT``, or 'timeout' if it has no further view in that time.
    """
    view_struct = struct("ts", "is_entry")
    scanned = scan_in_order(views, keys, ["ts", "seq"], _next=first_after(view_struct))
    gap_ms = col("_next.ts") - col("ts")
    reason = when(gap_ms.isNull() | (gap_ms >= millis(BOUNCE_TIMEOUT)), "timeout").when(
        col("_next.is_entry"), "next_entry"
    )
    return scanned.withColumn("reason", when(col("is_entry"), reason)).drop("_next")


def with_late_flag(views: DataFrame, lateness: timedelta = LIVE_LATENESS) -> DataFrame:
    """Flag views as ``is_late`` if the watermark had reached their window's end on arrival.

    Also adds ``window_end`` and ``high_ts``, the maximum event time among earlier arrivals.
    """
    window_ms = millis(STATS_WINDOW)
    scanned = scan_in_order(views, [], ["seq"], high_ts=max_before(col("ts")))
    window_end = col("ts") - col("ts") % window_ms + window_ms
    is_late = coalesce(window_end <= col("high_ts") - millis(lateness), lit(False))
    return scanned.withColumns({"window_end": window_end, "is_late": is_late})
