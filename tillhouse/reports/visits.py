"""Clickstream reports: visit summaries, conversion funnel, page flow and click-through rates.

A visit starts at a device's first page view or at any entry page, and ends when the next starts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
    when,
)

from tillhouse import codes
from tillhouse.functions.clock import SHOP_ZONE, millis
from tillhouse.functions.measures import ratio, total
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.ordered import Scan, first_after, last_before, scan_in_order
from tillhouse.plans.traffic import (
    SESSION_TIMEOUT,
    clicked_sku,
    is_entry,
    page_views,
    explode_sku_displays,
)
from tillhouse.sources.shop import Shop

_VIEW_ORDER = ("ts", "seq")


def visit_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's entry and exit pages, start and end times, view count and dwell time."""
    views = page_views(Shop.open(spark, data_dir).page_log.read())
    return (
        _with_visit(views, "uid", "ch", "page.during_time")
        .groupBy("mid", "visit")
        .agg(
            F.min(struct(*_VIEW_ORDER, "ch", "page_id")).alias("first"),
            F.max(struct(*_VIEW_ORDER, "page_id")).alias("last"),
            max_by("uid", _position_if(col("uid").isNotNull())).alias("uid"),
            count("*").alias("pv_ct"),
            total("during_time").alias("dur_sum"),
        )
        .select(
            col("first.seq").alias("first_seq"),
            "mid",
            "uid",
            "first.ch",
            col("first.ts").alias("start_ts"),
            col("last.ts").alias("end_ts"),
            col("first.page_id").alias("entry_page"),
            col("last.page_id").alias("exit_page"),
            "pv_ct",
            "dur_sum",
        )
    )


def visit_funnel(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Count visits by day and channel at each funnel stage: product page, cart, checkout, payment.

    Each cart view is matched to the previous product page and the next checkout. The earliest
    qualifying cart view determines all four stages, which avoids iterating over a visit's views.
    """
    shop = Shop.open(spark, data_dir, zone)
    page = col("page_id")
    views = _with_visit(
        page_views(shop.page_log.read()),
        "ch",
        last_detail=last_before(_position_if(page == codes.PRODUCT_PAGE)),
        next_checkout=first_after(_position_if(page == codes.CHECKOUT_PAGE)),
    )
    last_detail = col("last_detail")
    visit_start = col("visit")
    follows_detail = last_detail.isNotNull() & (
        visit_start.isNull() | (last_detail >= visit_start)
    )
    reaches_cart = (page == codes.CART_PAGE) & follows_detail
    visits = views.groupBy("mid", "visit").agg(
        F.min(struct(*_VIEW_ORDER, "ch")).alias("first"),
        F.max(struct(*_VIEW_ORDER)).alias("end"),
        bool_or(page == codes.PRODUCT_PAGE).alias("has_detail"),
        bool_or(reaches_cart).alias("has_cart"),
        F.min(when(reaches_cart, col("next_checkout"))).alias("checkout"),
        F.max(_position_if(page == codes.PAYMENT_PAGE)).alias("last_payment"),
    )
    day = shop.clock.day(col("first.ts"))
    return visits.groupBy(day.alias("dt"), col("first.ch").alias("ch")).agg(
        count("*").alias("visit_ct"),
        count_if("has_detail").alias("detail_ct"),
        count_if("has_cart").alias("cart_ct"),
        count_if(col("checkout") <= col("end")).alias("trade_ct"),
        count_if(col("checkout") < col("last_payment")).alias("payment_ct"),
    )


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the moves from page to page, for path diagrams. Entries come from a null page."""
    views = filter_not_null(
        page_views(Shop.open(spark, data_dir).page_log.read()), "page.page_id"
    )
    from_page = when(~is_entry(), col("page.last_page_id"))
    # The window runs after aggregation, so each partition has at most one row per destination page.
    outbound_total = F.sum("move_ct").over(Window.partitionBy("from_page"))
    return (
        views.groupBy(
            from_page.alias("from_page"), col("page.page_id").alias("to_page")
        )
        .agg(count("*").alias("move_ct"), count_distinct("mid").alias("device_ct"))
        .withColumn("share", ratio("move_ct", outbound_total))
    )


def display_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SKU click-through rate by page, display type and position.

    An impression counts as clicked if the device's next view opens that SKU within the session
    timeout.
    """
    views = page_views(Shop.open(spark, data_dir).page_log.read()).select(
        "mid",
        *_VIEW_ORDER,
        "page.page_id",
        "displays",
        clicked_sku().alias("opened_sku")
    )
    views_with_next = scan_in_order(
        views, ["mid"], _VIEW_ORDER, next=first_after(struct("ts", "opened_sku"))
    )
    within_timeout = col("next.ts") - col("ts") <= millis(SESSION_TIMEOUT)
    is_clicked = within_timeout & (col("next.opened_sku") == col("sku_id"))
    return (
        explode_sku_displays(views_with_next, "display_type", "display_order")
        .groupBy("page_id", "display.display_type", "display.display_order")
        .agg(count("*").alias("display_ct"), count_if(is_clicked).alias("click_ct"))
        .withColumn("click_rate", ratio("click_ct", "display_ct"))
    )


def _position_if(condition: Column) -> Column:
    """Return a view's ``(ts, seq)`` sort key if the condition holds, otherwise null."""
    return when(condition, struct(*_VIEW_ORDER))


def _with_visit(views: DataFrame, *columns: str, **scans: Scan) -> DataFrame:
    """Add ``visit``, the sort key of the visit's entry view; null before a device's first entry."""
    entry_position = _position_if(is_entry()).alias("opens")
    projected_df = views.select(
        "mid", *_VIEW_ORDER, "page.page_id", entry_position, *columns
    )
    scanned_df = scan_in_order(
        projected_df, ["mid"], _VIEW_ORDER, opened=last_before(col("opens")), **scans
    )
    return scanned_df.withColumn("visit", coalesce("opens", "opened"))
