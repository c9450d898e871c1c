"""SKU activity metrics, from displays to comments, aggregated per period.

All inputs are normalized to a narrow event schema and aggregated in two stages, first per order and
then per SKU. This gives exact distinct order counts without holding a set of order ids in memory.
"""

from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode_outer,
    struct,
    when,
)

from tillhouse import codes, schemas
from tillhouse.functions.clock import ShopClock
from tillhouse.functions.event_time import event_window, window_bounds, with_event_time
from tillhouse.functions.measures import sum_money, total
from tillhouse.operators.columns import filter_not_null, union_all, with_computed_column
from tillhouse.operators.intervals import interval_join
from tillhouse.plans.catalog import with_sku_labels
from tillhouse.plans.orders import PAYMENT_TIMEOUT, order_lines, timed
from tillhouse.plans.traffic import extract_clicks, page_views, extract_sku_id
from tillhouse.sources.dimensions import Dimensions
from tillhouse.sources.shop import Shop

MEASURES = """
    display_ct click_ct favor_ct cart_ct order_sku_num order_amount order_ct payment_amount
    paid_order_ct refund_order_ct refund_amount comment_ct good_comment_ct""".split()

# Wide-table columns required by ``payment_events`` and ``order_events``.
PAYMENT_COLUMNS = ("sku_id", "order_id", "order_price")
ORDER_COLUMNS = (*PAYMENT_COLUMNS, "sku_num")

# Spark config key for the number of input rows per task in batch window aggregation.
ROWS_PER_TASK_SETTING = "spark.tillhouse.productRowsPerTask"


def click_events(views_df: DataFrame) -> DataFrame:
    """Extract click events from page views."""
    return _to_events(extract_clicks(views_df), lit("click"))


def page_events(views_df: DataFrame) -> DataFrame:
    """Extract click and display events from page views in a single pass."""
    clicked_item = when(col("page.page_id") == codes.PRODUCT_PAGE, col("page.item"))
    page_item = struct(
        clicked_item.alias("item"), col("page.item_type").alias("item_type")
    )
    displayed_items = arrays_zip(
        *(col(f"displays.{name}").alias(name) for name in ("item", "item_type"))
    )
    items = concat(array(page_item), coalesce(displayed_items, array()))
    exploded_df = views_df.select(
        "event_ms", posexplode_outer(items).alias("place", "subject")
    )
    event_type = when(col("place") == 0, "click").otherwise("display")
    return _to_events(
        with_computed_column(exploded_df, "sku_id", extract_sku_id(col("subject"))),
        event_type,
    )


def order_events(lines_df: DataFrame) -> DataFrame:
    """Return one event per timestamped order line.

    The amount is the unit price, following this project's GMV definition.
    """
    return _to_events(
        lines_df,
        lit("order"),
        order_id=col("order_id"),
        units=col("sku_num"),
        amount=col("order_price"),
    )


def payment_events(paid_lines_df: DataFrame) -> DataFrame:
    """Return one event per paid order line, with the payment time as its event time."""
    return _to_events(
        paid_lines_df,
        lit("payment"),
        order_id=col("order_id"),
        amount=col("order_price"),
    )


def sale_events(lines_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Build order and payment events from batch inputs of timestamped lines and payments.

    Each line is exploded into both event types before the join, so lines are computed only once.
    """
    line_events_df = lines_df.withColumn(
        "kind", explode(array(lit("order"), lit("payment")))
    )
    payment_events_df = payments_df.select(
        "order_id", "event_ms", lit("payment").alias("kind")
    )
    join_inputs = map(with_event_time, (line_events_df, payment_events_df))
    joined_df = interval_join(
        *join_inputs, ["order_id", "kind"], timedelta(0), PAYMENT_TIMEOUT, "left"
    )
    return _to_events(
        joined_df.filter("kind = 'order' OR matched_ms IS NOT NULL").withColumn(
            "event_ms", coalesce("matched_ms", "event_ms")
        ),
        col("kind"),
        order_id=col("order_id"),
        units=col("sku_num"),
        amount=col("order_price"),
    )


def customer_events(sku_events_df: DataFrame) -> DataFrame:
    """Return timestamped cart, favourite, refund and comment events.

    The event type is the source table name, or ``praise`` for a comment with a good rating.
    """
    source_table = col("source_table")
    is_refund = source_table == codes.REFUNDS
    is_positive_review = (source_table == codes.COMMENTS) & (
        col("appraise") == codes.GOOD_RATING
    )
    return _to_events(
        sku_events_df.filter(source_table.isin(*codes.SKU_EVENT_TABLES)),
        when(is_positive_review, "praise").otherwise(source_table),
        order_id=when(is_refund, col("order_id")),
        amount=when(is_refund, col("refund_amount")),
    )


def all_events(shop: Shop) -> DataFrame:
    """Return events of all types from the current snapshot of the shop's tables."""
    return union_all(
        sale_events(order_lines(shop), timed(shop.payment_info.read(), shop.clock)),
        customer_events(timed(shop.sku_events.read(), shop.clock)),
        page_events(page_views(shop.page_log.read())),
    )


def aggregate_subtotals(events_df: DataFrame, period: Column | str) -> DataFrame:
    """Aggregate events by period, SKU, type and order. In streaming, these rows form the state."""
    return events_df.groupBy(period, "sku_id", "kind", "order_id").agg(
        count("*").alias("event_ct"),
        F.sum("units").alias("units"),
        F.sum("amount").alias("amount"),
        F.min("event_ms").alias("ts"),
    )


def aggregate_sku_totals(subtotals_df: DataFrame, period: str) -> DataFrame:
    """Roll up subtotals for complete periods into one row of measures per period and SKU."""

    def when_event_type(column: str, *event_types: str) -> Column:
        return when(col("kind").isin(*event_types), col(column))

    return subtotals_df.groupBy(period, "sku_id").agg(
        total(when_event_type("event_ct", "display")).alias("display_ct"),
        total(when_event_type("event_ct", "click")).alias("click_ct"),
        total(when_event_type("event_ct", codes.FAVOURITES)).alias("favor_ct"),
        total(when_event_type("event_ct", codes.CARTS)).alias("cart_ct"),
        total(when_event_type("units", "order")).alias("order_sku_num"),
        sum_money(when_event_type("amount", "order")).alias("order_amount"),
        count(when_event_type("order_id", "order")).alias("order_ct"),
        sum_money(when_event_type("amount", "payment")).alias("payment_amount"),
        count(when_event_type("order_id", "payment")).alias("paid_order_ct"),
        count(when_event_type("order_id", codes.REFUNDS)).alias("refund_order_ct"),
        sum_money(when_event_type("amount", codes.REFUNDS)).alias("refund_amount"),
        total(when_event_type("event_ct", codes.COMMENTS, "praise")).alias(
            "comment_ct"
        ),
        total(when_event_type("event_ct", "praise")).alias("good_comment_ct"),
        F.min("ts").alias("ts"),
    )


def aggregate_daily_totals(events_df: DataFrame, clock: ShopClock) -> DataFrame:
    """Aggregate events by shop-local date and SKU."""
    dated_df = events_df.withColumn("dt", clock.day(col("event_ms")))
    return aggregate_sku_totals(aggregate_subtotals(dated_df, "dt"), "dt").drop("ts")


def product_windows(
    subtotals_df: DataFrame, dimensions: Dimensions, clock: ShopClock
) -> DataFrame:
    """Roll up subtotals for complete windows into enriched statistics with a ``dt`` date column.

    Dimensions are joined after aggregation, so lookups run per SKU and window instead of per event.
    """
    return (
        with_sku_labels(aggregate_sku_totals(subtotals_df, "window"), dimensions)
        .withColumnRenamed("price", "sku_price")
        .withColumns({**window_bounds(clock), "dt": clock.day(col("ts"))})
        .select(*schemas.column_names(schemas.PRODUCT_STATS), "dt")
    )


def all_product_windows(shop: Shop) -> DataFrame:
    """Compute ``product_windows`` from the current snapshot of the shop's tables."""
    return aggregate_batch_windows(all_events(shop), shop)


def aggregate_batch_windows(events_df: DataFrame, shop: Shop) -> DataFrame:
    """Compute ``product_windows`` for a batch of events from the shop's topics.

    Most SKUs have one event per window, so the aggregated rows are almost as numerous as the events
    and much wider. The narrow events are therefore repartitioned once, with a partition count that
    scales with the input, and both aggregation stages reuse that partitioning. Including the window
    in the partition key distributes hot SKUs across tasks.
    """
    windowed_df = with_event_time(events_df).withColumn("window", event_window())
    repartitioned_df = windowed_df.repartition(
        _estimate_window_tasks(shop), "window", "sku_id"
    )
    return product_windows(
        aggregate_subtotals(repartitioned_df, "window"), shop.dimensions, shop.clock
    )


def _estimate_window_tasks(shop: Shop) -> int:
    topics = (shop.page_log, shop.sku_events, shop.order_detail, shop.payment_info)
    rows = union_all(*(topic.read().select() for topic in topics)).count()
    rows_per_task = int(shop.spark.conf.get(ROWS_PER_TASK_SETTING, "150000"))
    return max(ceil(rows / rows_per_task), shop.spark.sparkContext.defaultParallelism)


def _to_events(
    rows: DataFrame, event_type: Column, **extra_columns: Column
) -> DataFrame:
    return filter_not_null(rows, "sku_id").select(
        "sku_id",
        "event_ms",
        event_type.alias("kind"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )
