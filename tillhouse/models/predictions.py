"""Bounce and payment prediction from features available at page load or order creation.

Each run saves a new model version under ``output_dir`` and scores with the saved model.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, hour, log2

from tillhouse.functions.clock import SHOP_ZONE, ShopClock
from tillhouse.models import DEFAULT_CUTOFF, classifier
from tillhouse.operators.joins import inner_lookup, lookup, clear_partitioning
from tillhouse.plans.orders import is_paid_in_time, deduplicate_by_id, timed
from tillhouse.plans.traffic import is_entry, page_views, with_bounce_reason
from tillhouse.sources.shop import Shop
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import materialize, resolve_output_dir


def bounce_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Return the bounce probability and actual outcome for entry pages from ``cutoff`` onward."""
    shop = Shop.open(spark, data_dir, zone)
    feature_cols = ["ch", "is_new", "os", "vc", "page_id"]
    views = (
        page_views(shop.page_log.read())
        .withColumn("page_id", col("page.page_id"))
        .select("mid", "ts", "seq", is_entry().alias("is_entry"), *feature_cols)
    )
    features = {name: col(name) for name in feature_cols}
    features["part_of_day"] = _part_of_day(col("ts"), shop.clock)
    entry_views = with_bounce_reason(views).filter("is_entry")
    examples = entry_views.select(
        "seq",
        col("reason").isNotNull().alias("is_jump"),
        shop.clock.day(col("ts")).alias("dt"),
        classifier.traits(features).alias("traits"),
    )
    return _predict(
        examples,
        "is_jump",
        cutoff,
        resolve_output_dir(spark, output_dir) / "bounce_model",
    )


def order_payment_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Return the on-time payment probability and outcome for orders from ``cutoff`` onward."""
    shop = Shop.open(spark, data_dir, zone)
    orders = deduplicate_by_id(timed(shop.order_info.read(), shop.clock), "order_id")
    payments = timed(shop.payment_info.read(), shop.clock).select(
        "order_id", col("event_ms").alias("paid_ms")
    )
    paid_order_ids = (
        clear_partitioning(inner_lookup(payments, orders, "order_id"), "order_id")
        .filter(is_paid_in_time(col("paid_ms"), col("event_ms")))
        .select("order_id")
        .distinct()
    )
    features = {
        "user_level": col("user_level"),
        "amount_band": floor(log2("total_amount")),
        "has_coupon": col("coupon_reduce_amount") > 0,
        "has_promotion": col("activity_reduce_amount") > 0,
        "part_of_day": _part_of_day(col("event_ms"), shop.clock),
    }
    labeled_orders = lookup(orders, paid_order_ids, "order_id", found="is_paid")
    examples = lookup(labeled_orders, shop.dimensions.users(), "user_id").select(
        "order_id",
        "is_paid",
        shop.clock.day(col("event_ms")).alias("dt"),
        classifier.traits(features).alias("traits"),
    )
    return _predict(
        examples,
        "is_paid",
        cutoff,
        resolve_output_dir(spark, output_dir) / "payment_model",
    )


def _part_of_day(epoch_ms: Column, clock: ShopClock) -> Column:
    return floor(hour(clock.wall_time(epoch_ms)) / 6)


def _predict(
    examples: DataFrame, label_col: str, cutoff: date, model_dir: Location
) -> DataFrame:
    examples = materialize(examples)
    version = 1 + max(
        (int(name) for name in model_dir.names() if name.isdigit()), default=0
    )
    model_path = (model_dir / f"{version:05d}").path
    classifier.train(examples.filter(col("dt") < cutoff), label_col, model_path)
    return classifier.score(examples.filter(col("dt") >= cutoff), model_path).drop(
        "dt", "traits"
    )
