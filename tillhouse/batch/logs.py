"""Batch jobs that rebuild the log datasets from archived input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, posexplode

from tillhouse import schemas
from tillhouse.functions.clock import SHOP_ZONE
from tillhouse.functions.values import epoch_ms_or_null
from tillhouse.operators.columns import filter_not_null
from tillhouse.plans import app_log
from tillhouse.plans.traffic import page_views, extract_sku_id
from tillhouse.session import cached
from tillhouse.sources.shop import Shop
from tillhouse.storage.replaced import replace_days, replace_table


def log_dirty_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid raw log lines, each with its rejection reason, for repair and replay."""
    invalid_lines = app_log.dirty_lines(
        _read_log_records(spark, data_dir, page_parts=())
    )
    return replace_table(invalid_lines, output_dir, "log_quarantine")


def log_start_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the app launch records, with the new-visitor flag corrected."""
    parsed = _read_log_records(spark, data_dir, page_parts=())
    with cached(
        parsed.filter(col("is_start") | app_log.has_new_visitor_flag())
    ) as records:
        repaired = app_log.repair_new_flag(
            records, app_log.get_first_new_visitor_records(records)
        )
        return replace_table(
            app_log.start_records(repaired), output_dir, "start_records"
        )


def log_page_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the page records, with the new-visitor flag corrected.

    The stored table contains the display and action arrays; the returned DataFrame has their sizes.
    """
    parsed = _read_log_records(
        spark, data_dir, page_parts=("page", "displays", "actions")
    )
    with cached(parsed.drop("line", "start")) as records:
        repaired = app_log.repair_new_flag(
            records, app_log.get_first_new_visitor_records(records)
        )
        stored = replace_table(
            app_log.page_records(repaired), output_dir, "page_records"
        )
    return stored.select(
        "seq",
        *schemas.column_names(schemas.DEVICE_FIELDS),
        col("page").isNotNull().alias("has_page"),
        "page.*",
        _array_size_or_zero("displays").alias("display_ct"),
        _array_size_or_zero("actions").alias("action_ct"),
        "ts",
    )


def log_display_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the display records: one row per impression, tagged with its page."""
    records = _read_log_records(spark, data_dir, page_parts=("page", "displays"))
    displays = app_log.display_records(records)
    return replace_table(displays, output_dir, "display_records")


def page_action_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Explode page view actions, using the view's timestamp if an action has no valid one."""
    shop = Shop.open(spark, data_dir, zone)
    actions = page_views(shop.page_log.read()).select(
        "seq",
        "mid",
        "uid",
        "page.page_id",
        "ts",
        posexplode("actions").alias("index", "action"),
    )
    action_ts = coalesce(epoch_ms_or_null(col("action.ts")), "ts")
    records = filter_not_null(actions, "action").select(
        "seq",
        (col("index") + 1).alias("position"),
        "mid",
        "uid",
        "page_id",
        "action.action_id",
        "action.item",
        "action.item_type",
        extract_sku_id(col("action")).alias("sku_id"),
        action_ts.alias("action_ts"),
        shop.clock.day(action_ts).alias("dt"),
    )
    return replace_days(records, output_dir, "action_records")


def _read_log_records(
    spark: SparkSession, data_dir: str, page_parts: Sequence[str]
) -> DataFrame:
    return app_log.parse_lines(Shop.open(spark, data_dir).app_log.read(), page_parts)


def _array_size_or_zero(column_name: str) -> Column:
    return coalesce(array_size(column_name), lit(0))
