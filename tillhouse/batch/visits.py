"""Batch jobs that rebuild daily unique visits and bounces."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.batch.rebuilt import overwrite_day_partitions
from tillhouse.functions.clock import ALL_DAYS, SHOP_ZONE, DayRange
from tillhouse.plans import daily
from tillhouse.sources.shop import Shop

_VISIT_COLUMNS = ("seq", "mid", "ts", "uid", "ar", "ch", "vc", "is_new", "page.page_id")


def unique_visit_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Rebuild unique visits: the first entry page view per device and day."""
    visits = daily.unique_visits(Shop.open(spark, data_dir, zone).around(days))
    columns = (*_VISIT_COLUMNS, "dt")
    return overwrite_day_partitions(
        visits, output_dir, "unique_visits", "rebuilt_visits", days, columns
    )


def user_jump_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Rebuild the bounced entry page views, each with its bounce reason."""
    bounces = daily.jumps(Shop.open(spark, data_dir, zone).around(days))
    columns = (*_VISIT_COLUMNS, "reason", "dt")
    return overwrite_day_partitions(
        bounces, output_dir, "jumps", "rebuilt_jumps", days, columns
    )
