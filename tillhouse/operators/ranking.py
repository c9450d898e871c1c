"""First, last and top-k rows per group, with map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key."""
    return _pick_per_key(rows, keys, order_by, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key."""
    return _pick_per_key(rows, keys, order_by, max_by)


def _pick_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    non_key_struct = struct(*(name for name in rows.columns if name not in keys))
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_func(non_key_struct, order_by).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(*rows.columns)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``rank_no``.

    Spark applies the limit in every input partition first, so a large group shuffles at most ``k``
    rows per partition to the task that ranks it.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).filter(col("rank_no") <= k)
