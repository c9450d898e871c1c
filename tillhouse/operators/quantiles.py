"""Exact quantiles of integer values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.operators.ordered import scan_in_order, sum_after, sum_before


def mark_percentile(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percent: int,
) -> DataFrame:
    """Add ``reaches_percentile``: whether cumulative weight reaches ``percent`` of the key's total.

    The histogram has one row per key and non-null value. A key's lowest flagged value is its exact
    percentile, computed without collecting all of its values into one partition.
    """
    weight = col(weight_col)
    scanned_df = scan_in_order(
        histogram_df,
        keys,
        [value_col],
        _below=sum_before(weight),
        _above=sum_after(weight),
    )
    cumulative_weight = coalesce("_below", lit(0)) + weight
    total_weight = cumulative_weight + coalesce("_above", lit(0))
    flagged_df = scanned_df.withColumn(
        "reaches_percentile", cumulative_weight * 100 >= total_weight * percent
    )
    return flagged_df.drop("_below", "_above")
