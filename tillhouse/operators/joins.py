"""Dimension lookups and filters by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tillhouse.operators.columns import with_computed_column

_MAX_IN_LIST_VALUES = 256


def lookup(
    rows: DataFrame, dimension: DataFrame, key: str, found: str | None = None
) -> DataFrame:
    """Left join a dimension with one row per key. Unmatched rows get nulls in its columns.

    ``found`` names an optional flag column that distinguishes no match from an all-null match.

    Dimensions grow with the shop, so there is no broadcast hint. Spark broadcasts those under its
    size threshold; larger ones are shuffled, and adaptive query execution splits skewed keys.
    """
    dimension = clear_partitioning(dimension, key)
    if found is None:
        return rows.join(dimension, key, "left")
    joined = rows.join(dimension.withColumn(found, lit(True)), key, "left")
    return joined.withColumn(found, col(found).isNotNull())


def inner_lookup(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Like ``lookup``, but use an inner join to drop unmatched rows."""
    return rows.join(clear_partitioning(dimension, key), key)


def clear_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Hide existing partitioning on ``key`` (e.g. after an aggregation or join) from the planner.

    Adaptive query execution splits a skewed join key only if both sides come directly from a
    shuffle and no downstream operator relies on the join's output partitioning.
    """
    return with_computed_column(rows, key, col(key))


def build_pushdown_filter(column: str, values_df: DataFrame) -> Column:
    """Build a predicate that is true whenever an integer column's value is in ``values_df``.

    Small value sets are enumerated so that Parquet can skip non-matching files and pages. Large
    sets would match most pages anyway, so the predicate is then always true.
    """
    values = values_df.dropna().head(_MAX_IN_LIST_VALUES + 1)
    if len(values) > _MAX_IN_LIST_VALUES:
        return lit(True)
    return expr(
        " OR ".join(["false", *(f"{column} = {value}L" for (value,) in set(values))])
    )


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys exist in ``other``, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys do not exist in ``other``, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_anti")


def unseen(rows: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``null_safe_anti_join``, but optimized for a ``history`` much larger than ``rows``.

    A semi join first reduces the history to the relevant keys. As long as ``rows`` is small enough
    to broadcast, the history is only scanned and never shuffled.
    """
    return null_safe_anti_join(rows, null_safe_semi_join(history, rows, keys), keys)


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*(col(key).alias(f"_other_{key}") for key in keys))
    key_conditions = [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]
    return rows.join(other_keys, key_conditions, how)
