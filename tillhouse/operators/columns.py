"""Row-wise helpers that shape the query plan."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode


def with_computed_column(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    Spark inlines a regular column's expression into every filter that references it. Wrapping the
    expression in a generator prevents this.
    """
    return rows.withColumn(name, explode(array(expr)))


def with_non_null_column(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column from an expensive expression and drop rows where it is null."""
    return filter_not_null(with_computed_column(rows, name, expr), name)


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns, using a predicate that supports pushdown."""
    return rows.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def union_all(*parts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
