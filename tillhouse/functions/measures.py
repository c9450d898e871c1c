"""Aggregates and ratios that follow the warehouse's null-handling rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

MONEY_TOTAL_TYPE = "decimal(28,2)"


def total(value: Column | str) -> Column:
    """Sum integers, ignoring nulls. Return 0 if there are no values."""
    return coalesce(F.sum(value), lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts as exact decimals, ignoring nulls. Return 0 if there are no values."""
    return total(amount).cast(MONEY_TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
