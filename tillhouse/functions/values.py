"""Strict parsers for string columns. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DecimalType, LongType, StructType

# 2100-01-01 UTC. Later epoch timestamps are assumed to be in the wrong unit.
EPOCH_MS_LIMIT = 4_102_444_800_000

# The patterns end in \z because $ would also accept a trailing line feed.
_ID = r"^\d{1,18}\z"
_AMOUNT = r"^-?\d{1,16}(\.\d{1,2})?\z"
_TIME = r"^(19[7-9]\d|20\d\d)-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_BIRTHDAY = r"^(19|20)\d\d-\d\d-\d\d\z"


def _read(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_id(text: Column) -> Column:
    """Parse an ID or count of 1 to 18 digits."""
    return _read(text, _ID, "bigint")


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount with at most two decimal places."""
    return _read(text, _AMOUNT, "decimal(18,2)")


def parse_time(text: Column) -> Column:
    """Parse a local ``yyyy-MM-dd HH:mm:ss`` timestamp in the years 1970 to 2099."""
    return _read(text, _TIME, "timestamp_ntz")


def parse_day(text: Column) -> Column:
    """Parse a local timestamp and return its date."""
    return parse_time(text).cast("date")


def parse_birthday(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date in the years 1900 to 2099."""
    return _read(text, _BIRTHDAY, "date")


def is_epoch_ms(ms: Column) -> Column:
    """Return whether a number is within the valid range of epoch milliseconds."""
    return ms.between(0, EPOCH_MS_LIMIT - 1)


def epoch_ms_or_null(ms: Column) -> Column:
    """Replace out-of-range epoch milliseconds with null."""
    return when(is_epoch_ms(ms), ms)


def parse_map_columns(map_col: Column, schema: str) -> list[Column]:
    """Parse a string map into typed columns, given a DDL schema of IDs, amounts and strings."""
    columns = []
    for field in StructType.fromDDL(schema):
        value = map_col[field.name]
        if isinstance(field.dataType, LongType):
            value = parse_id(value)
        elif isinstance(field.dataType, DecimalType):
            value = parse_amount(value)
        columns.append(value.alias(field.name))
    return columns
