"""String helpers for search terms, partition values and column names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    regexp_replace,
    split,
    translate,
    trim,
    url_encode,
)

# Space, tab, carriage return, line feed and the ideographic space.
_SEPARATORS = r"[ \t\r\n　]+"


def phrase(text: Column) -> Column:
    """Lowercase ASCII letters, and trim and collapse whitespace."""
    normalized = trim(regexp_replace(text, _SEPARATORS, " "))
    return translate(normalized, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """Tokenize on whitespace, lowercasing ASCII letters and preserving punctuation."""
    return array_remove(split(phrase(text), " "), "")


def sanitize_partition_value(value: Column) -> Column:
    """URL-encode a value so that it is safe to use in a partition path."""
    return url_encode(value)


def lower_camel(column_name: str) -> str:
    """Convert ``category3_id`` or ``CATEGORY3_ID`` to ``category3Id``."""
    head, *rest = column_name.lower().split("_")
    return head + "".join(part.capitalize() for part in rest)
