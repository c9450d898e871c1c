"""Normalize change data capture (CDC) records from the connector's envelope to a common schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    from_json,
    get,
    inline,
    lit,
    split,
    struct,
    to_json,
    try_element_at,
    when,
)

from tillhouse import schemas
from tillhouse.functions.values import parse_id
from tillhouse.operators.columns import with_non_null_column

SHOP_DATABASE = "shop"

# Maps raw CDC operation codes to change types.
CHANGE_TYPES = {"c": "insert", "u": "update", "d": "delete", "r": "read"}

# Maps change message fields to column names.
_MESSAGE_FIELDS = {
    "database": "database_name",
    "tableName": "table_name",
    "before": "before_row",
    "after": "after_row",
    "type": "change_type",
}
_MESSAGE_SCHEMA = """
    database string, tableName string, before map<string,string>, after map<string,string>,
    type string"""


def with_cdc_metadata(raw: DataFrame) -> DataFrame:
    """Add database, table and change type, read from topic (``server.database.table``) and op."""
    topic_parts = split("topic", r"\.")
    change_type_map = create_map(
        *(lit(text) for pair in CHANGE_TYPES.items() for text in pair)
    )
    return raw.withColumns(
        {
            "database_name": get(topic_parts, 1),
            "table_name": get(topic_parts, 2),
            "change_type": try_element_at(change_type_map, "op"),
        }
    )


def is_row_change(database: str = SHOP_DATABASE) -> Column:
    """Return whether a ``with_cdc_metadata`` record is a row change in the database; never null."""
    return (
        col("database_name").eqNullSafe(database)
        & col("table_name").isNotNull()
        & col("change_type").isNotNull()
    )


def uniform_changes(raw: DataFrame, database: str = SHOP_DATABASE) -> DataFrame:
    """Normalize one database's row changes, replacing null before/after images with empty maps."""
    empty_map = create_map().cast("map<string,string>")
    return (
        with_cdc_metadata(raw)
        .filter(is_row_change(database))
        .withColumns(
            {image: coalesce(image, empty_map) for image in ("before_row", "after_row")}
        )
        .select(*schemas.column_names(schemas.CHANGES))
    )


def filter_by_table(raw: DataFrame, table: str) -> DataFrame:
    """Keep, unchanged, the raw records of one table given as ``database.table``."""
    name_parts = table.split(".")
    if len(name_parts) != 2 or not all(name_parts):
        raise ValueError(f"expected a table as database.table, got {table!r}")
    matches_table = (col("database_name") == name_parts[0]) & (
        col("table_name") == name_parts[1]
    )
    return with_cdc_metadata(raw).filter(matches_table).select(*raw.columns)


def is_delete() -> Column:
    """Return whether a normalized change is a delete."""
    return col("change_type") == "delete"


def row_key() -> Column:
    """Return the id of the row affected by a normalized change, as a string."""
    return when(is_delete(), col("before_row")["id"]).otherwise(col("after_row")["id"])


def get_keyed_changes(changes: DataFrame, table_name: str, id_column: str) -> DataFrame:
    """Return one table's normalized changes that have a valid id, adding it as ``id_column``."""
    table_changes = changes.filter(col("table_name") == table_name)
    return with_non_null_column(table_changes, id_column, parse_id(row_key()))


def to_messages(changes: DataFrame) -> DataFrame:
    """Serialize normalized changes to JSON messages."""
    body = struct(
        *(col(column).alias(field) for field, column in _MESSAGE_FIELDS.items())
    )
    return changes.select("seq", "ts_ms", to_json(body).alias("message"))


def from_messages(messages: DataFrame) -> DataFrame:
    """Deserialize JSON messages into normalized changes."""
    return (
        messages.select(
            "seq", "ts_ms", inline(array(from_json("message", _MESSAGE_SCHEMA)))
        )
        .withColumnsRenamed(_MESSAGE_FIELDS)
        .select(*schemas.column_names(schemas.CHANGES))
    )
