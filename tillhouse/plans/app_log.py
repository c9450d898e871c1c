"""Parse raw app log lines into typed launch, page and display records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size, try_variant_get, when
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.json_text import (
    allow_duplicate_keys,
    parse_document,
    parse_json_object,
)
from tillhouse.functions.values import epoch_ms_or_null
from tillhouse.operators.columns import filter_not_null, with_computed_column
from tillhouse.operators.joins import lookup

_LINE_SCHEMA = f"common struct<{schemas.DEVICE_FIELDS}>, start struct<{schemas.LAUNCH_FIELDS}>, ts bigint"
_PAGE_FIELD_TYPES = {
    "page": f"struct<{schemas.PAGE_FIELDS}>",
    "displays": f"array<struct<{schemas.DISPLAY_FIELDS}>>",
    "actions": f"array<struct<{schemas.ACTION_FIELDS}>>",
}


def parse_lines(
    lines_df: DataFrame, page_parts: Sequence[str] = tuple(_PAGE_FIELD_TYPES)
) -> DataFrame:
    """Return each line's ``seq`` and typed fields, with ``is_start`` and ``reason``.

    ``reason`` holds the validation error and is null for valid lines. Only invalid lines keep their
    raw text in ``line``. ``page``, ``displays`` and ``actions`` are the most expensive fields to
    parse, so only those listed in ``page_parts`` are returned.
    """
    schema_ddl = ", ".join(
        [_LINE_SCHEMA, *(f"{field} {_PAGE_FIELD_TYPES[field]}" for field in page_parts)]
    )
    # The display_order field is named "order" in the source JSON.
    source_schema = StructType.fromDDL(schema_ddl.replace("display_order", "order"))
    allow_duplicate_keys(lines_df.sparkSession)
    line, record = col("line"), col("record")
    reason = (
        when(record.isNull() & (line.isNull() | ~line.rlike(r"[^ \t\r\n]")), "empty")
        .when(record.isNull(), "not_object")
        .when(record["common"].isNull(), "no_common")
        .when(record["common"]["mid"].isNull(), "no_mid")
    )
    # Reparse "start" only when its usual fields are null, to check whether it has any keys.
    start_entries = try_variant_get(
        parse_document("line"), "$.start", "map<string,variant>"
    )
    start = record["start"]
    has_value = start["entry"].isNotNull() | start["loading_time"].isNotNull()
    is_start = start.isNotNull() & (has_value | (size(start_entries) > 0))
    parsed_df = with_computed_column(
        lines_df, "record", parse_json_object("line", source_schema)
    )
    return parsed_df.select(
        "seq",
        reason.alias("reason"),
        when(reason.isNotNull(), line).alias("line"),
        is_start.alias("is_start"),
        "record.common",
        "record.start",
        *(
            record[field].cast(_PAGE_FIELD_TYPES[field]).alias(field)
            for field in page_parts
        ),
        epoch_ms_or_null(record["ts"]).alias("ts"),
    )


def dirty_lines(records_df: DataFrame) -> DataFrame:
    """Return invalid lines with their raw text and rejection reason."""
    return filter_not_null(records_df, "reason").select("seq", "reason", "line")


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Return records that parsed successfully and have a device id."""
    return records_df.filter(col("reason").isNull())


def has_new_visitor_flag() -> Column:
    """Return whether a record is flagged as coming from a new visitor."""
    return col("common.is_new") == "1"


def get_first_new_visitor_records(records_df: DataFrame) -> DataFrame:
    """Return ``mid`` and ``seq`` of each device's first record with the new-visitor flag set."""
    new_visitors_df = filter_valid_records(records_df).filter(has_new_visitor_flag())
    return new_visitors_df.groupBy(col("common.mid").alias("mid")).agg(
        F.min("seq").alias("seq")
    )


def repair_new_flag(records_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Reset the new-visitor flag to '0' on flagged records that are not in ``accepted_df``.

    The app can set the flag again, for example after a reinstall. The join key ``seq`` is unique,
    so a high-volume device does not cause skew.
    """
    joined_df = lookup(
        filter_valid_records(records_df),
        accepted_df.select("seq"),
        "seq",
        found="_accepted",
    )
    is_repeat = has_new_visitor_flag() & ~col("_accepted")
    corrected_flag = when(is_repeat, "0").otherwise(col("common.is_new"))
    common = col("common").withField("is_new", corrected_flag)
    return joined_df.withColumn("common", common).drop("_accepted")


def start_records(records_df: DataFrame) -> DataFrame:
    """Return the app launches: records whose ``start`` has at least one key."""
    return (
        filter_valid_records(records_df)
        .filter("is_start")
        .select("seq", "common.*", "start.*", "ts")
    )


def page_records(records_df: DataFrame) -> DataFrame:
    """Return all valid non-launch records, including those without a page."""
    pages_df = filter_valid_records(records_df).filter(~col("is_start"))
    return pages_df.select("seq", "common.*", "page", "displays", "actions", "ts")


def display_records(records_df: DataFrame) -> DataFrame:
    """Return one row per item displayed on a page, with its 1-based position in the list."""
    pages_df = filter_valid_records(records_df).filter(~col("is_start"))
    displays_df = pages_df.select(
        "seq", "page.page_id", posexplode("displays").alias("index", "display")
    )
    position = (col("index") + 1).alias("position")
    return filter_not_null(displays_df, "display").select(
        "seq", position, "page_id", "display.*"
    )
