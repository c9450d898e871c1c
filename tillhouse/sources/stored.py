"""Adapters that expose warehouse datasets with the schemas of the input sources they replace.

Each adapter returns the ``Shop`` fields that one warehouse layer can supply.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse import codes, schemas
from tillhouse.functions.values import parse_id, parse_map_columns
from tillhouse.operators.columns import union_all
from tillhouse.sources.base import DerivedSource, ColumnMappedSource, Source
from tillhouse.sources.changes import from_messages
from tillhouse.sources.dimensions import Dimensions
from tillhouse.warehouse import Warehouse


def landed_log(warehouse: Warehouse) -> dict[str, Source]:
    """Return a source for the raw log lines written by the ingestion job."""
    return {"app_log": warehouse.raw_log}


def split_pages(warehouse: Warehouse) -> dict[str, Source]:
    """Return a source for the page records written by the log job."""
    return {"page_log": ColumnMappedSource(as_page_log, warehouse.pages)}


def captured_changes(warehouse: Warehouse) -> dict[str, Source]:
    """Return a source for the normalized changes written by the CDC job."""
    return {"changes": warehouse.change_messages.map(from_messages)}


def upserted_dimensions(warehouse: Warehouse) -> dict[str, Dimensions]:
    """Return dimensions backed by the dimension store."""
    store = warehouse.dimensions
    return {
        "dimensions": Dimensions.from_entries(store.rows.location.spark, store.entries)
    }


def routed_facts(warehouse: Warehouse) -> dict[str, Source | Dimensions]:
    """Return sources for the facts routed to ``dwd_<table>``, along with their dimensions."""

    def get_fact_source(table: str, schema: str) -> Source:
        return warehouse.routed.partition(f"dwd_{table}").map(
            _parse_typed_facts, table, schema
        )

    sku_events = (
        get_fact_source(table, schemas.SKU_EVENTS) for table in codes.SKU_EVENT_TABLES
    )
    return {
        "order_info": get_fact_source("order_info", schemas.ORDER_INFO),
        "order_detail": get_fact_source("order_detail", schemas.ORDER_DETAIL),
        "payment_info": get_fact_source("payment_info", schemas.PAYMENT_INFO),
        "sku_events": DerivedSource(union_all, *sku_events),
        **upserted_dimensions(warehouse),
    }


def as_page_log(pages: DataFrame) -> DataFrame:
    """Convert the log job's page records to the ``page_log`` schema."""
    typed_df = pages.withColumn("uid", parse_id(col("uid")))
    return typed_df.select(*schemas.column_names(schemas.PAGE_LOG))


def _parse_typed_facts(routed: DataFrame, table: str, schema: str) -> DataFrame:
    """Parse routed payloads into typed columns, setting ``source_table`` for SKU events.

    Missing or malformed values become null.
    """
    typed_df = routed.select(*parse_map_columns(col("payload"), schema))
    return typed_df.withColumn("source_table", lit(table)).select(*typed_df.columns)
