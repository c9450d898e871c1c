"""Product catalogue enrichment and SKU change parsing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse import schemas
from tillhouse.functions.values import parse_map_columns
from tillhouse.operators.joins import lookup
from tillhouse.session import fits_broadcast
from tillhouse.sources.changes import get_keyed_changes, is_delete
from tillhouse.sources.dimensions import Dimensions


def with_product_names(skus_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add product, trademark and category names, and set ``complete`` if all three matched."""
    enriched_df = lookup(skus_df, dimensions.spus(), "spu_id", found="_spu")
    enriched_df = lookup(
        enriched_df, dimensions.trademarks(), "tm_id", found="_trademark"
    )
    enriched_df = lookup(
        enriched_df, dimensions.categories(), "category3_id", found="_category"
    )
    is_complete = col("_spu") & col("_trademark") & col("_category")
    return enriched_df.withColumn("complete", is_complete).drop(
        "_spu", "_trademark", "_category"
    )


def with_sku_labels(rows: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Enrich rows with SKU attributes, product names and an ``in_catalog`` flag.

    A small catalogue is broadcast table by table to avoid a shuffle. A large one is denormalized
    first, so the rows are shuffled once rather than once per table.
    """
    skus_df = dimensions.skus()
    if fits_broadcast(skus_df):
        return with_product_names(
            lookup(rows, skus_df, "sku_id", found="in_catalog"), dimensions
        )
    return lookup(
        rows, with_product_names(skus_df, dimensions), "sku_id", found="in_catalog"
    )


def parse_sku_changes(changes_df: DataFrame) -> DataFrame:
    """Return the SKU table's change records with typed attributes and a ``deleted`` flag."""
    return get_keyed_changes(changes_df, "sku_info", "sku_id").select(
        "sku_id",
        "seq",
        "ts_ms",
        is_delete().alias("deleted"),
        *parse_map_columns(
            when(~is_delete(), col("after_row")), schemas.SKU_ATTRIBUTES
        ),
    )
