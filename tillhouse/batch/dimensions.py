"""Batch jobs that create, merge, version and export dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, struct, when

from tillhouse import schemas
from tillhouse.functions.text import lower_camel
from tillhouse.functions.values import parse_map_columns
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import first_after, last_before, scan_in_order
from tillhouse.operators.ranking import last_per_key
from tillhouse.plans.catalog import parse_sku_changes, with_product_names
from tillhouse.plans.routing import get_initial_schemas
from tillhouse.session import cached
from tillhouse.sources.changes import get_keyed_changes, is_delete
from tillhouse.sources.parquet import InputTable
from tillhouse.sources.shop import Shop
from tillhouse.storage.dimension_store import DimensionStore
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.replaced import replace_table
from tillhouse.storage.scratch import resolve_output_dir

_CATALOG_COLUMNS = (
    "sku_id",
    "sku_name",
    "price",
    "spu_id",
    "spu_name",
    "tm_id",
    "tm_name",
    "category3_id",
    "category3_name",
    "complete",
)


def dim_table_definitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create any missing dimension tables and list the columns of each table's initial schema."""
    table_schemas = get_initial_schemas(Shop.open(spark, data_dir).table_process.read())
    DimensionStore(resolve_output_dir(spark, output_dir) / "dimensions").create_tables(
        table_schemas
    )
    columns = table_schemas.select(
        "*", posexplode("column_names").alias("index", "column_name")
    )
    return columns.select(
        "sink_table",
        (col("index") + 1).alias("position"),
        "column_name",
        lit("string").alias("data_type"),
        (col("column_name") == col("sink_pk")).alias("is_key"),
        "sink_extend",
    )


def dim_user_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a backlog of user changes into a stored copy of the user dimension.

    A user's latest change by ``seq`` overwrites all attributes. Deletes are ignored because old
    orders still reference the user. Fields outside the dimension schema, such as email, are dropped.
    """
    table = KeyedTable(
        resolve_output_dir(spark, output_dir) / "merged_users",
        f"{schemas.DIM_USER_INFO}, outcome string, last_seq bigint",
        ["id"],
    )
    users = InputTable(spark, data_dir, "dim_user_info").read()
    default_metadata = {"outcome": lit("kept"), "last_seq": lit(None).cast("bigint")}
    table.insert_missing(users.withColumns(default_metadata))

    changes = get_keyed_changes(
        Shop.open(spark, data_dir).changes.read(), "user_info", "id"
    )
    versions = changes.filter(~is_delete()).select(
        *parse_map_columns(col("after_row"), schemas.DIM_USER_INFO),
        col("seq").alias("last_seq"),
    )
    latest = lookup(
        last_per_key(versions, ["id"], "last_seq"), users.select("id"), "id", "existed"
    )
    applied_seqs = table.read().select("id", col("last_seq").alias("applied_seq"))
    table.upsert(
        lookup(latest, filter_not_null(applied_seqs, "applied_seq"), "id")
        .filter(col("applied_seq").isNull() | (col("last_seq") > col("applied_seq")))
        .withColumn("outcome", when(col("existed"), "updated").otherwise("inserted"))
    )
    return table.read()


def dim_sku_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each SKU, with a validity interval per version.

    An interval includes ``valid_from`` and excludes ``valid_to``; null means unbounded. No-op
    changes create no new version, and a deleted SKU has no valid version until it is reinserted.
    """
    shop = Shop.open(spark, data_dir)
    attributes = struct(*schemas.column_names(schemas.SKU_ATTRIBUTES))
    # Keep the last change per SKU and millisecond; earlier ones would have zero-length intervals.
    changes = last_per_key(
        parse_sku_changes(shop.changes.read()), ["sku_id", "ts_ms"], "seq"
    ).select(
        "sku_id",
        lit(1).alias("after_snapshot"),
        "ts_ms",
        when(~col("deleted"), attributes).alias("state"),
    )
    snapshot = shop.dimensions.skus().select(
        "sku_id",
        lit(0).alias("after_snapshot"),
        lit(0).alias("ts_ms"),
        attributes.alias("state"),
    )
    order_by = ["after_snapshot", "ts_ms"]
    with cached(snapshot.unionByName(changes)) as states:
        lagged = scan_in_order(
            states, ["sku_id"], order_by, before=last_before(struct("state"))
        )
        transitions = lagged.filter(~col("state").eqNullSafe(col("before.state"))).drop(
            "before"
        )
        with cached(transitions):
            intervals = scan_in_order(
                transitions, ["sku_id"], order_by, valid_to=first_after(col("ts_ms"))
            )
            valid_from = when(col("after_snapshot") == 1, col("ts_ms")).alias(
                "valid_from"
            )
            history = filter_not_null(intervals, "state").select(
                "sku_id", valid_from, "valid_to", "state.*"
            )
            return replace_table(history, output_dir, "sku_history")


def sku_catalog_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one flat JSON record per SKU, with camelCase field names, for serving lookups."""
    dimensions = Shop.open(spark, data_dir).dimensions
    catalog = with_product_names(dimensions.skus(), dimensions).select(
        *_CATALOG_COLUMNS
    )
    records = catalog.toDF(*map(lower_camel, _CATALOG_COLUMNS))
    return replace_table(records, output_dir, "sku_catalog", "json").toDF(
        *_CATALOG_COLUMNS
    )
