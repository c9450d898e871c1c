"""Seed the dimension store from the shop's existing dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, map_from_arrays

from tillhouse.operators.columns import union_all
from tillhouse.sources.dimensions import SKUS, SPUS, TRADEMARKS, USERS
from tillhouse.sources.parquet import InputTable
from tillhouse.storage.dimension_store import DimensionStore

SEED_TABLES = (USERS, SKUS, SPUS, "dim_base")

_SEED_SEQ = -(2**63)


def seed_dimensions(spark: SparkSession, input_dir: str, store: DimensionStore) -> None:
    """Load the dimension tables in ``input_dir`` into the store as strings, keyed by ``id``.

    Seed rows get the lowest possible sequence number, so reseeding never overwrites a change.
    """
    *large_dims, base_df = (
        InputTable(spark, input_dir, name).read() for name in SEED_TABLES
    )
    base_df = base_df.withColumn("sink_table", concat(lit("dim_"), "base_table")).drop(
        "base_table"
    )
    is_trademark = col("sink_table") == TRADEMARKS
    tables = [
        *(
            df.withColumn("sink_table", lit(name))
            for name, df in zip(SEED_TABLES, large_dims)
        ),
        base_df.filter(is_trademark).withColumnRenamed("dim_name", "tm_name"),
        base_df.filter(~is_trademark).withColumnRenamed("dim_name", "name"),
    ]
    records = union_all(*map(_to_routed_changes, tables))
    table_definitions = records.selectExpr(
        "sink_table", "column_names", "sink_pk", "'' AS sink_extend"
    )
    store.extend_tables(table_definitions.distinct())
    store.upsert(records)


def _to_routed_changes(rows: DataFrame) -> DataFrame:
    column_names = [name for name in rows.columns if name != "sink_table"]
    values = array(*(col(name).cast("string") for name in column_names))
    return rows.select(
        lit(_SEED_SEQ).alias("seq"),
        "sink_table",
        lit("id").alias("sink_pk"),
        lit(column_names).alias("column_names"),
        map_from_arrays(lit(column_names), values).alias("payload"),
    )
