"""Dimension tables used to enrich facts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse import schemas
from tillhouse.functions.values import parse_id, parse_map_columns
from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.session import cached, fits_broadcast
from tillhouse.sources.parquet import INPUT_SCHEMAS, InputTable

USERS = "dim_user_info"
SKUS = "dim_sku_info"
SPUS = "dim_spu_info"
PROVINCES = "dim_base_province"
TRADEMARKS = "dim_base_trademark"
CATEGORIES = "dim_base_category3"
CODES = "dim_base_dic"

_SCHEMAS = {
    USERS: schemas.DIM_USER_INFO,
    SKUS: schemas.DIM_SKU_INFO,
    SPUS: schemas.DIM_SPU_INFO,
    PROVINCES: "id bigint, name string, area_code string, iso_code string, iso_3166_2 string",
    TRADEMARKS: "id bigint, tm_name string",
    CATEGORIES: "id bigint, name string",
    CODES: "id bigint, name string",
}


class Dimensions:
    """Dimension tables with one row per key and columns renamed to match the fact tables.

    Each call reloads the dimension, so a job that reads it once per micro-batch sees updates
    without a restart or cache invalidation.
    """

    def __init__(
        self, spark: SparkSession, read_table: Callable[[str], DataFrame]
    ) -> None:
        self._spark = spark
        self._read_table = read_table

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Dimensions:
        """Read from input tables, where the small dimensions share the table ``dim_base``."""

        def read_table(name: str) -> DataFrame:
            if name in INPUT_SCHEMAS:
                return InputTable(spark, data_dir, name).read()
            return (
                InputTable(spark, data_dir, "dim_base")
                .read()
                .filter(col("base_table") == name.removeprefix("dim_"))
                .withColumnRenamed(
                    "dim_name", "tm_name" if name == TRADEMARKS else "name"
                )
                .select(*schemas.column_names(_SCHEMAS[name]))
            )

        return cls(spark, read_table)

    @classmethod
    def from_entries(
        cls, spark: SparkSession, read_entries: Callable[[str], DataFrame]
    ) -> Dimensions:
        """Read from key-value tables (``pk``, ``attrs``), such as those in the dimension store."""

        def read_table(name: str) -> DataFrame:
            # Keys are strings. Drop non-canonical ones such as '007' to keep the parsed ids unique.
            parsed_id = parse_id(col("pk"))
            valid_df = read_entries(name).filter(parsed_id.cast("string") == col("pk"))
            typed_df = valid_df.select(
                "pk", *parse_map_columns(col("attrs"), _SCHEMAS[name])
            )
            return typed_df.withColumn("id", parsed_id).drop("pk")

        return cls(spark, read_table)

    @contextmanager
    def cut_to(self, batch_df: DataFrame) -> Iterator[Dimensions]:
        """Yield the dimensions with the large ones pruned to the keys a micro-batch references.

        A lookup join cannot broadcast the fact side, so it would shuffle a large dimension for
        every small batch. A semi-join on the batch's keys needs only a scan of the dimension, and
        the result can be broadcast.
        """
        read_table = cache(self._read_table)
        large_dims = [
            name for name in (USERS, SKUS, SPUS) if not fits_broadcast(read_table(name))
        ]
        pruned_dims: dict[str, DataFrame] = {}
        with ExitStack() as stack:

            def prune_dimension(name: str, facts: DataFrame, join_key: str) -> None:
                if (
                    name in large_dims
                    and join_key in facts.columns
                    and fits_broadcast(facts.select(join_key))
                ):
                    pruned_df = null_safe_semi_join(
                        read_table(name), facts.select(join_key).toDF("id"), ["id"]
                    )
                    pruned_dims[name] = stack.enter_context(cached(pruned_df))

            if large_dims and stack.enter_context(cached(batch_df)).isEmpty():
                # Spark can miss the cache when a batch is on both sides of a join. An empty batch
                # may have loaded an entire backlog into state, so it must not be recomputed.
                pruned_dims |= {name: read_table(name).limit(0) for name in large_dims}
            elif large_dims:
                prune_dimension(USERS, batch_df, "user_id")
                prune_dimension(SKUS, batch_df, "sku_id")
                prune_dimension(SPUS, pruned_dims.get(SKUS, read_table(SKUS)), "spu_id")
            yield Dimensions(
                self._spark, lambda name: pruned_dims.get(name, read_table(name))
            )

    def users(self) -> DataFrame:
        """Return ``user_id``, ``user_gender``, ``user_level`` and ``birthday``."""
        users = self._read_table(USERS).select("id", "gender", "user_level", "birthday")
        return users.withColumnsRenamed({"id": "user_id", "gender": "user_gender"})

    def provinces(self) -> DataFrame:
        """Return ``province_id`` with the province name and its area, ISO and ISO 3166-2 codes."""
        return self._read_table(PROVINCES).withColumnsRenamed(
            {
                "id": "province_id",
                "name": "province_name",
                "area_code": "province_area_code",
                "iso_code": "province_iso_code",
                "iso_3166_2": "province_3166_2_code",
            }
        )

    def skus(self) -> DataFrame:
        """Return ``sku_id``, ``sku_name``, ``price``, ``spu_id``, ``tm_id``, ``category3_id``."""
        return self._read_table(SKUS).withColumnRenamed("id", "sku_id")

    def spus(self) -> DataFrame:
        """Return ``spu_id`` and ``spu_name``."""
        return self._read_table(SPUS).withColumnRenamed("id", "spu_id")

    def trademarks(self) -> DataFrame:
        """Return ``tm_id`` and ``tm_name``."""
        return self._read_table(TRADEMARKS).withColumnRenamed("id", "tm_id")

    def categories(self) -> DataFrame:
        """Return ``category3_id`` and ``category3_name``."""
        column_mapping = {"id": "category3_id", "name": "category3_name"}
        return self._read_table(CATEGORIES).withColumnsRenamed(column_mapping)

    def code_labels(self) -> DataFrame:
        """Return each business ``code``, as a string, with its ``label``."""
        codes = self._read_table(CODES)
        return codes.select(
            col("id").cast("string").alias("code"), col("name").alias("label")
        )
