"""JDBC source for dimension tables. Requires the database's JDBC driver on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, map_from_arrays

from tillhouse.sources.dimensions import Dimensions


def read_jdbc_dimensions(spark: SparkSession, url: str) -> Dimensions:
    """Bulk-read dimensions from JDBC tables whose names match those in the dimension store.

    Each table has a string key ``id`` and is read in ten partitions, split by the key's last digit.
    """
    predicates = [f"id LIKE '%{digit}'" for digit in range(10)]
    return Dimensions.from_entries(
        spark,
        lambda table: to_key_value_rows(
            spark.read.jdbc(url, table, predicates=predicates)
        ),
    )


def to_key_value_rows(df: DataFrame) -> DataFrame:
    """Convert each row to ``pk`` and a string map ``attrs`` keyed by lowercase column name."""
    names = array(*(lit(name.lower()) for name in df.columns))
    values = array(*(df[index].cast("string") for index in range(len(df.columns))))
    attrs = map_from_arrays(names, values)
    return df.select(attrs["id"].alias("pk"), attrs.alias("attrs"))
