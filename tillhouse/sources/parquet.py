"""Input tables stored as Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.sources.base import Source
from tillhouse.storage.files import Location

INPUT_SCHEMAS = {
    "app_log": schemas.APP_LOG,
    "page_log": schemas.PAGE_LOG,
    "db_changes": schemas.DB_CHANGES,
    "table_process": schemas.TABLE_PROCESS,
    "order_info": schemas.ORDER_INFO,
    "order_detail": schemas.ORDER_DETAIL,
    "payment_info": schemas.PAYMENT_INFO,
    "sku_events": schemas.SKU_EVENTS,
    "search_log": schemas.SEARCH_LOG,
    "search_words": schemas.SEARCH_WORDS,
    "dim_user_info": schemas.DIM_USER_INFO,
    "dim_sku_info": schemas.DIM_SKU_INFO,
    "dim_spu_info": schemas.DIM_SPU_INFO,
    "dim_base": schemas.DIM_BASE,
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has a different type."""


class InputTable(Source):
    """A table at ``<data_dir>/<name>.parquet``: a single file or an append-only directory."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str) -> None:
        self._spark = spark
        self._folder = Location(spark, data_dir)
        self._file_name = f"{name}.parquet"
        self._location = self._folder / self._file_name
        self._schema = INPUT_SCHEMAS[name]

    def exists(self) -> bool:
        """Return whether the table exists in the data directory."""
        return self._location.exists()

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._location.path)

    def stream(self, max_files: int | None = None) -> DataFrame:
        # By default, Spark skips new files modified more than a week before the latest file.
        reader = self._spark.readStream.schema(self._schema).option(
            "maxFileAge", "36500d"
        )
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        if self._location.is_file():
            # The file stream source accepts a directory or a glob, but not a single file path.
            return reader.parquet((self._folder / f"{{{self._file_name}}}").path)
        return reader.parquet(self._location.path)

    def validate(self) -> None:
        """Validate the stored schema, since a missing column would otherwise be read as nulls."""
        actual_types = dict(self._spark.read.parquet(self._location.path).dtypes)
        mismatches = [
            f"{field.name} is {actual_types.get(field.name, 'missing')}, "
            f"expected {field.dataType.simpleString()}"
            for field in StructType.fromDDL(self._schema)
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self._location.path}: {'; '.join(mismatches)}")
