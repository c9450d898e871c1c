"""Partitioned writes that avoid sorting each task's rows."""

from pyspark.sql import DataFrame

from tillhouse.session import shared_default
from tillhouse.storage.files import Location

# Enough for a month of daily partitions. Beyond that, a task falls back to sorting its remaining rows.
_OPEN_FILES = 32
# Limit the row group size, since every open file buffers one row group.
_FILE_OPTIONS = {"parquet.block.size": str(16 << 20)}


def write_partitioned(
    rows: DataFrame,
    target: Location,
    partition_column: str | None,
    mode: str = "error",
    **options: str
) -> None:
    """Write Parquet partitioned by ``partition_column``, using concurrent output file writers.

    By default, Spark sorts each task's rows by that column and buffers them uncompressed to do so.
    Here each task keeps several files open instead. An explicit session setting takes precedence.
    """
    writer = rows.write.options(**_FILE_OPTIONS, **options)
    with shared_default(
        rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES
    ):
        writer.parquet(target.path, mode=mode, partitionBy=partition_column)
