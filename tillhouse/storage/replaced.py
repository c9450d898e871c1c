"""Tables that a batch job overwrites on every run."""

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.clock import ALL_DAYS, DayRange
from tillhouse.storage.daily import DailyDataset
from tillhouse.storage.partitioned import write_partitioned
from tillhouse.storage.revisions import PartitionRevision
from tillhouse.storage.scratch import materialize, resolve_output_dir, get_scratch_root

_DAY_PARTITION_PATTERN = re.compile(r"dt=[\d-]+")


def replace_table(
    rows: DataFrame,
    output_dir: str | None,
    table_name: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the table ``table_name`` under ``output_dir`` and return the stored table."""
    spark = rows.sparkSession
    path = (resolve_output_dir(spark, output_dir) / table_name).path
    rows.write.save(path, file_format, mode="overwrite")
    return spark.read.load(path, file_format, rows.schema)


def replace_days(
    rows: DataFrame,
    output_dir: str | None,
    table_name: str,
    days: DayRange = ALL_DAYS,
    keep_absent: bool = False,
) -> DataFrame:
    """Overwrite only the ``dt`` partitions in ``days`` and return the full table.

    Rebalancing gives a small partition one file and splits a large one across tasks. Partitions in
    ``days`` with no input rows are truncated, unless ``keep_absent`` is set.
    """
    spark = rows.sparkSession
    table_dir = resolve_output_dir(spark, output_dir) / table_name
    existing_files = {
        partition: (table_dir / partition).names()
        for partition in table_dir.names()
        if _DAY_PARTITION_PATTERN.fullmatch(partition)
        and date.fromisoformat(partition.removeprefix("dt=")) in days
    }
    rebuilt_df = rows.filter(days.holds(col("dt"))).hint("rebalance", "dt")
    write_partitioned(
        rebuilt_df, table_dir, "dt", "overwrite", partitionOverwriteMode="dynamic"
    )
    for partition, files in existing_files.items():
        # Dynamic partition overwrite only replaces partitions that received rows.
        if not keep_absent and (table_dir / partition).names() == files:
            rows.drop("dt").limit(0).write.parquet(
                (table_dir / partition).path, mode="overwrite"
            )
    return spark.read.schema(rows.schema).parquet(table_dir.path).select(*rows.columns)


def repair_days(
    dataset: DailyDataset, rows: DataFrame, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Like ``replace_days``, but for a dataset with a streaming writer and concurrent readers."""
    with get_scratch_root(rows.sparkSession).temporary() as temp_dir:
        rebuilt_df = materialize(rows.filter(days.holds(col("dt"))), temp_dir)
        # Valid timestamps span 130 years, which bounds the number of days collected to the driver.
        horizons = dict(
            rebuilt_df.groupBy("dt").agg(F.max(dataset.time_column)).collect()
        )
        target_days = {*horizons, *(day for day in dataset.days() if day in days)}
        dataset.replace_days(
            rebuilt_df,
            {day: PartitionRevision(horizon=horizons.get(day)) for day in target_days},
        )
    return dataset.read()
