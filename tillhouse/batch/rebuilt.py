"""Partition overwrites for batch rebuilds of streaming datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.clock import DayRange
from tillhouse.storage.replaced import repair_days, replace_days
from tillhouse.warehouse import Warehouse


def overwrite_day_partitions(
    rows: DataFrame,
    output_dir: str | None,
    dataset_name: str,
    table_name: str,
    days: DayRange,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Overwrite the partitions for ``days`` and return ``columns`` from the full dataset.

    If ``output_dir`` is a warehouse containing the dataset, partitions are overwritten in place so
    the dashboard and other readers see the update. Otherwise they are written to a separate table.
    """
    if output_dir is not None:
        dataset = getattr(Warehouse(rows.sparkSession, output_dir), dataset_name)
        if dataset.location.exists():
            return repair_days(dataset, rows, days).select(*columns)
    return replace_days(rows.select(*columns), output_dir, table_name, days)
