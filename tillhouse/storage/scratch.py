"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.storage.files import Location


def get_scratch_root(spark: SparkSession) -> Location:
    """Return the shared scratch root. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        root = sc.getCheckpointDir()
    return Location(spark, root)


def new_scratch_path(spark: SparkSession) -> Location:
    """Return a unique path under the scratch root."""
    return get_scratch_root(spark) / f"tillhouse-{uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the given output directory, defaulting to a new scratch path."""
    return (
        new_scratch_path(spark) if output_dir is None else Location(spark, output_dir)
    )


def materialize(rows: DataFrame, parent_dir: Location | None = None) -> DataFrame:
    """Write rows to shared storage, under ``parent_dir`` if given, and read them back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins
    accurate size statistics.
    """
    spark = rows.sparkSession
    target = new_scratch_path(spark) if parent_dir is None else parent_dir / uuid4().hex
    rows.write.parquet(target.path)
    return spark.read.schema(rows.schema).parquet(target.path)
