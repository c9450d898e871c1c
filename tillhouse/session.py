"""Spark session helpers."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Session config: the minimum number of rows per split of a skewed key.
MIN_PIECE_ROWS_SETTING = "spark.tillhouse.minPieceRows"

# Reference counts of active shared defaults, keyed by session and config key.
_DEFAULTS_REF_COUNTS: dict[tuple[object, str], int] = {}
_DEFAULTS_LOCK = threading.Lock()


def build_session(app_name: str = "tillhouse") -> SparkSession:
    """Get or create a Spark session configured for the warehouse jobs."""
    return (
        SparkSession.builder.appName(app_name)
        # Optimize skewed joins even at the cost of an extra shuffle.
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Capturing the call site of every column slows down micro-batch planning.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false").getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def min_piece_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per split that justifies a separate task."""
    return int(spark.conf.get(MIN_PIECE_ROWS_SETTING, "20000"))


def fits_broadcast(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Check Spark's size estimate against a limit, by default the session's broadcast threshold."""
    if max_bytes is None:
        max_bytes = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= max_bytes
    )


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configs, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shared_default(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Set a default for an unset session config until the last thread using it exits the block."""
    # Key on the JVM session, since several Python objects may wrap the same one.
    ref_key = (spark._jsparkSession, key)
    with _DEFAULTS_LOCK:
        uses_default = (
            ref_key in _DEFAULTS_REF_COUNTS or spark.conf.get(key, None) is None
        )
        if uses_default:
            spark.conf.set(key, value)
            _DEFAULTS_REF_COUNTS[ref_key] = _DEFAULTS_REF_COUNTS.get(ref_key, 0) + 1
    try:
        yield
    finally:
        if uses_default:
            with _DEFAULTS_LOCK:
                _DEFAULTS_REF_COUNTS[ref_key] -= 1
                if not _DEFAULTS_REF_COUNTS[ref_key]:
                    del _DEFAULTS_REF_COUNTS[ref_key]
                    spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block and unpersist it on exit.

    The cache is materialized eagerly so that Spark plans later joins with accurate size statistics.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently and wait for all of them to finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
