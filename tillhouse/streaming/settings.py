"""Default Spark configuration for streaming jobs, applied unless the session overrides it."""

from pyspark.sql import SparkSession

from tillhouse.session import is_local

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_BASE_DEFAULTS = {
    # Use RocksDB because state can outgrow the JVM heap.
    _STATE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    # Merge sessions before the shuffle so that a high-traffic device does not skew one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Upload only the changelog on commit, skip the read before each write, and use one store per join.
_ROCKSDB_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def get_missing_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the applicable defaults that are not already set in the session."""
    defaults = dict(_BASE_DEFAULTS)
    if spark.conf.get(_STATE_PROVIDER_KEY, None) in (None, _ROCKSDB_PROVIDER):
        defaults |= _ROCKSDB_DEFAULTS
    if is_local(spark):
        # Each shuffle partition has its own state store, so the default 200 is wasteful locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
