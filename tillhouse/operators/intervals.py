"""Interval join on equal keys and a bounded time range, for batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, floor, sequence

from tillhouse.functions.clock import millis

# Time bucket width in join intervals. One right-side row in eight is replicated to two buckets.
_INTERVALS_PER_BUCKET = 8


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    lower_bound: timedelta,
    upper_bound: timedelta,
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys`` where the right row is ``lower_bound`` to ``upper_bound`` after the left.

    Both bounds are inclusive, every matching pair is returned and null keys never match. ``how``
    is ``inner`` or ``left``. Inputs can be batch DataFrames or watermarked streams. Both need
    ``event_ms`` and ``event_time`` and must share no other columns except the keys. The right
    side's timestamp is returned as ``matched_ms``.

    A coarse time bucket is added to the join key. It distributes a continuously hot key across
    many tasks and avoids comparing rows that are hours apart.
    """
    lower_ms = millis(lower_bound)
    upper_ms = millis(upper_bound)
    bucket_ms = _INTERVALS_PER_BUCKET * max(upper_ms - lower_ms, 1)
    event_ms = col("event_ms")
    event_time = col("event_time")
    candidate_buckets = sequence(
        floor((event_ms - upper_ms) / bucket_ms),
        floor((event_ms - lower_ms) / bucket_ms),
    )

    join_keys = [*keys, "_bucket"]
    right_aliases = {name: f"_other_{name}" for name in (*join_keys, "event_time")}
    left = left.withColumn("_bucket", floor(event_ms / bucket_ms))
    right = right.withColumn("_bucket", explode(candidate_buckets))
    right = right.withColumnsRenamed({**right_aliases, "event_ms": "matched_ms"})

    in_interval = col(right_aliases["event_time"]).between(
        event_time + expr(f"INTERVAL {lower_ms} MILLISECONDS"),
        event_time + expr(f"INTERVAL {upper_ms} MILLISECONDS"),
    )
    key_conditions = [col(name) == col(right_aliases[name]) for name in join_keys]
    joined = left.join(right, [*key_conditions, in_interval], how)
    return joined.drop("_bucket", "event_time", *right_aliases.values())
