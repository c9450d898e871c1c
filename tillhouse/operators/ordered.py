"""Skew-resistant window functions over the preceding or following rows of each key.

A window function sorts all rows of a key in one task. That does not scale when one key, such as a
default device id, accounts for a third of the table. ``scan_in_order`` range-partitions the rows of
hot keys, evaluates the window within each range, and propagates one summary row per range across
the boundaries. The boundaries are sampled and affect only load balancing, never the result.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.session import min_piece_rows, get_shuffle_parallelism

_RANGES_PER_TASK = 4
_MAX_RANGES = 8192
_SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class Scan:
    """A running aggregate over the preceding or following rows with the same key."""

    value: Column
    fold: Callable[[Column], Column]
    """Aggregates values in scan order."""
    summarize: Callable[[Column], Column]
    """Computes the same aggregate over an entire unsorted range, given each row's sort key."""
    combine: Callable[[Column, Column], Column]
    """Merges the result within a range with the result carried over from other ranges."""
    looks_ahead: bool = False


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null value in the preceding rows."""
    return Scan(
        value,
        _last_value,
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        coalesce,
    )


def first_after(value: Column) -> Scan:
    """Build a scan for the first non-null value in the following rows."""
    return Scan(
        value,
        _last_value,
        lambda sort_key: min_by(value, when(value.isNotNull(), sort_key)),
        coalesce,
        looks_ahead=True,
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum value in the preceding rows."""
    return Scan(value, F.max, lambda _sort_key: F.max(value), greatest)


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum of the preceding rows, which is null for the first row."""
    return Scan(
        value, F.sum, lambda _sort_key: F.sum(value), lambda a, b: coalesce(a + b, a, b)
    )


def sum_after(value: Column) -> Scan:
    """Build a scan for the sum of the following rows, which is null for the last row."""
    return replace(sum_before(value), looks_ahead=True)


def scan_in_order(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed over each key's ordered rows.

    ``order_by`` names non-null integer columns that uniquely identify a row within its key. With no
    keys, the whole table is scanned as one sequence. The input is counted and sampled first, so
    cache or materialize it if it is expensive to compute.
    """
    sort_key = _global_sort_key(keys, order_by)
    boundaries = _find_hot_key_boundaries(rows, sort_key)
    if not boundaries:
        return rows.withColumns(
            {
                name: s.fold(s.value).over(_build_window_spec(s, keys, order_by))
                for name, s in scans.items()
            }
        )

    is_hot_key = sort_key[0].isin(sorted({boundary[0] for boundary in boundaries}))
    range_id = when(is_hot_key, _range_index(sort_key, boundaries)).otherwise(0)
    range_keys = [*keys, "_piece"]
    summaries_df = (
        rows.filter(is_hot_key)
        .withColumn("_piece", range_id)
        .groupBy(*range_keys)
        .agg(*(s.summarize(sort_key).alias(name) for name, s in scans.items()))
    )
    carryover_df = summaries_df.select(
        struct(*range_keys).alias("_carried_to"),
        struct(
            *(
                s.fold(col(name))
                .over(_build_window_spec(s, keys, ["_piece"]))
                .alias(name)
                for name, s in scans.items()
            )
        ).alias("_carried"),
    )
    local_scans_df = rows.withColumn("_piece", range_id).withColumns(
        {
            name: s.fold(s.value).over(_build_window_spec(s, range_keys, order_by))
            for name, s in scans.items()
        }
    )
    join_conditions = [
        col(key).eqNullSafe(col("_carried_to")[key]) for key in range_keys
    ]
    # Safe to broadcast: one row per range, so fewer than 2 * _MAX_RANGES regardless of input size.
    return (
        local_scans_df.join(broadcast(carryover_df), join_conditions, "left")
        .withColumns(
            {
                name: s.combine(col(name), col("_carried")[name])
                for name, s in scans.items()
            }
        )
        .drop("_piece", "_carried_to", "_carried")
    )


def _last_value(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _build_window_spec(
    scan: Scan, keys: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    # Reverse the sort for lookahead scans: a growing frame is linear, a shrinking one quadratic.
    direction = desc if scan.looks_ahead else asc
    window_spec = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window_spec.rowsBetween(Window.unboundedPreceding, -1)


def _global_sort_key(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Build a global sort key from the key hash followed by the ordering columns."""
    key_hash = xxhash64(*keys) if keys else lit(0).cast("bigint")
    return array(key_hash, *(col(name).cast("bigint") for name in order_by))


def _find_hot_key_boundaries(rows: DataFrame, sort_key: Column) -> list[list[int]]:
    """Sample evenly spaced range boundaries and keep those of keys that span a full range."""
    spark = rows.sparkSession
    row_count = rows.count()
    target_ranges = min(get_shuffle_parallelism(spark) * _RANGES_PER_TASK, _MAX_RANGES)
    num_ranges = min(target_ranges, row_count // min_piece_rows(spark))
    if num_ranges < 3:
        return []
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / row_count)
    sample = sorted(
        row[0] for row in rows.sample(fraction, seed=0).select(sort_key).collect()
    )
    step = len(sample) // num_ranges + 1
    boundaries = sample[step::step]
    boundaries_per_key = Counter(boundary[0] for boundary in boundaries)
    return [boundary for boundary in boundaries if boundaries_per_key[boundary[0]] > 1]


def _range_index(sort_key: Column, boundaries: list[list[int]]) -> Column:
    """Count the sorted boundaries less than or equal to ``sort_key``, using binary search."""
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<array<bigint>>")
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance_index(index: Column, stride: Column) -> Column:
        can_advance = try_element_at(boundary_array, index + stride) <= sort_key
        return when(can_advance, index + stride).otherwise(index)

    return aggregate(lit(strides), lit(0), advance_index)
