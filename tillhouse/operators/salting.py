"""Key salting to distribute the hot keys of a streaming join across tasks.

Adaptive query execution handles skew automatically in batch joins. A streaming join partitions its
state by key and cannot be split at run time, so salting must be configured in advance.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    rand,
    sequence,
    try_element_at,
)

from tillhouse.operators.columns import filter_not_null
from tillhouse.session import min_piece_rows, get_shuffle_parallelism

SALT_COLUMNS = ("left_salt", "right_salt")

_SAMPLES_PER_SALT = 100


class SaltingSpec(NamedTuple):
    """The number of salt buckets per key for one side of a join."""

    usual: int = 1
    hot: Sequence[Sequence[int]] = ()
    """``(key, bucket count)`` pairs that override the default count in ``usual``."""

    @classmethod
    def measure(
        cls, rows: DataFrame, key: str, default_buckets: int = 1
    ) -> SaltingSpec:
        """Detect hot keys in a sample and assign salt buckets in proportion to their row counts.

        A hot key has at least half the rows of an average task, so there are at most two per task.
        """
        min_bucket_rows = min_piece_rows(rows.sparkSession)
        num_tasks = get_shuffle_parallelism(rows.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_SALT / min_bucket_rows)
        sample_df = filter_not_null(rows.select(key), key).sample(fraction, seed=0)
        sample_count = sample_df.count()
        samples_per_bucket = fraction * min_bucket_rows
        threshold = max(
            sample_count / (2 * num_tasks), (default_buckets + 1) * samples_per_bucket
        )
        if sample_count < threshold:
            return cls(default_buckets, [])
        hot_key_counts = sorted(
            sample_df.groupBy(key).count().filter(col("count") >= threshold).collect()
        )
        return cls(
            default_buckets,
            [
                (
                    value,
                    max(min(int(n / samples_per_bucket), num_tasks), default_buckets),
                )
                for value, n in hot_key_counts
            ],
        )

    def ways(self, key: str) -> Column:
        """Return the number of salt buckets for a row's key."""
        buckets_by_key = create_map(
            *(lit(n).cast("bigint") for pair in self.hot for n in pair)
        )
        return coalesce(
            try_element_at(buckets_by_key.cast("map<bigint,int>"), key), lit(self.usual)
        )

    @property
    def splits(self) -> bool:
        """Whether any key has more than one salt bucket."""
        return self.usual > 1 or bool(self.hot)


UNSALTED = (SaltingSpec(), SaltingSpec())


def salt_join_sides(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    salting_specs: tuple[SaltingSpec, SaltingSpec],
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides and return them with join keys that match each row pair exactly once.

    A salted side gets one ``left_salt`` or ``right_salt`` value per row, and the rows of the other
    side are replicated for every salt value.
    """
    bucket_counts = {
        salt_col: spec.ways(key)
        for salt_col, spec in zip(SALT_COLUMNS, salting_specs, strict=True)
        if spec.splits
    }

    def add_salts(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        if salt_col in bucket_counts:
            # Use random salts because no column distinguishes redelivered duplicates. A retried
            # task reads the same files in the same order, so a fixed seed yields the same salts.
            rows = rows.withColumn(
                salt_col, (rand(seed=0) * bucket_counts[salt_col]).cast("int")
            )
        if other_salt_col in bucket_counts:
            rows = rows.withColumn(
                other_salt_col,
                explode(sequence(lit(0), bucket_counts[other_salt_col] - 1)),
            )
        return rows

    return (
        add_salts(left_df, *SALT_COLUMNS),
        add_salts(right_df, *reversed(SALT_COLUMNS)),
        [key, *bucket_counts],
    )
