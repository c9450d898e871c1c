"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Session config key for the broadcast join threshold, in values (rows times columns).
MAX_BROADCAST_VALUES_SETTING = "spark.tillhouse.maxBroadcastValues"

_UNIFORM_HASH_BITS = 53


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def uniform_hash(*keys: Column | str, seed: str) -> Column:
    """Hash the keys and seed to a deterministic pseudorandom number in [0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _UNIFORM_HASH_BITS)
    return bits / float(1 << _UNIFORM_HASH_BITS)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small enough.

    Larger DataFrames use a shuffle join, where adaptive query execution handles skewed keys.
    """
    threshold = int(df.sparkSession.conf.get(MAX_BROADCAST_VALUES_SETTING, "4000000"))
    return broadcast(df) if df.count() * len(df.columns) <= threshold else df


def nest_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct so ``temp_cols`` can be added without clashes."""
    aliased_cols = (column.alias(name) for name, column in temp_cols.items())
    return rows.select(struct("*").alias("row"), *aliased_cols)


def unnest_columns(rows: DataFrame, result_cols: Sequence[str] = ()) -> DataFrame:
    """Undo ``nest_columns`` and append ``result_cols``, replacing same-named input columns."""
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )
