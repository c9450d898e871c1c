"""Mix sources to target weights using deterministic hash-based sampling.

If a source's target is 1.4 times its size, every document is included once, and those whose hash is
below the source's threshold are included again. Thresholds are computed from histograms of size by
hash bucket, which avoids sorting the corpus. Samples with the same seed are nested: a larger target
selects a superset of a smaller one.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    nullif,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.llm.frames import nest_columns, broadcast_if_small, unnest_columns
from tillhouse.storage.scratch import materialize, get_scratch_root

_HASH_BITS = 60
_BITS_PER_LEVEL = 10


def source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Sum ``size`` by ``source`` as ``source_size``. Null sources form their own group."""
    return doc_sizes.groupBy("source").agg(F.sum(_size()).alias("source_size"))


def cycle_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weight`` round-robin from ``weights`` to sources in code point order, nulls last."""
    order = col("source").asc_nulls_last()
    partitioned = sources.repartitionByRange(order).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    counts = dict(partitioned.groupBy("range").count().collect())
    sizes = (
        counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))
    )
    offset = lit(list(accumulate(sizes, initial=0)))[col("range")]
    row_index = (
        offset + row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    )
    weight = lit(list(map(float, weights)))[(row_index % len(weights)).cast("int")]
    return materialize(partitioned.withColumn("weight", weight).drop("range"))


def allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target``, a weighted share of ``budget``, to rows of ``source_size`` and ``weight``.

    Each target is capped at ``max_epochs`` times its source's size. The excess is redistributed
    among the other sources until none exceeds its cap, and stays unallocated once all are capped.
    A null or negative weight is treated as 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * per_weight
        num_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * per_weight))
        per_weight = (budget - (capped_total or 0.0)) / uncapped_weight
        prev_num_capped = num_capped


def find_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Add ``epochs`` and ``threshold`` to rows of ``source``, ``source_size`` and ``target``.

    ``doc_sizes`` has ``doc_id``, ``source`` and ``size``. A histogram over 1,024 hash buckets finds
    the bucket where a source's budget is exhausted. Only that bucket is subdivided, until it holds
    one document, which is included if that brings the total closer to the target. Each source is
    therefore within half a document of its target.
    """
    target_size = F.round("target").cast("long")
    source_size = nullif(col("source_size"), lit(0))
    budgets = targets.select(
        _source_key(), (target_size % source_size).alias("left")
    ).filter("left > 0")
    rows = doc_sizes.select(
        _source_key(), _hash(seed).alias("hash"), _size().alias("size")
    )
    with get_scratch_root(doc_sizes.sparkSession).temporary() as scratch_dir:
        for shift in range(_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
            rows = rows.withColumn("bucket", shiftright("hash", shift))
            budgets = materialize(_boundary_buckets(rows, budgets), scratch_dir)
            if budgets.filter("lowest < highest").isEmpty():
                break
            boundaries = broadcast_if_small(budgets.select("key", "bucket"))
            rows = materialize(
                rows.join(boundaries, ["key", "bucket"], "left_semi"), scratch_dir
            )
        round_up = (2 * col("left") >= col("size")).cast("long")
        thresholds = budgets.select(
            "key", (col("lowest") + round_up).alias("threshold")
        )
        epochs = coalesce(call_function("div", target_size, source_size), lit(0)).alias(
            "epochs"
        )
        plan = targets.select(_source_key(), "source", "source_size", "target", epochs)
        return materialize(
            plan.join(thresholds, "key", "left").drop("key").fillna({"threshold": 0})
        )


def with_copy_counts(
    docs: DataFrame, thresholds: DataFrame, seed: int = 0
) -> DataFrame:
    """Add ``copies`` (how many times each row is sampled), ``source_size`` and ``target``.

    Rows with the same ``doc_id`` and ``source``, including nulls, get the same count. Sources with
    no target or only empty documents get zero copies. Existing columns with the same names are
    overwritten, and empty input yields empty output.
    """
    plan = thresholds.select(
        _source_key(), "source_size", "target", "epochs", "threshold"
    )
    rows = nest_columns(docs, key=_source_key(), hash=_hash(seed))
    copies = col("epochs") + (col("hash") < col("threshold")).cast("long")
    joined = rows.join(broadcast_if_small(plan), "key", "left")
    with_counts = joined.withColumn("copies", coalesce(copies, lit(0)))
    return unnest_columns(with_counts, ["source_size", "target", "copies"])


def resample_documents(
    docs: DataFrame, thresholds: DataFrame, seed: int = 0
) -> DataFrame:
    """Repeat each row, unchanged, the number of times given by ``with_copy_counts``."""
    rows = nest_columns(docs, doc_id=col("doc_id"), source=col("source"))
    copies = array_repeat("row", col("copies").cast("int"))
    return unnest_columns(
        with_copy_counts(rows, thresholds, seed).select(explode(copies).alias("row"))
    )


def _boundary_buckets(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the bucket that exhausts each source's budget, and the budget remaining for it."""
    histogram = rows.groupBy("key", "bucket").agg(
        F.sum("size").alias("size"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy("bucket")
    ) - col("size")
    return (
        histogram.join(budgets.select("key", "left"), "key")
        .withColumn("left", col("left") - preceding_size)
        .filter((col("left") >= 0) & (col("left") < col("size")))
    )


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "key"
    )


def _size() -> Column:
    return greatest(col("size").cast("long"), lit(0))


def _hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _HASH_BITS)
