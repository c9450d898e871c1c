"""Quality filtering with outlier detection per language and source.

Two fixed rules remove very short and very repetitive texts. The rest are scored by the Mahalanobis
distance of their statistics from a robust estimate for their peer group, which resists bias from
junk and mass duplication. Everything runs in Spark's built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sqrt,
    to_json,
    when,
    xxhash64,
)

from tillhouse.llm.frames import nest_columns, broadcast_if_small, unnest_columns
from tillhouse.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    with_mahalanobis_distance,
)
from tillhouse.llm.text_statistics import text_statistics
from tillhouse.storage.scratch import materialize, get_scratch_root

# Feature name -> (approximate variance-stabilizing transform, minimum scale).
_FEATURES = {
    "word_length": ("ln(try_divide(word_chars, n_words))", 0.1),
    "symbols": ("asin(sqrt(try_divide(n_symbols, word_chars)))", 0.04),
    "capitals": ("asin(sqrt(try_divide(n_capitals, word_chars)))", 0.06),
    "non_letters": ("asin(sqrt(try_divide(n_non_letters, word_chars)))", 0.08),
    "dup_lines": ("asin(sqrt(try_divide(n_dup_lines, n_lines)))", 0.2),
    "repeats": ("asin(sqrt(try_divide(n_repeat_words, n_words)))", 0.2),
    "echoes": ("asin(sqrt(try_divide(n_echoes, n_words)))", 0.1),
}
_GLOBAL_GROUP = "[]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and the outlier test.

    ``support`` is the fraction of a group used to fit its estimate. ``confidence`` is the fraction
    of normally distributed texts that would pass. A source with fewer than ``min_peers`` distinct
    texts in a language falls back to the language's estimate, and a language below that minimum
    falls back to the corpus-wide estimate.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.55
    confidence: float = 0.9999
    min_peers: int = 100


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``doc_id``, ``text_statistics`` and quality result for every row.

    The result consists of ``base_failed``, the Mahalanobis ``distance`` (null if a fixed rule
    failed) and ``kept``; texts exactly at a threshold pass. ``row_key`` identifies the input row.

    Null and empty texts fail the fixed rules, and long texts are not truncated. A null language or
    source forms its own group. Duplicate rows are all returned with the same result, but duplicate
    texts count once per estimate. Other columns are ignored, and empty input gives an empty result.
    """
    stats = docs.select(
        "doc_id",
        _row_key().alias("row_key"),
        _group_name("lang", "source").alias("own_group"),
        _group_name("lang").alias("language_group"),
        xxhash64("text").alias("text_key"),
        text_statistics(col("text")).alias("counts"),
    )
    count_cols = stats.schema["counts"].dataType.names
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < max(rules.min_words, 1)) | too_repetitive
    features = {
        name: expr(sql) / min_scale for name, (sql, min_scale) in _FEATURES.items()
    }

    with get_scratch_root(docs.sparkSession).temporary() as scratch_dir:
        rows = materialize(stats, scratch_dir).select("*", "counts.*")
        rows = rows.withColumns({"base_failed": base_failed, **features})
        passed = rows.filter("NOT base_failed")
        deduplicated = passed.select(
            "own_group", "language_group", "text_key", *features
        ).distinct()
        group_levels = explode(array("own_group", "language_group", lit(_GLOBAL_GROUP)))
        samples = materialize(deduplicated, scratch_dir).select(
            group_levels.alias("group"), *features
        )
        group_sizes = samples.groupBy("group").count()
        is_eligible = (col("count") >= rules.min_peers) | (
            col("group") == _GLOBAL_GROUP
        )
        groups = broadcast_if_small(
            materialize(group_sizes.filter(is_eligible).select("group"), scratch_dir)
        )

        eligible_samples = samples.join(groups, "group", "left_semi")
        estimates = fit_robust_covariance(
            eligible_samples, list(features), rules.support, scratch_dir
        )
        scored = with_mahalanobis_distance(
            _with_peer_group(rows, groups), estimates, list(features)
        )
        squared_distance = when(~col("base_failed"), F.abs("squared_distance"))
        is_inlier = squared_distance <= chi_square_quantile(
            rules.confidence, len(features)
        )
        result_cols = (
            sqrt(squared_distance).alias("distance"),
            coalesce(is_inlier, lit(False)).alias("kept"),
        )
        return materialize(
            scored.select("doc_id", *count_cols, "base_failed", *result_cols, "row_key")
        )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    rejected = broadcast_if_small(
        evaluate_quality(docs, rules).filter("NOT kept").select("row_key")
    )
    return unnest_columns(
        nest_columns(docs, row_key=_row_key()).join(rejected, "row_key", "left_anti")
    )


def _with_peer_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a ``group`` column with each row's most specific group that has enough samples."""
    for level in ("own_group", "language_group"):
        eligible_groups = groups.selectExpr(
            f"group AS {level}", f"group AS large_{level}"
        )
        rows = rows.join(eligible_groups, level, "left")
    return rows.withColumn(
        "group", coalesce("large_own_group", "large_language_group", lit(_GLOBAL_GROUP))
    )


def _group_name(*columns: str) -> Column:
    return to_json(array(*(col(name).cast("string") for name in columns)))


def _row_key() -> Column:
    return xxhash64("doc_id", "text", _group_name("lang", "source"))
