"""Tests for text statistics against a Python reference, and for detection of injected outliers."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import collect_sorted_rows
from tests.llm.corpus import add_conflicting_columns, generate_text, table
from tillhouse.llm.quality import evaluate_quality, filter_by_quality
from tillhouse.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from tillhouse.llm.text_statistics import text_statistics
from tillhouse.storage.files import Location


def reference_statistics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_python_reference(spark):
    rng = Random(1)
    parts = ["a ", "a ", "a\n", "b ", "😀# ", "\r\n", "\x0b"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(70))) for _ in range(200)]
    texts += [
        None,
        "",
        "a " * 8,
        "a " * 9,
        generate_text(rng, 40_000) + " ho hum" * 20_000,
    ]
    stats = table(spark, list(enumerate(texts))).withColumn(
        "c", text_statistics(col("text"))
    )
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    expected = [(n, *reference_statistics(text or "")) for n, text in enumerate(texts)]
    assert (
        collect_sorted_rows(stats, "doc_id", *(f"c.{name}" for name in names))
        == expected
    )


def test_robust_covariance_tolerates_one_third_outliers(spark, tmp_path):
    rng = np.random.default_rng(2)
    covariance = np.array([[100.0, 80.0], [80.0, 100.0]])
    inliers = rng.multivariate_normal([5, -5], covariance, 4000)
    outliers = rng.normal([45, -45], 3, (2000, 2))
    rows = [("mixed", *point) for point in [*inliers, *outliers]] + [
        ("single", 1.0, 2.0)
    ]
    points = table(spark, rows, "`group` string, x double, y double")
    estimates = fit_robust_covariance(
        points, ["x", "y"], 0.55, Location(spark, str(tmp_path))
    )
    mixed, single = estimates.orderBy("group").collect()
    assert mixed.center == pytest.approx([5, -5], abs=1)
    assert np.linalg.inv(np.reshape(mixed.precision, (2, 2))) == pytest.approx(
        covariance, rel=0.1
    )
    assert (single.center, single.precision) == ([1, 2], [1, 0, 0, 1])
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)


def test_detects_outliers_per_language_and_source(spark):
    rng = Random(3)

    def generate_tabular_text():
        return " | ".join(generate_text(rng, 80).split())

    clean = [
        (generate_text(rng, rng.randint(20, 300)), "north", "news") for _ in range(200)
    ]
    clean += [(generate_tabular_text(), "north", "tables") for _ in range(110)]
    clean += [clean[0]] * 300
    clean += [
        (generate_text(rng, 30_000), None, None),
        (generate_text(rng, 50), "north", "rare"),
    ]
    # Deliberately corrupted texts.
    outliers = [
        generate_tabular_text(),
        generate_text(rng, 80).upper(),
        generate_text(rng, 80).replace(" ", "$$$ "),
    ] * 20
    rule_failures = [None, "", generate_text(rng, 19), generate_text(rng, 30) * 2]
    rows = clean + [(text, "north", "news") for text in outliers + rule_failures]
    docs = table(spark, [(n, *row) for n, row in enumerate(rows)])
    quality_flags = [
        row[1:]
        for row in collect_sorted_rows(
            evaluate_quality(docs), "doc_id", "base_failed", "kept"
        )
    ]
    assert quality_flags == (
        [(False, True)] * len(clean)
        + [(False, False)] * len(outliers)
        + [(True, False)] * len(rule_failures)
    )


def test_filter_preserves_valid_rows_with_null_or_duplicate_ids(spark):
    text = generate_text(Random(4), 40)
    rows = [(None, text), (None, "short"), (1, text), (1, text), (1, None)]
    docs = add_conflicting_columns(
        table(spark, rows), "kept", "row_key", "group", "n_words"
    )
    filtered = filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert collect_sorted_rows(filtered, "doc_id", "text") == [
        (None, text),
        (1, text),
        (1, text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(table(spark, [])).collect() == []
