"""Tests for source mixing against a reference that sorts all documents."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, expr, floor

from tests.compare import collect_sorted_rows
from tests.llm.corpus import add_conflicting_columns, table
from tillhouse.llm.frames import MAX_BROADCAST_VALUES_SETTING
from tillhouse.llm.mixing import (
    cycle_weights,
    find_thresholds,
    resample_documents,
    allocate_budget,
    source_sizes,
    with_copy_counts,
)
from tillhouse.llm.queries import document_sizes, mix_thresholds
from tillhouse.session import overriding

SIZE_SCHEMA = "doc_id long, source string, size long"


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    names = ["", "B", "a10", "a2", "￮", "\U0001f600", None]
    weighted = cycle_weights(
        table(spark, [(n,) for n in names[::-1]], "source string"), [3, 1, 2]
    )
    assert dict(weighted.collect()) == dict(zip(names, [3, 1, 2, 3, 1, 2, 3]))


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(30, [15, 5, 10, 0, 0]), (300, [20, 80, 200, 0, 0]), (9000, [20, 80, 2000, 0, 0])],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, targets):
    rows = [(0, 10, 3.0), (1, 40, 1.0), (2, 1000, 2.0), (3, 0, 5.0), (4, 70, None)]
    sources = table(spark, rows, "number int, source_size long, weight double")
    allocations = collect_sorted_rows(
        allocate_budget(sources, budget, max_epochs=2), "number", "target"
    )
    assert [target for _, target in allocations] == pytest.approx(targets)


def test_threshold_samples_match_hash_sort_and_are_nested(spark):
    rng = Random(1)
    rows = [
        (n, rng.choice(["hot"] * 5 + ["cold", None]), rng.randrange(50))
        for n in range(9000)
    ]
    sizes = table(spark, rows, SIZE_SCHEMA)
    by_source = defaultdict(list)
    for doc_id, source, size in sizes.orderBy(
        expr("xxhash64(0, doc_id) >>> 4")
    ).collect():
        by_source[source].append((doc_id, size))

    previous_copies = Counter()
    for fraction, broadcast_limit in ((0.375, "0"), (1.625, "1000")):
        targets = source_sizes(sizes).withColumn(
            "target", floor(col("source_size") * fraction)
        )
        with overriding(spark, {MAX_BROADCAST_VALUES_SETTING: broadcast_limit}):
            copy_counts = with_copy_counts(sizes, find_thresholds(sizes, targets))
        copies = Counter(
            dict(copy_counts.filter("size > 0").select("doc_id", "copies").collect())
        )
        expected = Counter()
        for docs in by_source.values():
            remaining = int(sum(size for _, size in docs) * fraction)
            for doc_id, size in docs * 2:
                if 2 * remaining < size:
                    break
                expected[doc_id] += size > 0
                remaining -= size
        assert copies == expected
        assert previous_copies <= copies
        previous_copies = copies


def test_resampling_preserves_columns_of_edge_case_rows(spark):
    rows = [
        (1, "a\x0bb c", None, "a"),
        (1, "a\x0bb c", None, "a"),
        (None, "word " * 100_000, None, None),
        (3, None, None, "empty"),
        (4, "", None, "empty"),
    ]
    docs = add_conflicting_columns(table(spark, rows), "copies", "key", "hash", "size")
    sizes = document_sizes(docs)
    assert collect_sorted_rows(sizes, "size") == [(0,), (0,), (2,), (2,), (100_000,)]
    resampled = resample_documents(docs, mix_thresholds(sizes))
    assert resampled.columns == docs.columns
    assert collect_sorted_rows(resampled, "doc_id", "copies") == [
        (None, "mine"),
        *[(1, "mine")] * 4,
    ]


def test_thresholds_from_empty_input_select_no_documents(spark):
    empty_docs = table(spark, [])
    thresholds = mix_thresholds(document_sizes(empty_docs))
    assert resample_documents(empty_docs, thresholds).count() == 0
    assert (
        resample_documents(
            table(spark, [(1, "of an unplanned source")]), thresholds
        ).count()
        == 0
    )
