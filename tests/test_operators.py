"""Compare the generic operators with brute-force reference implementations."""

from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from tests.compare import collect_sorted_rows
from tillhouse.functions.event_time import with_event_time
from tillhouse.operators import ordered
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.graphs import connected_components, page_rank
from tillhouse.operators.intervals import interval_join
from tillhouse.operators.joins import lookup
from tillhouse.operators.pairs import count_frequent_pairs
from tillhouse.operators.salting import SaltingSpec, salt_join_sides
from tillhouse.operators.segmentation import learn_dictionary, segment
from tillhouse.session import MIN_PIECE_ROWS_SETTING, overriding


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("min_piece_rows", ["3", "1000000"])
@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scan_matches_reference_with_and_without_splitting(
    spark, keys, min_piece_rows
):
    rng = Random(1)
    # Most hot-key rows also share a timestamp, and values are sparse enough to carry across chunks.
    rows = [
        (
            rng.choice(["hot", "hot", None, str(n % 40)]),
            rng.choice([5, 5, n % 9]),
            n,
            value,
        )
        for n in range(600)
        for value in [rng.randrange(100) if rng.random() < 0.03 else None]
    ]
    value_col = col("value")
    with overriding(spark, {MIN_PIECE_ROWS_SETTING: min_piece_rows}):
        scanned_df = ordered.scan_in_order(
            spark.createDataFrame(rows, "key string, ts int, seq bigint, value bigint"),
            keys,
            ["ts", "seq"],
            last=ordered.last_before(value_col),
            next=ordered.first_after(value_col),
            high=ordered.max_before(value_col),
            total=ordered.sum_before(value_col),
        )

    expected = []
    for key, ts, seq, _ in rows:
        group_rows = sorted(
            r[1:] for r in rows if r[3] is not None and (not keys or r[0] == key)
        )
        before = [v for *sort_key, v in group_rows if sort_key < [ts, seq]]
        after = [v for *sort_key, v in group_rows if sort_key > [ts, seq]]
        last, maximum, total = (
            (before[-1], max(before), sum(before)) if before else (None,) * 3
        )
        expected.append((seq, last, after[0] if after else None, maximum, total))
    assert (
        collect_sorted_rows(scanned_df, "seq", "last", "next", "high", "total")
        == expected
    )


def test_ordered_scan_distributes_hot_key_across_tasks(spark):
    skewed_df = spark.range(40_000).select(
        when(col("id") % 2 == 0, -1).otherwise(col("id")).alias("key"),
        lit(0).alias("ts"),
        "id",
    )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scanned_df = ordered.scan_in_order(
            skewed_df, ["key"], ["ts", "id"], last=ordered.last_before(col("id"))
        )
        hot_key_df = scanned_df.withColumn("task", spark_partition_id()).filter(
            "last IS NOT NULL"
        )
        rows_per_task = [
            count
            for _, count in collect_sorted_rows(hot_key_df.groupBy("task").count())
        ]
    assert sum(rows_per_task) == 19_999
    assert max(rows_per_task) < 8000


@pytest.mark.parametrize("pick", [ordered.last_before, ordered.first_after])
def test_as_of_join_picks_the_nearest_event(spark, pick):
    rng = Random(2)
    probes, events = (
        [(rng.choice([1, 1, 2, 3, None]), rng.randrange(30), n) for n in range(size)]
        for size in (150, 40)
    )
    schema = "key int, event_ms bigint, id bigint"
    dfs = [spark.createDataFrame(rows, schema) for rows in (probes, events)]
    joined_df = as_of_join(*dfs, ["key"], row_id="id", event_id="id", pick=pick)

    def find_nearest(key, ts):
        candidates = sorted(
            (t, n) for k, t, n in events if key is not None and k == key
        )
        if pick is ordered.last_before:
            return next((n for t, n in reversed(candidates) if t <= ts), None)
        return next((n for t, n in candidates if t >= ts), None)

    assert collect_sorted_rows(joined_df, "id", "match.id") == [
        (n, find_nearest(key, ts)) for key, ts, n in probes
    ]


@pytest.mark.parametrize(
    ("how", "saltings"),
    [
        ("inner", (SaltingSpec(), SaltingSpec())),
        ("inner", (SaltingSpec(hot=[(1, 4)]), SaltingSpec(usual=3))),
        ("left", (SaltingSpec(usual=2), SaltingSpec())),
    ],
)
def test_interval_join_includes_both_bounds_across_buckets(spark, how, saltings):
    rng = Random(3)
    left_rows, right_rows = (
        [(rng.choice([1, 2, None]), rng.randrange(-100, 100), n) for n in range(150)]
        for _ in "lr"
    )
    left_df = with_event_time(
        spark.createDataFrame(left_rows, "key int, event_ms bigint, l int")
    )
    right_df = with_event_time(
        spark.createDataFrame(right_rows, "key int, event_ms bigint, r int")
    )
    bounds = timedelta(milliseconds=-1), timedelta(milliseconds=2)
    joined_df = interval_join(
        *salt_join_sides(left_df, right_df, "key", saltings), *bounds, how
    )

    expected = []
    for key, ts, n in left_rows:
        matches = [
            r
            for k, t, r in right_rows
            if key is not None and k == key and -1 <= t - ts <= 2
        ]
        expected += [(n, r) for r in matches or ([None] if how == "left" else [])]
    assert collect_sorted_rows(joined_df, "l", "r") == expected


def test_measured_salting_includes_only_hot_keys(spark):
    keys = (
        [(7,)] * 500 + [(8,)] * 150 + [(None,)] * 500 + [(n,) for n in range(10, 200)]
    )
    with overriding(spark, {MIN_PIECE_ROWS_SETTING: "100"}):
        assert SaltingSpec.measure(
            spark.createDataFrame(keys, "key bigint"), "key"
        ).hot == [(7, 5)]


def test_lookup_uses_skew_join_when_dimension_is_too_large_to_broadcast(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    fact_df = spark.range(40_000, numPartitions=8).select(
        key, F.hash("id").alias("payload")
    )
    dimension_df = (
        spark.range(80_000).groupBy((col("id") % 40_000).alias("key")).count()
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with overriding(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(lookup(fact_df, dimension_df, "key"))


def test_count_frequent_pairs_handles_baskets_of_any_size(spark):
    rng = Random(4)
    baskets = [rng.sample(range(25), rng.randint(1, 6)) for _ in range(80)]
    baskets += [
        list(range(700)),
        list(range(400, 1000)),
        [2000, 2001],
        [2000, 2001],
        [3000, 3001],
    ]
    basket_items = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    item_counts = Counter(item for _, item in basket_items)
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in sorted(pair_counts.items())
        if n >= 2
    ]
    df = spark.createDataFrame(basket_items, "basket bigint, item bigint")
    assert collect_sorted_rows(count_frequent_pairs(df)) == expected


def test_count_frequent_pairs_avoids_pair_explosion_on_large_basket(spark):
    large_basket_df = spark.range(300_000).select(
        lit(-1).alias("basket"), col("id").alias("item")
    )
    two_item_baskets_df = spark.range(300_000).select(floor(col("id") / 2), "id")
    assert (
        count_frequent_pairs(large_basket_df.union(two_item_baskets_df)).count()
        == 150_000
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = Random(5).sample(range(1000), 120)
    components = [chain, list(range(2000, 2100)), [-5, -6]]
    edges = [*pairwise(chain), *((2050, n) for n in components[1]), (-5, -6), (-6, -5)]
    labels_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    actual_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert [nodes for (nodes,) in collect_sorted_rows(actual_df, "nodes")] == sorted(
        map(sorted, components)
    )


def test_page_rank_matches_exact_solution(spark):
    # Nodes 3 and 4 form a rank sink, 5 is a dangling node and 6 is isolated.
    edges = [
        (0, 1, 3),
        (0, 2, 1),
        (1, 2, 1),
        (2, 0, 1),
        (2, 3, 1),
        (3, 4, 1),
        (4, 3, 2),
        (1, 5, 1),
    ]
    num_nodes = 7
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )

    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    scores = collect_sorted_rows(
        page_rank(spark.range(num_nodes).toDF("node"), edges_df)
    )
    assert [score for _, score in scores] == pytest.approx(exact, rel=1e-7)


def test_segmentation_uses_longest_match_and_preserves_all_text(spark):
    dictionary_df = spark.createDataFrame(
        [("绿茶",), ("绿茶粉",), ("茶杯",), ("",)], "word string"
    )
    expected = {
        "绿茶粉茶杯": ["绿茶粉", "茶杯"],
        "好喝绿茶杯": ["好喝", "绿茶", "杯"],
        "茶杯" * 800: ["茶杯"] * 800,
    }
    runs_df = spark.createDataFrame(
        [(run,) for run in [*expected, "tea", "好喝"]], "run string"
    )
    assert dict(segment(runs_df, dictionary_df).collect()) == expected


def test_learned_dictionary_excludes_rare_and_compound_terms(spark):
    counts = [
        ("绿茶", 1),
        ("绿茶", 1),
        ("茶杯", 5),
        ("绿茶茶杯", 9),
        ("乌龙茶叶", 2),
        ("红茶", 1),
        ("tea", 9),
    ]
    dictionary_df = learn_dictionary(
        spark.createDataFrame(counts, "run string, ct bigint")
    )
    assert {word for (word,) in collect_sorted_rows(dictionary_df)} == {
        "绿茶",
        "茶杯",
        "乌龙茶叶",
    }


def test_learned_dictionary_keeps_long_word_containing_shorter_word(spark):
    runs_df = spark.createDataFrame(
        [("绿茶", 2), ("龙井绿茶叶", 2), ("好龙井绿茶叶", 1)], "run string, ct int"
    )
    segments = dict(segment(runs_df, learn_dictionary(runs_df)).collect())
    assert segments["好龙井绿茶叶"] == ["好", "龙井绿茶叶"]
