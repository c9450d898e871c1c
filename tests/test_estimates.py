"""Compare sketches and graph metrics with exact results on sample and edge-case data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.compare import collect_sorted_rows, sql_rows
from tests.rows import DAY, Inbox, view
from tillhouse.definitions import definition
from tillhouse.models.networks import device_user_identity, sku_browse_rank
from tillhouse.reports import sketches
from tillhouse.reports.keywords import search_keyword_segments

PAGE_VIEWS_SQL = f"({definition('page_views')})"


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_shop, sample_data):
    return odd_shop.path if request.param == "odd" else str(sample_data / "sf0.1")


def assert_estimates(estimated: list[tuple], exact: list[tuple], columns: int) -> None:
    """Assert that rows match, with a tolerance of 5% or 2 on the last `columns` columns."""
    exact_by_key = {row[:-columns]: row[-columns:] for row in exact}
    assert Counter(row[:-columns] for row in estimated) == Counter(exact_by_key.keys())
    for row in estimated:
        assert row[-columns:] == pytest.approx(
            exact_by_key[row[:-columns]], rel=0.05, abs=2
        )


def test_visitor_estimates_are_within_tolerance_at_every_rollup_level(spark, data_dir):
    exact_sql = f"""
        SELECT CASE grouping(dt, ch, ar) WHEN 0 THEN 'day_channel_area' WHEN 1 THEN 'day_channel'
                    WHEN 3 THEN 'day' ELSE 'channel' END, dt, ch, ar, count(*), count(DISTINCT mid)
        FROM {PAGE_VIEWS_SQL} WHERE is_entry GROUP BY GROUPING SETS ((dt, ch, ar), (dt, ch), dt, ch)"""
    estimated = collect_sorted_rows(sketches.approx_visitors_rollup(spark, data_dir))
    assert_estimates(estimated, sql_rows(exact_sql, data_dir), columns=1)


def test_merged_sketches_deduplicate_devices_across_runs(spark, tmp_path):
    for day, devices in enumerate(["ab", "bc"]):
        daily_input = Inbox(spark, tmp_path / f"day-{day}")
        daily_input.add(
            page_log=[view(n, day * DAY, mid) for n, mid in enumerate(devices)]
        )
        rollup_df = sketches.approx_visitors_rollup(
            spark, daily_input.path, str(tmp_path)
        )
    assert collect_sorted_rows(
        rollup_df.filter("level = 'channel'"), "entry_ct", "device_ct"
    ) == [(4, 3)]


def test_sku_audience_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT sku, count(shown), count(clicked), count(DISTINCT shown), count(DISTINCT clicked)
        FROM (SELECT clicked_sku AS sku, NULL AS shown, mid AS clicked FROM {PAGE_VIEWS_SQL}
              UNION ALL
              SELECT d.item::BIGINT, mid, NULL FROM (SELECT mid, unnest(displays) AS d FROM {PAGE_VIEWS_SQL})
              WHERE d.item_type = 'sku_id' AND regexp_full_match(d.item, '[0-9]{{1,18}}'))
        WHERE sku IS NOT NULL GROUP BY sku"""
    estimated = collect_sorted_rows(sketches.approx_sku_audience(spark, data_dir))
    assert_estimates(estimated, sql_rows(exact_sql, data_dir), columns=2)
    assert all(
        (row[1] == 0, row[2] == 0) == (row[3] == 0, row[4] == 0) for row in estimated
    )


def test_dwell_percentiles_have_bounded_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT dt, page.page_id, list_sort(list(page.during_time)) FROM {PAGE_VIEWS_SQL}
        WHERE page.during_time >= 0 GROUP BY ALL"""
    dwell_times = {
        (dt, page_id): values for dt, page_id, values in sql_rows(exact_sql, data_dir)
    }
    estimated = collect_sorted_rows(sketches.approx_dwell_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimated} == {
        key: len(v) for key, v in dwell_times.items()
    }
    for dt, page_id, size, *quantiles in estimated:
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                bisect_left(dwell_times[dt, page_id], value)
                <= (fraction + 0.005) * size + 1
            )
            assert (
                bisect_right(dwell_times[dt, page_id], value)
                >= (fraction - 0.005) * size - 1
            )


def test_top_searches_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, inbox
):
    expected = {"green tea": 9000, "é": 130}
    searches = ["GREEN　 tea "] * 9000 + ["é"] * 130 + ["seldom"] * 55 + [" ", ""]
    searches += [f"once {n}" for n in range(50_000)]
    np.random.default_rng(0).shuffle(searches)
    inbox.add(page_log=[view(n, 0, search=text) for n, text in enumerate(searches)])
    actual = collect_sorted_rows(sketches.approx_top_searches(spark, inbox.path))
    assert {total for *_, total in actual} == {len(searches) - 2}
    assert {row[0]: row[1] for row in actual} == pytest.approx(
        expected, abs=0.001 * len(searches)
    )


def test_chinese_searches_are_segmented_with_learned_or_custom_dictionary(
    spark, inbox, tmp_path
):
    searches = ["绿茶", "绿茶 茶杯", "茶杯", "绿茶茶杯XL", ""]
    inbox.add(page_log=[view(n, 0, search=text) for n, text in enumerate(searches)])
    learned_df = search_keyword_segments(spark, inbox.path)
    assert dict(collect_sorted_rows(learned_df, "keyword", "ct")) == {
        "绿茶": 3,
        "茶杯": 3,
        "xl": 1,
    }
    (tmp_path / "words.txt").write_text("茶\n", encoding="utf-8")
    custom_df = search_keyword_segments(spark, inbox.path, str(tmp_path / "words.txt"))
    assert dict(collect_sorted_rows(custom_df, "keyword", "ct")) == {
        "绿": 3,
        "茶": 6,
        "杯": 3,
        "xl": 1,
    }


def test_identity_resolution_is_transitive_and_excludes_public_devices(spark, inbox):
    edges = [("a", 9), ("a", 4), ("b", 4), ("b", 7), ("c", 7), ("c", 2), ("c", 2)]
    edges += [("C", 5), ("", 5)]
    edges += [("public", uid) for uid in range(11)] + [
        (None, 2),
        (None, 5),
        ("d", None),
    ]
    edges += [("family", uid) for uid in range(20, 30)]
    inbox.add(
        page_log=[
            {"seq": n, "mid": mid, "uid": uid} for n, (mid, uid) in enumerate(edges)
        ]
    )
    expected = [(uid, 2, 4, 3) for uid in (2, 4, 7, 9)] + [(5, 5, 1, 2)]
    expected += [(uid, 20, 10, 1) for uid in range(20, 30)]
    assert collect_sorted_rows(device_user_identity(spark, inbox.path)) == sorted(
        expected
    )


def test_browse_rank_matches_page_rank_of_sku_transitions(spark, odd_shop):
    clicks = sql_rows(
        f"SELECT mid, ts, clicked_sku AS sku FROM {PAGE_VIEWS_SQL} WHERE sku NOT NULL ORDER BY mid, ts, seq",
        odd_shop.path,
    )
    click_counts = Counter(sku for *_, sku in clicks)
    sku_index = {sku: n for n, sku in enumerate(sorted(click_counts))}
    weights = np.zeros((len(sku_index), len(sku_index)))
    for (mid, ts, sku), (next_mid, next_ts, next_sku) in pairwise(clicks):
        if mid == next_mid and sku != next_sku and next_ts - ts <= 1_800_000:
            weights[sku_index[sku], sku_index[next_sku]] += 1
    weights[weights.sum(axis=1) == 0] = 1

    ranked = collect_sorted_rows(sku_browse_rank(spark, odd_shop.path))
    assert [row[:2] for row in ranked] == sorted(click_counts.items())
    scores = np.array([row[2] for row in ranked])
    inflow = scores / weights.sum(axis=1) @ weights
    assert scores == pytest.approx(0.15 / len(sku_index) + 0.85 * inflow, rel=1e-7)


@pytest.mark.parametrize(
    "query",
    [
        sketches.approx_top_searches,
        search_keyword_segments,
        device_user_identity,
        sku_browse_rank,
    ],
)
def test_empty_input_returns_no_rows(spark, inbox, query):
    assert query(spark, inbox.path).collect() == []
