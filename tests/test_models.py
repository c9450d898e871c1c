"""Evaluate models against simple baselines on held-out days and check edge-case handling."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.compare import collect_sorted_rows, run_sql, sql_rows
from tests.rows import DAY, header, line, view
from tillhouse.definitions import definition
from tillhouse.models import DEFAULT_CUTOFF
from tillhouse.models.demand import sku_demand_forecast
from tillhouse.models.predictions import bounce_prediction, order_payment_prediction
from tillhouse.models.recommendations import sku_recommendations
from tillhouse.models.segments import buyer_segments

# SQL for each classifier's examples: id, date, label and the baseline's feature (`trait`).
EXAMPLES = {
    bounce_prediction: f"""
        SELECT seq AS id, dt, reason NOT NULL AS label, coalesce(ch, '?') AS trait
        FROM ({definition("judged_views")}) WHERE is_entry""",
    order_payment_prediction: f"""
        SELECT DISTINCT o.id, try_cast(o.create_time AS DATE) AS dt,
               o.id NOT IN (SELECT order_id FROM ({definition("unpaid_order_stream")})) AS label,
               coalesce(u.user_level, '?') AS trait
        FROM order_info o LEFT JOIN dim_user_info u ON u.id = o.user_id
        WHERE o.id NOT IN (SELECT id FROM ({definition("order_join_misses")})
                           WHERE source_table = 'order_info' AND reason = 'bad_time')""",
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, sample_data):
    return str(sample_data / request.param)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def predictions(spark, model, data_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Check the model's output labels and return the training set and scored held-out set."""
    examples = run_sql(EXAMPLES[model], data_dir).to_pandas().sort_values("id")
    is_training = examples.dt < DEFAULT_CUTOFF
    training = examples[is_training]
    held_out = examples[~is_training]
    scored = collect_sorted_rows(model(spark, data_dir))
    assert [row[:2] for row in scored] == list(
        zip(held_out.id, held_out.label, strict=True)
    )
    return training, held_out.assign(probability=[row[2] for row in scored])


@pytest.mark.parametrize("model", EXAMPLES)
def test_classifiers_outperform_single_feature_baseline(spark, model, data_dir):
    training, scored = predictions(spark, model, data_dir)
    positive_rates = training.groupby("trait").label.mean()
    baseline = scored.trait.map(positive_rates).fillna(training.label.mean())
    gain = area_under_roc(scored.label, scored.probability) - area_under_roc(
        scored.label, baseline
    )
    assert gain >= 0.01
    assert scored.probability.mean() == pytest.approx(scored.label.mean(), abs=0.08)


@pytest.mark.parametrize("model", EXAMPLES)
def test_classifiers_score_edge_case_rows(spark, model, odd_shop):
    _, scored = predictions(spark, model, odd_shop.path)
    assert len(scored) > 0
    assert scored.probability.between(0, 1).all()


def test_classifier_without_training_data_is_saved_and_predicts_50_percent(
    spark, inbox, tmp_path
):
    inbox.add(page_log=[view(1, 20 * DAY)])
    assert collect_sorted_rows(bounce_prediction(spark, inbox.path, str(tmp_path))) == [
        (1, True, 0.5)
    ]
    assert (tmp_path / "bounce_model" / "00001" / "metadata").is_dir()


def clicked_skus(data_dir) -> tuple[dict[int, set], dict[int, set]]:
    """Return each user's clicked SKUs, split into before the cutoff and on or after it."""
    training = defaultdict(set)
    held_out = defaultdict(set)
    clicks_sql = f"SELECT uid, clicked_sku, dt FROM ({definition('page_views')})"
    clicks_sql += " WHERE uid NOT NULL AND clicked_sku NOT NULL"
    for uid, sku, day in sql_rows(clicks_sql, data_dir):
        (training if day < DEFAULT_CUTOFF else held_out)[uid].add(sku)
    return training, held_out


def recommended_skus(spark, data_dir, seen_by_user) -> dict[int, set]:
    """Return each user's recommended SKUs, checking that they are complete, unseen and ranked."""
    recs_by_user = defaultdict(list)
    for uid, *rec in collect_sorted_rows(sku_recommendations(spark, data_dir)):
        recs_by_user[uid].append(rec)
    candidates = set().union(*seen_by_user.values())
    assert recs_by_user.keys() <= seen_by_user.keys()
    for uid, seen in seen_by_user.items():
        ranks, skus, scores = ([rec[n] for rec in recs_by_user[uid]] for n in range(3))
        assert ranks == list(range(1, min(10, len(candidates - seen)) + 1))
        assert len(set(skus) & (candidates - seen)) == len(skus)
        assert scores == sorted(scores, reverse=True)
    return {uid: {rec[1] for rec in recs} for uid, recs in recs_by_user.items()}


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    training, held_out = clicked_skus(data_dir)
    user_counts = Counter(sku for skus in training.values() for sku in skus)
    ranked = sorted(user_counts, key=lambda sku: (-user_counts[sku], sku))
    baseline = {
        uid: set([s for s in ranked if s not in seen][:10])
        for uid, seen in training.items()
    }

    def count_hits(recs_by_user):
        return sum(len(skus & held_out[uid]) for uid, skus in recs_by_user.items())

    assert count_hits(recommended_skus(spark, data_dir, training)) > 1.2 * count_hits(
        baseline
    )


def test_recommendation_lists_are_full_unless_candidates_are_exhausted(spark, odd_shop):
    recs_by_user = recommended_skus(
        spark, odd_shop.path, clicked_skus(odd_shop.path)[0]
    )
    assert any(recs_by_user.values())


def test_buyer_segments_are_compact_and_ordered_by_spend(spark, data_dir):
    buyers = buyer_segments(spark, data_dir).toArrow().to_pandas()
    features = np.log1p(buyers[["order_ct", "amount", "recency_days"]].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.amount.is_monotonic_increasing
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert (
        distances[buyers.index, buyers.segment].sum()
        <= 0.4 * (features**2).to_numpy().sum()
    )


def test_buyers_with_identical_features_share_a_segment(spark, inbox):
    order = header(1, 0, user_id=1, total_amount=Decimal(-5))
    other_orders = [
        header(2, 0, user_id=2),
        header(3, 2 * DAY, user_id=3, total_amount=Decimal(9)),
    ]
    invalid_orders = [
        header(4, 9 * DAY),
        {"id": 5, "user_id": 1, "create_time": "soon"},
    ]
    inbox.add(order_info=[order, order, *other_orders, *invalid_orders])
    expected = [(1, 1, 0, 2, 0), (2, 1, 0, 2, 0), (3, 1, 9, 0, 1)]
    assert collect_sorted_rows(buyer_segments(spark, inbox.path)) == expected


def test_demand_forecast_error_is_comparable_to_daily_average_baseline(spark, data_dir):
    skus = sku_demand_forecast(spark, data_dir).toArrow().to_pandas()
    training_days = (DEFAULT_CUTOFF - date(2024, 2, 19)).days
    baseline_mae = (
        (skus.train_units * 3 / training_days - skus.actual_units).abs().mean()
    )
    assert (skus.forecast_units - skus.actual_units).abs().mean() <= 1.05 * baseline_mae
    assert skus.forecast_units.sum() == pytest.approx(skus.actual_units.sum(), rel=0.35)


def test_demand_forecast_has_no_leakage_from_forecast_period(spark, inbox):
    history = [line(day, day, day * DAY, sku_num=2) for day in range(10)]
    inbox.add(
        order_detail=[
            *history,
            history[0],
            line(20, 1, 0, sku_num=-1),
            line(21, 1, 0, None),
        ]
    )
    assert collect_sorted_rows(sku_demand_forecast(spark, inbox.path)) == [
        (1, 20, 0, 6.0)
    ]
    inbox.add(order_detail=[line(30, 1, 12 * DAY, sku_num=50), line(31, 1, 13 * DAY)])
    assert collect_sorted_rows(sku_demand_forecast(spark, inbox.path)) == [
        (1, 20, 50, 6.0)
    ]


def test_recommendations_use_sixth_history_sku_and_lowest_ranked_neighbor(spark, inbox):
    histories = {
        1: [1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6],
        2: [6, 7],
        3: [*range(100, 140), *[99] * 9],
    }
    histories |= {uid: [99, uid] for uid in range(100, 141)} | {200: [50], 201: [50]}
    clicks = [(uid, sku) for uid, skus in histories.items() for sku in skus]
    inbox.add(
        page_log=[view(n, n, sku=sku, uid=uid) for n, (uid, sku) in enumerate(clicks)]
    )
    recs = collect_sorted_rows(
        sku_recommendations(spark, inbox.path, top=2).where("uid IN (1, 3)")
    )
    assert [row[:3] for row in recs] == [(1, 1, 99), (1, 2, 7), (3, 1, 140), (3, 2, 6)]


def test_demand_forecast_uses_full_history(spark, inbox):
    inbox.add(order_detail=[line(n, 1, (9 - n) * DAY, sku_num=2) for n in range(28)])
    assert collect_sorted_rows(
        sku_demand_forecast(spark, inbox.path), "forecast_units"
    ) == [(6.0,)]
    inbox.add(order_detail=[line(28, 1, (9 - 28) * DAY, sku_num=5)])
    assert collect_sorted_rows(
        sku_demand_forecast(spark, inbox.path), "forecast_units"
    ) != [(6.0,)]
