"""Demand forecasting per SKU."""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from tillhouse.functions.measures import total
from tillhouse.functions.values import parse_day
from tillhouse.models import DEFAULT_CUTOFF
from tillhouse.operators.columns import filter_not_null, with_non_null_column
from tillhouse.plans.orders import deduplicate_by_id
from tillhouse.sources.shop import Shop
from tillhouse.storage.scratch import materialize

_HALF_LIFE_DAYS = 14
_TREND_DAMPING = 0.8
_WEEK = timedelta(weeks=1)


def sku_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_days: int = 3,
) -> DataFrame:
    """Return forecast and actual units ordered per SKU over the horizon starting at ``cutoff``.

    Per-SKU sales are too sparse to estimate weekly seasonality, so the forecast is top-down: total
    demand is forecast from weekday and trend, then allocated by recency-weighted sales share.
    """
    order_lines = filter_not_null(
        Shop.open(spark, data_dir).order_detail.read(), "sku_id"
    )
    order_lines = with_non_null_column(
        order_lines.filter(col("sku_num") > 0), "dt", parse_day(col("create_time"))
    )
    sales = materialize(
        deduplicate_by_id(order_lines, "detail_id")
        .groupBy("sku_id", "dt")
        .agg(F.sum("sku_num").alias("units"))
    )
    day, units = col("dt"), col("units")
    # Safe to collect: one row per day, and valid timestamps span only 130 years.
    history = dict(
        sales.filter(day < cutoff).groupBy("dt").agg(F.sum("units")).collect()
    )
    last_day = max(history, default=cutoff)
    weighted_units = {
        d: history[d] * weight
        for d, weight in _compute_recency_weights(history).items()
    }

    horizon = [cutoff + timedelta(days=n) for n in range(horizon_days)]
    total_forecast = sum(_forecast_units(history, target_day) for target_day in horizon)
    scale = total_forecast / sum(weighted_units.values()) if history else 0.0
    weight = F.pow(0.5, datediff(lit(last_day), day) / _HALF_LIFE_DAYS)
    forecast = sales.groupBy("sku_id").agg(
        F.sum(when(day < cutoff, units)).alias("train_units"),
        total(when(day.isin(horizon), units)).alias("actual_units"),
        F.round(scale * F.sum(when(day < cutoff, units * weight)), 6).alias(
            "forecast_units"
        ),
    )
    return filter_not_null(forecast, "train_units")


def _compute_recency_weights(history: dict[date, int]) -> dict[date, float]:
    """Return an exponentially decaying weight per day, with the latest day weighted 1."""
    last_day = max(history, default=None)
    return {day: 0.5 ** ((last_day - day).days / _HALF_LIFE_DAYS) for day in history}


def _forecast_units(history: dict[date, int], target_day: date) -> float:
    """Forecast a day's units as the recency-weighted mean for the same weekday.

    Each historical day is first adjusted by a damped weekly growth trend. The overall daily mean
    is included as one extra observation.
    """
    if not history:
        return 0.0
    weights = _compute_recency_weights(history)
    growth = _estimate_weekly_growth(history, weights)
    trend_adjusted = {
        day: units
        * growth
        ** ((1 - _TREND_DAMPING ** ((target_day - day) / _WEEK)) / (1 - _TREND_DAMPING))
        for day, units in history.items()
    }
    daily_mean = fmean(trend_adjusted.values(), weights.values())
    same_weekdays = [day for day in history if day.weekday() == target_day.weekday()]
    return fmean(
        [daily_mean, *map(trend_adjusted.get, same_weekdays)],
        [1, *map(weights.get, same_weekdays)],
    )


def _estimate_weekly_growth(
    history: dict[date, int], weights: dict[date, float]
) -> float:
    """Estimate the weighted week-over-week growth factor from pairs of days one week apart."""
    paired_days = [day for day in history if day - _WEEK in history]
    prior_units = sum(weights[day] * history[day - _WEEK] for day in paired_days)
    return (
        sum(weights[day] * history[day] for day in paired_days) / prior_units
        if prior_units
        else 1.0
    )
