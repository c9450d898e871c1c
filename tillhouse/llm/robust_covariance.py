"""Minimum covariance determinant estimates for many groups at once, in built-in functions only.

Starting from the medians, concentration steps (Rousseeuw and Van Driessen, 1999) replace each
group's estimate by the mean and covariance of its closest points until the determinant stops
falling. The identity is added to each covariance (Boudt and others, 2020), so that a coordinate
that is constant in most points does not make all others infinitely far. Coordinates are therefore
expected in units of the least spread that matters.

A step sums moments by group and narrow band of distance before the shuffle. No group is sorted or
gathered, however large it is.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    expr,
    floor,
    least,
    lit,
    log,
    log2,
    median,
    struct,
    transform,
    when,
)

from tillhouse.session import fits_broadcast
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import materialize

_BANDS_PER_DOUBLING = 8
_TOLERANCE = 0.01
_MAX_STEPS = 30
_REWEIGHTED_SHARE = 0.975
_MAX_BROADCAST_BYTES = 16 << 20


def fit_robust_covariance(
    points: DataFrame, coordinates: Sequence[str], support: float, work: Location
) -> DataFrame:
    """Return ``center`` and ``precision`` (the inverse covariance, by rows) for each ``group``.

    The estimate rests on the share ``support`` of a group's points, so the others may be anything.
    It is finally taken again over all points that it does not find suspicious. Steps are stored
    below ``work``.
    """
    size = len(coordinates)
    # Medians of coarse values need memory for a few distinct values only.
    medians = array(*(median(F.round(name, 1)) for name in coordinates))
    identity = lit([float(i == j) for i, j in product(range(size), repeat=2)])
    start = points.groupBy("group").agg(medians.alias("center"))
    start = start.withColumns({"precision": identity, "log_determinant": lit(math.inf)})
    estimates = materialize(start, work)
    for _ in range(_MAX_STEPS):
        measured = with_mahalanobis_distance(points, estimates, coordinates)
        closest = _trimmed_moments(measured, coordinates, support)
        estimates = materialize(_estimate_from_moments(closest, size, support), work)
        if estimates.filter(
            col("earlier") - col("log_determinant") > _TOLERANCE
        ).isEmpty():
            break
    cutoff = chi_square_quantile(_REWEIGHTED_SHARE, size)
    # Many outliers leave the first estimate too wide, and one reweighting does not undo all of it.
    for _ in range(2):
        measured = with_mahalanobis_distance(points, estimates, coordinates)
        regular = measured.filter(col("squared_distance") <= cutoff)
        moments = regular.groupBy("group").agg(*_moments(coordinates))
        estimates = materialize(
            _estimate_from_moments(moments, size, _REWEIGHTED_SHARE), work
        )
    return estimates


def with_mahalanobis_distance(
    points: DataFrame, estimates: DataFrame, coordinates: Sequence[str]
) -> DataFrame:
    """Add the ``squared_distance`` of Mahalanobis; null if the point's group has no estimate."""
    known = estimates.select("group", "center", "precision", "log_determinant")
    if fits_broadcast(estimates, _MAX_BROADCAST_BYTES):
        known = broadcast(known)
    gaps = [f"({name} - center[{at}])" for at, name in enumerate(coordinates)]
    terms = (
        f"{1 + (i != j)} * precision[{i * len(gaps) + j}] * {gaps[i]} * {gaps[j]}"
        for i, j in _upper_triangle_indices(len(gaps))
    )
    joined = points.join(known, "group", "left")
    return joined.withColumn("squared_distance", expr(" + ".join(terms)))


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the squared distance that this share of normally distributed points stays under."""
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        reached = _chi_square_cdf(middle, degrees) >= probability
        low, high = (low, middle) if reached else (middle, high)
    return high


def _chi_square_cdf(value: float, degrees: int) -> float:
    half = value / 2
    powers = (degrees / 2 + step for step in range(500))
    return sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def _moments(coordinates: Sequence[str]) -> list[Column]:
    sums = [f"sum({name}) AS sum_{at}" for at, name in enumerate(coordinates)]
    products = [
        f"sum({coordinates[i]} * {coordinates[j]}) AS sum_{i}_{j}"
        for i, j in _upper_triangle_indices(len(coordinates))
    ]
    return list(map(expr, ["count(*) AS n", *sums, *products]))


def _trimmed_moments(
    measured: DataFrame, coordinates: Sequence[str], support: float
) -> DataFrame:
    """Sum the moments of each group's closest points. The band at the border counts in part."""
    band = floor(log2(col("squared_distance") + 0.01) * _BANDS_PER_DOUBLING).alias(
        "band"
    )
    keys = ["group", col("log_determinant").alias("earlier"), band]
    bands = measured.groupBy(*keys).agg(*_moments(coordinates))
    group = Window.partitionBy("group")
    closer = F.sum("n").over(group.orderBy("band")) - col("n")
    share = least(lit(1.0), (support * F.sum("n").over(group) - closer) / col("n"))
    weighted = (
        expr(f"sum(share * {name}) AS {name}") for name in bands.columns[len(keys) :]
    )
    inner = bands.withColumn("share", share).filter("share > 0")
    return inner.groupBy("group", "earlier").agg(*weighted)


def _estimate_from_moments(moments: DataFrame, size: int, share: float) -> DataFrame:
    # The central share of normally distributed points has this much less variance than all.
    consistency = share / _chi_square_cdf(chi_square_quantile(share, size), size + 2)
    entries = (
        f"{consistency}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n"
        f" + {int(i == j)}"
        for i, j in product(range(size), repeat=2)
    )
    center = array(*(col(f"sum_{at}") / col("n") for at in range(size)))
    inverted = _invert_matrix(expr(f"array({', '.join(entries)})"), size)
    kept = [name for name in ("group", "earlier") if name in moments.columns]
    solved = moments.select(*kept, center.alias("center"), inverted.alias("inverted"))
    return solved.select(*kept, "center", "inverted.*")


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan steps. The pivots give its determinant."""

    def eliminate(state: Column, k: Column) -> Column:
        cells = state["precision"]
        pivot = cells[k * size + k]

        def updated(cell: Column, at: Column) -> Column:
            i, j = (at / size).cast("int"), at % size
            return (
                when((i == k) & (j == k), 1 / pivot)
                .when(i == k, cell / pivot)
                .when(j == k, -cell / pivot)
                .otherwise(cell - cells[i * size + k] * cells[k * size + j] / pivot)
            )

        return as_state(
            transform(cells, updated), state["log_determinant"] + log(pivot)
        )

    def as_state(cells: Column, log_determinant: Column) -> Column:
        return struct(
            cells.alias("precision"), log_determinant.alias("log_determinant")
        )

    return aggregate(lit(list(range(size))), as_state(matrix, lit(0.0)), eliminate)
