"""Minimum covariance determinant (MCD) estimates for any number of groups, in plain DataFrame operations.

The estimate is the mean and covariance of the fraction of a group's points whose covariance has the
smallest determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): keep the points
nearest to the previous estimate, then refit. Each step is one aggregation. Moments are summed in narrow
distance bins and the nearest bins are combined, so a group's points are never sorted or collected.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from viewtide.operators.rows import dedupe_first
from viewtide.operators.skew import coalesce_for_sketch, join_dimension
from viewtide.sources.scratch import release_staged, stage, stage_with_metrics

_BINS_PER_LOG_UNIT = 64
_NORMAL_IQR = 1.349


def fit_robust_covariance(
    points: DataFrame,
    scale_floors: Sequence[float],
    support: float = 0.75,
    settled: float = 0.02,
) -> DataFrame:
    """Return ``n_points`` and the robust ``centre`` and ``precision`` matrix for each ``group`` of ``point`` vectors.

    ``support`` is the fraction of points used in the estimate. Each coordinate's variance is regularised by
    adding the square of its scale floor, which keeps the precision defined when most points are identical. The
    fit is initialised from both the means and the medians, and the result with the lower determinant is kept.
    Iteration stops when no log-determinant improves on its minimum so far by more than the tolerance
    ``settled``. The floors guarantee termination.
    """
    n_dims = len(scale_floors)
    infinity = lit(math.inf)
    fits = stage(
        _invert_covariance(_starts(points, n_dims), scale_floors).withColumns(
            {"log_det": infinity, "best": infinity}
        )
    )
    while True:
        refits = _invert_covariance(
            _run_concentration_step(
                join_dimension(points, fits, ["group"]), n_dims, support
            ),
            scale_floors,
        )
        refits, metrics = stage_with_metrics(
            refits, unsettled=count_if(col("best") - col("log_det") > settled)
        )
        release_staged(fits)
        fits = refits
        if not metrics["unsettled"]:
            return dedupe_first(fits, ["group"], ["log_det", "start"]).drop(
                "start", "best", "log_det"
            )


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``centre`` under ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * n_dims + j}] * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.abs(expr(" + ".join(terms)))


def chi_squared_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Approximate the chi-squared quantile: the squared distance covering that fraction of normally distributed points."""
    return (
        degrees_of_freedom
        * _wilson_hilferty_distribution(degrees_of_freedom).inv_cdf(probability) ** 3
    )


def _wilson_hilferty_distribution(degrees_of_freedom: int) -> NormalDist:
    """Return the normal approximation to the cube root of a reduced chi-squared variable (Wilson and Hilferty, 1931)."""
    return NormalDist(
        1 - 2 / (9 * degrees_of_freedom), (2 / (9 * degrees_of_freedom)) ** 0.5
    )


def _starts(points: DataFrame, n_dims: int) -> DataFrame:
    def build_initial_fit(centre_sql: str, scale_sql: str) -> Column:
        axes = range(n_dims)
        covariance = (
            expr(f"pow({scale_sql.format(i)}, 2)" if i == j else "0D")
            for i, j in product(axes, axes)
        )
        centres = (expr(centre_sql.format(i)) for i in axes)
        return struct(
            array(*centres).alias("centre"), array(*covariance).alias("covariance")
        )

    quartiles = "percentile_approx(point[{0}], array(0.25, 0.5, 0.75), 1000)"
    mean_fit = build_initial_fit("avg(point[{0}])", "stddev_pop(point[{0}])")
    median_fit = build_initial_fit(
        f"{quartiles}[1]", f"({quartiles}[2] - {quartiles}[0]) / {_NORMAL_IQR}"
    )
    initial_fits = (
        coalesce_for_sketch(points)
        .groupBy("group")
        .agg(array(mean_fit, median_fit).alias("starts"))
    )
    return initial_fits.select(
        "group", posexplode("starts").alias("start", "fit")
    ).select("group", "start", "fit.*")


def _run_concentration_step(
    points_with_fits: DataFrame, n_dims: int, support: float
) -> DataFrame:
    """Refit ``centre`` and ``covariance`` on the nearest points. The boundary bin gets a fractional weight."""
    axes = range(n_dims)
    moments = {f"m{i}": f"point[{i}]" for i in axes}
    moments |= {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    distance_bin = floor(
        log1p(squared_mahalanobis_distance(n_dims)) * _BINS_PER_LOG_UNIT
    ).alias("ring")
    binned_moments = points_with_fits.groupBy(
        "group", "start", least("best", "log_det").alias("best"), distance_bin
    ).agg(
        count("*").alias("n"),
        *(expr(f"sum({term}) AS {name}") for name, term in moments.items()),
    )
    fit_window = Window.partitionBy("group", "start")
    n_nearer = F.sum("n").over(fit_window.orderBy("ring")) - col("n")
    bin_weight = greatest(
        lit(0),
        least(lit(1), (support * F.sum("n").over(fit_window) - n_nearer) / col("n")),
    )
    means = (
        expr(f"sum(taken * {name}) / sum(taken * n) AS {name}") for name in moments
    )

    # Consistency correction: trimming a normal distribution to its nearest points shrinks the covariance by this factor.
    cutoff = chi_squared_quantile(support, n_dims) / (n_dims + 2)
    shrinkage = (
        _wilson_hilferty_distribution(n_dims + 2).cdf(cutoff ** (1 / 3)) / support
    )
    covariance = (
        expr(f"(m{min(i, j)}_{max(i, j)} - m{i} * m{j}) / {shrinkage}")
        for i, j in product(axes, axes)
    )
    return (
        binned_moments.withColumn("taken", bin_weight)
        .groupBy("group", "start", "best")
        .agg(F.sum("n").alias("n_points"), *means)
        .withColumns(
            {
                "centre": array(*(f"m{i}" for i in axes)),
                "covariance": array(*covariance),
            }
        )
        .drop(*moments)
    )


def _invert_covariance(fits: DataFrame, scale_floors: Sequence[float]) -> DataFrame:
    """Replace ``covariance`` with ``precision`` and ``log_det``, using in-place Gauss-Jordan elimination."""
    n_dims = len(scale_floors)
    ridge = lit(
        [
            float(scale_floors[i] ** 2) * (i == j)
            for i, j in product(range(n_dims), repeat=2)
        ]
    )

    def eliminate(state: Column, k: Column) -> Column:
        matrix = state["precision"]
        pivot = matrix[k * n_dims + k]

        def update_entry(value: Column, index: Column) -> Column:
            row = floor(index / n_dims)
            column = index % n_dims
            pivot_row_value = (
                when(column == k, 1).otherwise(matrix[k * n_dims + column]) / pivot
            )
            reduced = (
                when(column == k, 0).otherwise(value)
                - matrix[row * n_dims + k] * pivot_row_value
            )
            return when(row == k, pivot_row_value).otherwise(reduced)

        log_det = state["log_det"] + log(pivot)
        return struct(
            transform(matrix, update_entry).alias("precision"), log_det.alias("log_det")
        )

    regularised = zip_with(
        "covariance", ridge, lambda value, ridge_term: value + ridge_term
    )
    initial_state = struct(regularised.alias("precision"), lit(0.0).alias("log_det"))
    inverse = aggregate(sequence(lit(0), lit(n_dims - 1)), initial_state, eliminate)
    return fits.select("*", inline(array(inverse))).drop("covariance")
