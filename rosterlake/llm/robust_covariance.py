"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

Models are initialized from the median and median absolute deviation. Concentration steps (Rousseeuw
and Van Driessen, 1999) then refit each group to the closest fraction of its rows, which never
increases the determinant. Each step is one aggregation: moments are summed in narrow Mahalanobis
distance bins (the ``ring`` column), and the closest bins are accumulated up to that fraction, with
the last one partially weighted. A group of any size therefore reduces to a few hundred rows before
reaching its task, and the models stay in a table.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.skew import Lookup
from rosterlake.sources.scratch import working_tables

MAX_STEPS = 20

_MODEL_SCHEMA = "scope string, centre array<double>, whitening array<double>, volume double, gain double"
_RINGS_PER_LOG = 48
_MEDIAN_GRID = 200
_MAD_TO_STDDEV = 1.4826
# Convergence tolerance: stop once no group's log-determinant changes by more than this.
_MIN_GAIN = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    shape, x = dof / 2, value / 2
    terms = range(int(2 * x) + 60)
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        if chi_square_cdf(middle, dof) < probability:
            low = middle
        else:
            high = middle
    return high


def squared_mahalanobis_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of a row's ``vector`` under its joined model."""
    vector, centre, whitening = map(F.col, ("vector", "centre", "whitening"))
    deviations = [vector[j] - centre[j] for j in range(n_features)]
    whitened = (
        reduce(
            add, (whitening[i * n_features + j] * deviations[j] for j in range(i + 1))
        )
        for i in range(n_features)
    )
    return reduce(add, (value * value for value in whitened))


def _build_model_table(
    rows: pa.Table, centre: np.ndarray, covariance: np.ndarray, prev_log_det: float
) -> pa.Table:
    log_det = np.linalg.slogdet(covariance).logabsdet
    model = {
        "scope": rows["scope"][0].as_py(),
        "centre": centre,
        "whitening": np.linalg.inv(np.linalg.cholesky(covariance)).ravel(),
        "volume": log_det,
        "gain": abs(prev_log_det - log_det),
    }
    return pa.Table.from_pylist([model])


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    order = values.argsort()
    return values[order[counts[order].cumsum().searchsorted(counts.sum() / 2)]]


def _initialize_models(vectors: DataFrame, regularization: np.ndarray) -> DataFrame:
    def fit_initial_model(histogram: pa.Table) -> pa.Table:
        axes, bins, counts = (
            histogram[name].to_numpy() for name in ("axis", "step", "count")
        )
        centre, stddev = np.zeros((2, len(regularization)))
        for axis in range(len(regularization)):
            values = bins[axes == axis] / _MEDIAN_GRID
            weights = counts[axes == axis]
            centre[axis] = _weighted_median(values, weights)
            stddev[axis] = _MAD_TO_STDDEV * _weighted_median(
                np.abs(values - centre[axis]), weights
            )
        return _build_model_table(
            histogram, centre, np.diag(stddev**2) + regularization, math.inf
        )

    return (
        vectors.select("scope", F.posexplode("vector").alias("axis", "value"))
        .groupBy("scope", "axis", F.rint(F.col("value") * _MEDIAN_GRID).alias("step"))
        .count()
        .groupBy("scope")
        .applyInArrow(fit_initial_model, _MODEL_SCHEMA)
    )


def _run_concentration_step(
    vectors: DataFrame, models: Lookup, regularization: np.ndarray, support: float
) -> DataFrame:
    n_features = len(regularization)
    upper_indices = np.triu_indices(n_features)
    # Consistency correction: truncating a normal distribution shrinks its covariance by this factor.
    correction = support / chi_square_cdf(
        chi_square_quantile(support, n_features), n_features + 2
    )

    def refit_model(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("ring")
        counts = bins["count"].to_numpy()
        n_support = math.ceil(support * counts.sum())
        bin_weights = np.clip((n_support - (counts.cumsum() - counts)) / counts, 0, 1)
        moments = bin_weights @ np.array(bins["sums"].to_pylist()) / n_support
        centre = moments[:n_features]
        second_moments = np.zeros_like(regularization)
        second_moments[upper_indices] = second_moments.T[upper_indices] = moments[
            n_features:
        ]
        covariance = (
            correction * (second_moments - np.outer(centre, centre)) + regularization
        )
        return _build_model_table(bins, centre, covariance, bins["volume"][0].as_py())

    values = [F.col("vector")[axis] for axis in range(n_features)]
    moment_terms = [*values, *(values[i] * values[j] for i, j in zip(*upper_indices))]
    distance_bin = F.floor(
        F.log1p(squared_mahalanobis_distance(n_features)) * _RINGS_PER_LOG
    )
    return (
        models.join(vectors, ["scope"])
        .groupBy("scope", "volume", distance_bin.alias("ring"))
        .agg(
            F.count("*").alias("count"),
            F.array(*map(F.sum, moment_terms)).alias("sums"),
        )
        .groupBy("scope")
        .applyInArrow(refit_model, _MODEL_SCHEMA)
    )


def fit_models(
    vectors: DataFrame, min_stddevs: Sequence[float], support: float
) -> Lookup:
    """Fit a model to each ``scope``'s ``vector`` values, for :func:`squared_mahalanobis_distance`.

    ``support`` is the fraction of each scope's rows used to fit its model. The squares of
    ``min_stddevs`` are added to the covariance diagonal. Without this, any deviation in a feature
    that is constant across most rows would have infinite distance.
    """
    regularization = np.diag(np.square(min_stddevs))
    with working_tables() as scratch:
        models = Lookup.of(_initialize_models(vectors, regularization), "scatter")
        for _ in range(MAX_STEPS):
            models = Lookup.of(
                _run_concentration_step(vectors, models, regularization, support),
                "scatter",
            )
            if models.table.filter(F.col("gain") > _MIN_GAIN).isEmpty():
                break
        scratch.keep(models.table)
    return models
