"""Forecast each centre's enrolments with a level-and-drift model that is robust to bad deliveries.

The level is a weighted average of the last count and the median of the last three. The drift is a
multiple of the median monthly change. Both weights are shared by all centres and selected by
backtesting.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterlake.functions.periods import month_number_to_period
from rosterlake.operators.calendar import month_array, collect_months
from rosterlake.reports.trends import (
    TOLERATED_DEVIATION,
    monthly_enrolments,
    fill_missing_months,
)
from rosterlake.schema import PERIOD
from rosterlake.sources.scratch import materialize, empty_dataframe

HORIZON = 3
DRIFT_MONTHS = 12
MEDIAN_WEIGHTS = (0.0, 0.5, 1.0)
DRIFT_WEIGHTS = (0.0, 0.5, 1.0)


def _centre_month_window() -> WindowSpec:
    return Window.partitionBy("nombre_centro").orderBy("month")


def _states(history: DataFrame) -> DataFrame:
    """Compute the model state per centre and month: ``last`` count, ``median`` and ``drift``.

    A last count far from the median is treated as a bad delivery and replaced with the median.
    """
    count = F.col("enrolments")
    median = F.col("median")
    drift_window = _centre_month_window().rowsBetween(1 - DRIFT_MONTHS, 0)
    within_tolerance = F.abs(count - median) <= TOLERATED_DEVIATION * median + F.sqrt(
        F.abs(median)
    )
    return (
        history.withColumn("change", count - F.lag(count).over(_centre_month_window()))
        .withColumn(
            "drift",
            F.coalesce(F.percentile("change", 0.5).over(drift_window), F.lit(0)),
        )
        .withColumn(
            "median",
            F.percentile(count, 0.5).over(_centre_month_window().rowsBetween(-2, 0)),
        )
        .withColumn("median", median + F.col("drift"))
        .withColumn("last", F.when(within_tolerance, count).otherwise(median))
    )


def _forecast(
    median_weight: float, drift_weight: float, target_month: Column
) -> Column:
    level = (1 - median_weight) * F.col("last") + median_weight * F.col("median")
    drift = drift_weight * F.col("drift") * (target_month - F.col("month"))
    return F.greatest(level + drift, F.lit(0.0))


def _select_best_weights(states: DataFrame, horizon: int) -> tuple[float, float]:
    """Return the weights with the lowest total absolute error in a rolling-origin backtest."""
    outcome = F.struct("month", "enrolments")
    outcomes = F.array(
        *(
            F.lead(outcome, step + 1).over(_centre_month_window())
            for step in range(horizon)
        )
    )
    candidates = list(product(MEDIAN_WEIGHTS, DRIFT_WEIGHTS))
    errors = (
        states.withColumn("outcomes", outcomes)
        .withColumn("later", F.explode("outcomes"))
        .agg(
            *(
                F.sum(
                    F.abs(
                        _forecast(*weights, F.col("later.month"))
                        - F.col("later.enrolments")
                    )
                )
                for weights in candidates
            )
        )
        .first()
    )
    return min(zip((error or 0 for error in errors), candidates))[1]


def backtest_forecast(gold: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast Gold's last ``horizon`` months from earlier ones and include the actual counts."""
    counts = materialize(monthly_enrolments(gold), "monthly-enrolments")
    months = collect_months(counts)
    train_months = months[:-horizon]
    test_months = months[-horizon:]
    if not train_months:
        schema = (
            "anio int, mes int, nombre_centro string, actual bigint, forecast double"
        )
        return empty_dataframe(gold.sparkSession, schema)
    states = _states(
        fill_missing_months(
            counts.filter(F.col("month") <= train_months[-1]), train_months
        )
    )
    target_month = F.col("target")
    forecast = _forecast(*_select_best_weights(states, horizon), target_month)
    return (
        states.filter(F.col("month") == train_months[-1])
        .withColumn("target", F.explode(month_array(test_months)))
        .select("target", "nombre_centro", forecast.alias("forecast"))
        .join(
            counts.toDF("target", "nombre_centro", "actual"),
            ["target", "nombre_centro"],
            "left",
        )
        .fillna(0, ["actual"])
        .withColumns(month_number_to_period(target_month))
        .select(*PERIOD, "nombre_centro", "actual", "forecast")
    )
