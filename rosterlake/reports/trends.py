"""Monthly enrolment trends per centre. Windows run on aggregated counts, not on roster rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.periods import (
    is_calendar_month,
    month_number,
    month_number_to_period,
)
from rosterlake.operators.calendar import month_array, collect_months
from rosterlake.schema import PERIOD
from rosterlake.sources.scratch import materialize

BASELINE_MONTHS = 6
MIN_BASELINE_MONTHS = 3
TOLERATED_DEVIATION = 0.25


def monthly_enrolments(gold: DataFrame) -> DataFrame:
    """Count Gold rows per calendar ``month`` and centre."""
    return (
        gold.filter(is_calendar_month())
        .groupBy(month_number().alias("month"), "nombre_centro")
        .agg(F.count("*").alias("enrolments"))
    )


def fill_missing_months(counts: DataFrame, months: list[int]) -> DataFrame:
    """Zero-fill :func:`monthly_enrolments` so that every centre has a row in each of ``months``."""
    return (
        counts.select("nombre_centro")
        .distinct()
        .withColumn("month", F.explode(month_array(months)))
        .join(counts, ["month", "nombre_centro"], "left")
        .fillna(0, ["enrolments"])
    )


def compute_monthly_trend(gold: DataFrame) -> DataFrame:
    """Return enrolments with month-over-month and year-over-year change, share and rank."""
    enrolments = F.col("enrolments")
    month_window = Window.partitionBy("month")
    centre_window = Window.partitionBy("nombre_centro").orderBy("month")

    def compute_change(lag: int) -> Column:
        return enrolments - F.max(enrolments).over(
            centre_window.rangeBetween(-lag, -lag)
        )

    return (
        monthly_enrolments(gold)
        .withColumns(month_number_to_period(F.col("month")))
        .select(
            *PERIOD,
            "nombre_centro",
            "enrolments",
            compute_change(1).alias("month_change"),
            compute_change(12).alias("year_change"),
            (enrolments / F.sum(enrolments).over(month_window)).alias("month_share"),
            F.rank()
            .over(month_window.orderBy(enrolments.desc()))
            .cast("long")
            .alias("size_rank"),
        )
    )


def flag_volume_anomalies(gold: DataFrame) -> DataFrame:
    """Flag months in which a centre's enrolments deviate too far from its trailing median.

    A month with no data for a centre counts as 0 so that missing deliveries are detected.
    """
    counts = materialize(monthly_enrolments(gold), "monthly-enrolments")
    trailing_window = (
        Window.partitionBy("nombre_centro")
        .orderBy("month")
        .rowsBetween(-BASELINE_MONTHS, -1)
    )
    has_history = F.count("*").over(trailing_window) >= MIN_BASELINE_MONTHS
    baseline = F.col("baseline")
    exceeds_tolerance = (
        F.abs(F.col("enrolments") - baseline) > baseline * TOLERATED_DEVIATION
    )
    return (
        fill_missing_months(counts, collect_months(counts))
        .withColumn(
            "baseline",
            F.when(has_history, F.percentile("enrolments", 0.5).over(trailing_window)),
        )
        .withColumns(month_number_to_period(F.col("month")))
        .select(*PERIOD, "nombre_centro", "enrolments", "baseline")
        .withColumn("is_anomaly", F.coalesce(exceeds_tolerance, F.lit(False)))
    )
