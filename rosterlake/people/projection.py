"""Project headcounts with a Markov chain of retention, transfers and arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.general import sum_if
from rosterlake.people.timeline import Timeline, with_adjacent_centres
from rosterlake.sources.scratch import materialize, empty_dataframe

HORIZON_MONTHS = 24


def _build_transition_table(timeline: Timeline) -> DataFrame:
    """Build a sparse table holding the one-month transition matrix and the current headcounts.

    Matrix entries have an ``origin``; headcounts have ``months_ahead`` instead. The null centre is
    the external state: its value is always 1, and its matrix row holds each centre's inflow.
    """
    step, count = F.col("step"), F.col("count")
    transitions = materialize(
        with_adjacent_centres(timeline.rows)
        .groupBy(
            "nombre_centro",
            "centre_after",
            (step == timeline.last_step).alias("is_last"),
            ((step > 0) & F.col("centre_before").isNull()).alias("arrived"),
        )
        .count(),
        "moves",
    )
    rates = (
        transitions.filter(~F.col("is_last"))
        .groupBy(
            F.col("nombre_centro").alias("origin"),
            F.col("centre_after").alias("centre"),
        )
        .agg(F.sum(count).alias("count"))
        .withColumn("value", count / F.sum(count).over(Window.partitionBy("origin")))
        .filter(F.col("centre").isNotNull())
        .select("origin", "centre", "value")
    )
    external_state = transitions.sparkSession.range(1).select(
        F.lit(None), F.lit(1.0), F.lit(1.0)
    )
    centres = (
        transitions.groupBy(F.col("nombre_centro").alias("centre"))
        .agg(
            (sum_if(F.col("arrived")) / timeline.last_step).alias("inflow"),
            sum_if(F.col("is_last")).cast("double").alias("present"),
        )
        .union(external_state)
    )
    inflows = centres.select("centre", F.col("inflow").alias("value"))
    months_ahead = F.lit(0).alias("months_ahead")
    current_headcounts = centres.select(
        "centre", F.col("present").alias("value"), months_ahead
    )
    return rates.unionByName(inflows, True).unionByName(current_headcounts, True)


def _apply_transition_matrix(entries: DataFrame, span: int) -> DataFrame:
    """Multiply the table by the transition matrix it contains, which covers ``span`` months."""
    matrix = entries.filter(F.col("months_ahead").isNull()).select(
        "origin", "centre", "value"
    )
    return (
        entries.join(
            matrix.toDF("via", "target", "rate"),
            F.col("centre").eqNullSafe(F.col("via")),
        )
        .withColumns(
            {"months_ahead": F.col("months_ahead") + span, "centre": F.col("target")}
        )
        .groupBy("origin", "months_ahead", "centre")
        .agg(F.sum(F.col("value") * F.col("rate")).alias("value"))
    )


def project_headcounts(timeline: Timeline, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Project each centre's headcount 1 to ``horizon`` months ahead using pooled observed rates.

    Each iteration squares the matrix and doubles the months covered, so two years take five joins
    rather than twenty-four.
    """
    if timeline.last_step < 1:
        schema = "nombre_centro string, months_ahead int, projected double"
        return empty_dataframe(timeline.rows.sparkSession, schema)
    months_ahead = F.col("months_ahead")
    entries = _build_transition_table(timeline)
    span = 1
    while span <= horizon:
        entries = materialize(entries, "projection")
        entries = _apply_transition_matrix(entries, span).unionByName(
            entries.filter(months_ahead.isNotNull())
        )
        span = span * 2
    return entries.filter(
        months_ahead.between(1, horizon) & F.col("centre").isNotNull()
    ).select(
        F.col("centre").alias("nombre_centro"),
        months_ahead,
        F.col("value").alias("projected"),
    )
