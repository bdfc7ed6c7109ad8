"""Per-person enrolment history: SCD Type 2 versions, continuous spells and change events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.periods import month_number_to_period
from rosterlake.people.timeline import (
    Timeline,
    person_step_window,
    with_adjacent_centres,
)
from rosterlake.schema import PERIOD

VERSIONED_COLUMNS = ("nombre_centro", "tramo", "aceptado_rechazado")


def _with_runs(stays: DataFrame, *tracked_cols: str) -> DataFrame:
    """Number each person's runs of consecutive steps in which ``tracked_cols`` don't change.

    ``gap`` is the number of missing steps immediately before a stay.
    """
    continues_run = F.col("gap") == 0
    for col_name in tracked_cols:
        continues_run &= F.col(col_name) == F.lag(col_name).over(person_step_window())
    running_window = person_step_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        stays.withColumn(
            "gap", F.col("step") - F.lag("until").over(person_step_window()) - 1
        )
        .withColumn("starts_run", F.when(continues_run, 0).otherwise(1))
        .withColumn("run_no", F.sum("starts_run").over(running_window))
    )


def versions(timeline: Timeline) -> DataFrame:
    """Build an SCD Type 2 history of centre, tier and acceptance. An absence ends a version."""
    return (
        _with_runs(timeline.stays, *VERSIONED_COLUMNS)
        .groupBy("id_pcte", F.col("run_no").alias("version_no"), *VERSIONED_COLUMNS)
        .agg(
            timeline.label_at(F.min("step")).alias("valid_from"),
            timeline.label_at(F.max("until")).alias("valid_to"),
            (F.max("until") == timeline.last_step).alias("is_current"),
        )
    )


def spells(timeline: Timeline) -> DataFrame:
    """Return continuous enrolment spells across all centres, each with its preceding gap."""
    return (
        _with_runs(timeline.stays)
        .groupBy("id_pcte", "run_no")
        .agg(
            timeline.label_at(F.min("step")).alias("first_periodo"),
            timeline.label_at(F.max("until")).alias("last_periodo"),
            F.sum(F.col("until") - F.col("step") + 1).alias("month_count"),
            F.count_distinct("nombre_centro").alias("centres"),
            F.nullif(F.max("gap"), F.lit(0)).alias("gap_before"),
            (F.max("until") == timeline.last_step).alias("is_open"),
        )
        .drop("run_no")
    )


def change_events(timeline: Timeline) -> DataFrame:
    """Return ``joined``, ``returned``, ``moved`` and ``left`` events after the first month."""

    def build_event(
        step: Column, kind: Column, old_centre: Column, new_centre: Column
    ) -> Column:
        return F.struct(
            step.alias("step"),
            kind.alias("change_kind"),
            old_centre.alias("old_centre"),
            new_centre.alias("new_centre"),
        )

    step = F.col("step")
    centre = F.col("nombre_centro")
    arrival_kind = F.nullif("arrival", F.lit("stayed"))
    departure_kind = F.when(F.col("departure") == "left", "left")
    events = F.array(
        build_event(step, arrival_kind, F.col("centre_before"), centre),
        build_event(F.col("until") + 1, departure_kind, centre, F.col("centre_after")),
    )
    return (
        with_adjacent_centres(timeline.stays, "until")
        .select("id_pcte", F.inline(events))
        .filter(F.col("change_kind").isNotNull() & step.between(1, timeline.last_step))
        .withColumns(month_number_to_period(timeline.month_at(step)))
        .select("id_pcte", *PERIOD, "change_kind", "old_centre", "new_centre")
    )
