"""Aggregate enrolment flows by centre and retention by cohort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.general import sum_if
from rosterlake.functions.periods import month_label, month_number_to_period
from rosterlake.operators.calendar import month_array
from rosterlake.people.history import change_events
from rosterlake.people.timeline import (
    Timeline,
    person_step_window,
    with_adjacent_centres,
)
from rosterlake.schema import PERIOD


def _reconcile_headcounts(records: DataFrame) -> DataFrame:
    """Reconcile opening and closing headcounts for each centre and ``step``.

    Each record counts towards its own step's closing headcount and the next step's opening
    headcount. Steps whose opening or closing total across all centres is zero are excluded.
    """

    def build_entry(step: Column, side: str, kind_col: str) -> Column:
        return F.struct(
            step.alias("step"), F.lit(side).alias("side"), F.col(kind_col).alias("kind")
        )

    def count_persons(side: str, kind: str | None = None) -> Column:
        matches_kind = F.col("kind") == kind if kind else F.lit(True)
        return sum_if((F.col("side") == side) & matches_kind)

    step = F.col("step")
    entries = F.array(
        build_entry(step, "closing", "arrival"),
        build_entry(step + 1, "opening", "departure"),
    )
    opening_total, closing_total = (
        F.sum(side).over(Window.partitionBy(step)) for side in ("opening", "closing")
    )
    return (
        with_adjacent_centres(records)
        .groupBy("step", "nombre_centro", "arrival", "departure")
        .count()
        .select("nombre_centro", "count", F.inline(entries))
        .groupBy("step", "nombre_centro")
        .agg(
            count_persons("opening").alias("opening"),
            count_persons("closing", "stayed").alias("kept"),
            count_persons("closing", "joined").alias("joined"),
            count_persons("closing", "returned").alias("returned"),
            count_persons("closing", "moved").alias("moved_in"),
            count_persons("opening", "moved").alias("moved_out"),
            count_persons("opening", "left").alias("departed"),
            count_persons("closing").alias("closing"),
        )
        .withColumn("comparable", (opening_total > 0) & (closing_total > 0))
        .filter("comparable")
    )


def monthly_flows(timeline: Timeline) -> DataFrame:
    """Reconcile each centre's headcount between consecutive roster months."""
    return (
        _reconcile_headcounts(timeline.rows)
        .withColumns(month_number_to_period(timeline.month_at(F.col("step"))))
        .select(
            *PERIOD,
            "nombre_centro",
            *(
                "opening",
                "joined",
                "returned",
                "moved_in",
                "moved_out",
                "departed",
                "closing",
            ),
        )
    )


def yearly_flows(cut_records: DataFrame) -> DataFrame:
    """Reconcile each centre's headcount between the cut-off snapshots of consecutive years."""
    return _reconcile_headcounts(
        cut_records.withColumn("step", F.col("anio").cast("long"))
    ).select(
        F.col("step").cast("int").alias("anio"),
        *("nombre_centro", "opening", "kept", "moved_in", "moved_out"),
        (F.col("joined") + F.col("returned")).alias("gained"),
        F.col("departed").alias("lost"),
        "closing",
    )


def compute_transfers(timeline: Timeline) -> DataFrame:
    """Count yearly transfers between centres, with net flow and share of outbound transfers."""
    route = ("old_centre", "new_centre")
    moves = F.col("moves")
    two_way_total = F.sum(moves).over(
        Window.partitionBy("anio", F.least(*route), F.greatest(*route))
    )
    origin_total = F.sum(moves).over(Window.partitionBy("anio", "old_centre"))
    return (
        change_events(timeline)
        .filter(F.col("change_kind") == "moved")
        .groupBy("anio", *route)
        .agg(F.count("*").alias("moves"), F.count_distinct("id_pcte").alias("persons"))
        .withColumns(
            {
                "net_moves": 2 * moves - two_way_total,
                "share_of_origin": moves / origin_total,
            }
        )
    )


def retention(timeline: Timeline) -> DataFrame:
    """Compute retention per roster month, with cohorts defined by each person's first month."""
    month, cohort = F.col("month"), F.col("cohort")
    retention_curves = (
        timeline.stays.withColumns(
            {
                "cohort": F.first("month").over(person_step_window()),
                "at_first": F.first("nombre_centro").over(person_step_window())
                == F.col("nombre_centro"),
            }
        )
        .withColumn("step", F.explode(F.sequence("step", "until")))
        .groupBy(cohort, timeline.month_at(F.col("step")).alias("month"))
        .agg(
            F.struct(
                F.count("*").alias("all"), F.count_if("at_first").alias("same")
            ).alias("n")
        )
        .groupBy(cohort)
        .agg(F.map_from_entries(F.collect_list(F.struct(month, "n"))).alias("curve"))
    )

    def get_headcount(target_month: Column, field: str) -> Column:
        return F.coalesce(F.try_element_at("curve", target_month)[field], F.lit(0))

    return (
        retention_curves.withColumn("month", F.explode(month_array(timeline.months)))
        .filter(month >= cohort)
        .select(
            month_label(cohort).alias("cohort"),
            (month - cohort).alias("months_since"),
            get_headcount(cohort, "all").alias("cohort_size"),
            get_headcount(month, "all").alias("retained"),
            get_headcount(month, "same").alias("same_centre"),
        )
        .withColumn("retention", F.col("retained") / F.col("cohort_size"))
    )
