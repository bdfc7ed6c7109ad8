"""Detect conflicting person records and suggest ids for rows that lack one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.periods import is_calendar_month, month_number
from rosterlake.operators.conform import conform, has_id
from rosterlake.operators.enrich import AllowList, filter_nonempty_ids, with_identity
from rosterlake.operators.sieve import Sieve
from rosterlake.people.timeline import Timeline, with_adjacent_centres
from rosterlake.rules import DEFAULT_RULES, FEMALE, MALE, Rules
from rosterlake.schema import ACCEPTED, PERIOD
from rosterlake.sources.scratch import materialize_compact

PROFILE = ("nombre_centro", "fecha_nacimiento", "genero_normalizado")


def find_multi_centre_persons(gold: DataFrame) -> DataFrame:
    """Return persons listed at more than one centre in the same period."""
    return (
        filter_nonempty_ids(gold)
        .groupBy("id_pcte", *PERIOD, "nombre_centro")
        .agg(
            F.count("*").alias("rows"),
            F.max(F.col("aceptado_rechazado") == ACCEPTED).alias("accepted"),
        )
        .groupBy("id_pcte", *PERIOD)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("centres"),
            F.count_if("accepted").alias("accepted_centres"),
            F.min("nombre_centro").alias("first_centre"),
            F.max("nombre_centro").alias("last_centre"),
        )
        .filter(F.col("centres") > 1)
    )


def find_attribute_conflicts(gold: DataFrame) -> DataFrame:
    """Return ids with conflicting birth dates or genders, and the most frequent value of each."""
    birth_date = F.col("fecha_nacimiento")
    gender = F.col("genero_normalizado")
    n_female, n_male = F.sum("female"), F.sum("male")
    birth_date_mode = F.min(
        F.when(birth_date.isNotNull(), F.struct(-F.col("rows"), birth_date))
    )
    return (
        filter_nonempty_ids(gold)
        .groupBy("id_pcte", birth_date)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(gender == FEMALE).alias("female"),
            F.count_if(gender == MALE).alias("male"),
        )
        .groupBy("id_pcte")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count(birth_date).alias("birth_dates"),
            ((n_female > 0).cast("long") + (n_male > 0).cast("long")).alias("genders"),
            birth_date_mode["fecha_nacimiento"].alias("best_birth_date"),
            F.when(n_male > n_female, MALE)
            .when(n_female > 0, FEMALE)
            .alias("best_gender"),
        )
        .filter((F.col("birth_dates") > 1) | (F.col("genders") > 1))
    )


def suggest_missing_ids(
    bronze: DataFrame,
    records: DataFrame,
    allowed: AllowList,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Match the rows dropped for a blank id to persons missing from that month's roster.

    A candidate has the same centre, birth date and gender in the month before or after. Both sides
    are aggregated to one row per month and profile before the join. Absences are first prefiltered
    on the hashed join keys of the dropped rows.
    """
    blank_id_rows = allowed.keep(
        conform(bronze, rules).filter(~has_id() & is_calendar_month())
    )
    dropped_counts = materialize_compact(
        with_identity(blank_id_rows, rules)
        .filter(F.col("fecha_nacimiento").isNotNull())
        .groupBy(*PERIOD, *PROFILE)
        .agg(F.count("*").alias("dropped_rows"))
        .withColumn("month", month_number()),
        "blank-ids",
    )
    absent_months = F.array(
        F.when(F.col("centre_before").isNull(), F.col("step") - 1),
        F.when(F.col("centre_after").isNull(), F.col("until") + 1),
    )
    stays = Timeline.of(
        records, "fecha_nacimiento", "genero_normalizado"
    ).calendar_stays
    absences = (
        with_adjacent_centres(stays, "until")
        .select("id_pcte", *PROFILE, F.explode(absent_months).alias("month"))
        .filter(F.col("month").isNotNull())
    )
    key_hash = F.xxhash64("month", *PROFILE)
    _, filtered_absences = Sieve.of(dropped_counts, key_hash).split(absences, key_hash)
    candidates = filtered_absences.groupBy("month", *PROFILE).agg(
        F.count_distinct("id_pcte").alias("candidates"),
        F.min("id_pcte").alias("id_pcte"),
    )
    suggested_id = F.when(F.col("candidates") == 1, F.col("id_pcte")).alias(
        "suggested_id"
    )
    return (
        dropped_counts.join(candidates, ["month", *PROFILE], "left")
        .fillna(0, ["candidates"])
        .select(*PERIOD, *PROFILE, "dropped_rows", "candidates", suggested_id)
    )
