"""Quality checks not enforced by the layers: dates, check digits, keys and fingerprints."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.general import sum_if
from rosterlake.functions.identity import (
    expected_check_digit,
    has_valid_check_digit,
    person_id,
)
from rosterlake.operators.dedup import rank_distinct_rows
from rosterlake.schema import FIELDS, FINGERPRINT_KEY, GOLD_COLUMNS, PERIOD
from rosterlake.sources.scratch import materialize

log = logging.getLogger(__name__)

BUSINESS_KEY = ("run", "dv", "fecha_corte", "cod_centro", "aceptado_rechazado")


def _date_checks() -> dict[str, Column]:
    birth_date = F.col("fecha_nacimiento")
    cutoff_date = F.col("fecha_corte")
    outside_period = (F.year(cutoff_date) != F.col("anio")) | (
        F.month(cutoff_date) != F.col("mes")
    )
    return {
        "no_birth_date": birth_date.isNull(),
        "no_cutoff": cutoff_date.isNull(),
        "born_after_cutoff": birth_date > cutoff_date,
        "cutoff_outside_period": outside_period,
    }


def check_dates(gold: DataFrame, failures_path: str) -> DataFrame:
    """Count the Gold rows that fail each date check, per period, and write those rows out.

    Failing rows are written to a new folder at ``failures_path`` with their ``failed_checks``. Gold
    is scanned once: valid rows are aggregated to a count per period, and failing rows kept in full.
    """
    checks = _date_checks()
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    failing_row = F.when(F.size("failed_checks") > 0, F.struct(*GOLD_COLUMNS)).alias(
        "row"
    )
    check_results = materialize(
        gold.withColumn("failed_checks", failed_checks)
        .groupBy(*PERIOD, "failed_checks", failing_row)
        .count(),
        "date-checks",
    )
    check_results.dropna(subset="row").select("row.*", "failed_checks").write.parquet(
        failures_path
    )
    log.info("The rows that fail a date check are in %s", failures_path)
    is_failure = F.array_contains("failed_checks", F.col("check_name"))
    return (
        check_results.withColumn("check_name", F.explode(F.lit(list(checks))))
        .groupBy(*PERIOD, "check_name")
        .agg(F.sum("count").alias("checked"), sum_if(is_failure).alias("failed"))
    )


def _period_count() -> Column:
    """Count distinct periods per group. The collected set is small and avoids a second shuffle."""
    return F.size(F.collect_set(F.struct(*PERIOD))).cast("long").alias("periods")


def find_invalid_ids(silver: DataFrame) -> DataFrame:
    """Return IDs that are malformed or have an incorrect check digit, with occurrence counts."""
    reason = F.when(F.col("expected_dv").isNull(), "shape").otherwise("check_digit")
    return (
        silver.withColumn("id_pcte", person_id())
        .filter(~has_valid_check_digit("id_pcte"))
        .groupBy("id_pcte")
        .agg(F.count("*").alias("row_count"), _period_count())
        .withColumn("expected_dv", expected_check_digit("id_pcte"))
        .select(
            "id_pcte", reason.alias("reason"), "expected_dv", "row_count", "periods"
        )
    )


def find_key_conflicts(gold: DataFrame) -> DataFrame:
    """Return business keys shared by multiple Gold rows, flagging which other columns differ."""

    def has_multiple_values(column: str) -> Column:
        is_partly_null = F.count(column).between(1, F.count("*") - 1)
        return is_partly_null | ~F.min(column).eqNullSafe(F.max(column))

    return (
        gold.groupBy(*BUSINESS_KEY)
        .agg(
            F.count("*").alias("row_count"),
            _period_count(),
            has_multiple_values("fecha_nacimiento").alias("birth_differs"),
            has_multiple_values("nombre_centro").alias("centre_differs"),
            has_multiple_values("genero").alias("gender_differs"),
            has_multiple_values("tramo").alias("tier_differs"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_fingerprint_collisions(silver: DataFrame) -> DataFrame:
    """Return fingerprints shared by rows whose differing fields concatenate to the same string."""
    is_survivor = F.col("rn") == 1
    return (
        rank_distinct_rows(silver)
        .withColumn(
            "distinct_rows", F.count("*").over(Window.partitionBy(*FINGERPRINT_KEY))
        )
        .filter(F.col("distinct_rows") > 1)
        .groupBy(*PERIOD, "row_hash")
        .agg(
            F.count_distinct(F.struct(*FIELDS)).alias("variants"),
            F.sum("copies").alias("row_count"),
            F.max(F.when(is_survivor, F.col("run"))).alias("kept_run"),
            F.max(F.when(is_survivor, F.col("dv"))).alias("kept_dv"),
        )
        .filter(F.col("variants") > 1)
    )
