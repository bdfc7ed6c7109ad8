"""Population reports: enrolment counts by centre, gender, age band and insurance tier."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.demographics import age_band, completed_age
from rosterlake.functions.identity import has_valid_check_digit
from rosterlake.schema import ACCEPTED, PERIOD, REJECTED, TIERS

CUBE_DIMENSIONS = ("nombre_centro", "genero_normalizado", "grupo_etario")
SAMPLE_SIZE = 25


def _count_with_status(status: str) -> Column:
    return F.count_if(F.col("aceptado_rechazado") == status)


def count_yearly_population(snapshot: DataFrame) -> DataFrame:
    """Count enrolments, accepted enrolments and persons per year, centre, gender and age band."""
    return snapshot.groupBy("anio", *CUBE_DIMENSIONS).agg(
        F.count("*").alias("enrolments"),
        _count_with_status(ACCEPTED).alias("accepted"),
        F.count_distinct(F.nullif("id_pcte", F.lit(""))).alias("persons"),
    )


def count_validated_persons(snapshot: DataFrame) -> DataFrame:
    """Count distinct persons per year and centre, broken down by validation result.

    A person is ``validated`` if their check digit is valid and only this centre accepts them.
    The others are counted under the first check they fail, so the four counts sum to ``persons``.
    """
    is_accepted = F.col("accepted")
    has_valid_id = F.col("sound_id")
    is_disputed = F.col("accepting_centres") > 1
    return (
        snapshot.groupBy("anio", "nombre_centro", "id_pcte")
        .agg((_count_with_status(ACCEPTED) > 0).alias("accepted"))
        .filter(F.col("id_pcte") != "")
        .withColumn(
            "accepting_centres",
            F.count_if(is_accepted).over(Window.partitionBy("id_pcte", "anio")),
        )
        .withColumn("sound_id", has_valid_check_digit("id_pcte"))
        .groupBy("anio", "nombre_centro")
        .agg(
            F.count("*").alias("persons"),
            F.count_if(~has_valid_id).alias("wrong_id"),
            F.count_if(has_valid_id & ~is_accepted).alias("not_accepted"),
            F.count_if(has_valid_id & is_accepted & is_disputed).alias("disputed"),
            F.count_if(has_valid_id & is_accepted & ~is_disputed).alias("validated"),
        )
    )


def compute_subtotals(gold: DataFrame) -> DataFrame:
    """Count enrolments and exact distinct persons per period, cubed by centre, gender and age band.

    Most ids appear in only one cube cell per period, so their counts are additive and can be
    pre-aggregated. Only ids that span multiple cells are expanded across the eight grouping sets.
    """
    has_id = F.col("id_pcte") != ""
    in_multiple_cells = F.col("cells") > 1
    cell_counts = (
        gold.groupBy(*PERIOD, *CUBE_DIMENSIONS, "id_pcte")
        .count()
        .withColumn("cells", F.count("*").over(Window.partitionBy("id_pcte", *PERIOD)))
        .groupBy(
            *PERIOD,
            *CUBE_DIMENSIONS,
            F.when(has_id & in_multiple_cells, F.col("id_pcte")).alias("shared_id"),
        )
        .agg(
            F.sum("count").alias("rows"),
            F.count_if(has_id & ~in_multiple_cells).alias("sole_ids"),
        )
    )
    grouping_sets = [
        [*PERIOD, *dims]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dims in combinations(CUBE_DIMENSIONS, size)
    ]
    return cell_counts.groupingSets(grouping_sets, *PERIOD, *CUBE_DIMENSIONS).agg(
        F.sum("rows").alias("enrolments"),
        (F.sum("sole_ids") + F.count_distinct("shared_id")).alias("persons"),
    )


def count_tiers_and_rejections(gold: DataFrame) -> DataFrame:
    """Count enrolments per period and centre, by insurance tier and by acceptance status."""
    tier, rejected = F.col("tramo"), F.col("rejected")
    return (
        gold.groupBy(*PERIOD, "nombre_centro")
        .agg(
            F.count("*").alias("enrolments"),
            *(
                F.count_if(tier == code).alias(f"tramo_{code.lower()}")
                for code in TIERS
            ),
            F.count_if(~tier.isin(*TIERS)).alias("tramo_other"),
            _count_with_status(ACCEPTED).alias("accepted"),
            _count_with_status(REJECTED).alias("rejected"),
        )
        .withColumn(
            "rejection_rate", F.try_divide(rejected, F.col("accepted") + rejected)
        )
    )


def compare_age_bands(snapshot: DataFrame) -> DataFrame:
    """Count enrolments per year, published age band and age band based on completed years."""
    completed_band = age_band(F.col("completed_age")).alias("completed_band")
    return (
        snapshot.withColumn(
            "completed_age", completed_age("fecha_nacimiento", "fecha_corte")
        )
        .groupBy("anio", "grupo_etario", completed_band)
        .agg(F.count("*").alias("enrolments"))
    )


def stratified_sample(snapshot: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Sample the ``size`` rows with the lowest ``row_hash`` per year and centre, with weights.

    Ordering by fingerprint is pseudo-random but deterministic. Each task applies the limit locally
    before the shuffle, so a large centre is never fully sorted in a single partition.
    """
    stratum_cols = ["anio", "nombre_centro"]
    stratum_window = Window.partitionBy(*stratum_cols).orderBy("row_hash")
    stratum_sizes = snapshot.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_rows")
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return (
        snapshot.withColumn("draw", F.row_number().over(stratum_window))
        .filter(F.col("draw") <= size)
        .join(stratum_sizes, stratum_cols)
        .select(*stratum_cols, "row_hash", "id_pcte", "source_file", "stratum_rows")
        .withColumn("weight", weight)
    )
