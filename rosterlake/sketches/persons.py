"""Approximate person counts using HyperLogLog, theta and frequent-item sketches.

Each task builds partial sketches, so only sketches are shuffled, regardless of id cardinality.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.functions.identity import person_id
from rosterlake.functions.periods import is_calendar_month, month_label, month_number
from rosterlake.operators.calendar import month_array, collect_months
from rosterlake.operators.enrich import filter_nonempty_ids
from rosterlake.schema import PERIOD
from rosterlake.sources.folder import escape_glob
from rosterlake.sources.scratch import materialize

# 2**14 registers or entries give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

_MONTHLY_SKETCH_SCHEMA = "anio int, mes int, nombre_centro string, sketch binary"


def _person_sketch() -> Column:
    return F.hll_sketch_agg("id_pcte", HLL_LG_CONFIG_K).alias("sketch")


def estimate_yearly_persons(gold: DataFrame) -> DataFrame:
    """Estimate distinct persons per year and centre. Yearly total rows have a null centre."""
    return (
        filter_nonempty_ids(gold)
        .groupBy("anio", "nombre_centro")
        .agg(F.count("*").alias("rows"), _person_sketch())
        .groupingSets([["anio", "nombre_centro"], ["anio"]], "anio", "nombre_centro")
        .agg(
            F.sum("rows").alias("enrolments"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("persons"),
        )
    )


def write_monthly_sketches(gold: DataFrame, path: str) -> None:
    """Write one sketch of at most 16 KB per centre and calendar month."""
    grouped = (
        filter_nonempty_ids(gold)
        .filter(is_calendar_month())
        .groupBy(*PERIOD, "nombre_centro")
    )
    grouped.agg(_person_sketch()).write.parquet(path)


def estimate_rolling_persons(
    spark: SparkSession, sketches_path: str, months: int = 12
) -> DataFrame:
    """Estimate distinct persons per centre over the trailing ``months`` from stored sketches."""
    window = (
        Window.partitionBy("nombre_centro")
        .orderBy(month_number())
        .rangeBetween(1 - months, 0)
    )
    sketches = spark.read.schema(_MONTHLY_SKETCH_SCHEMA).parquet(
        escape_glob(sketches_path)
    )
    return sketches.select(
        *PERIOD,
        "nombre_centro",
        F.count("*").over(window).alias("months_covered"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias("persons"),
    )


def estimate_month_overlaps(gold: DataFrame) -> DataFrame:
    """Estimate the shared person count and Jaccard similarity for each pair of monthly rosters."""
    sketches = materialize(
        filter_nonempty_ids(gold)
        .filter(is_calendar_month())
        .groupBy(month_number().alias("month"))
        .agg(F.theta_sketch_agg("id_pcte", HLL_LG_CONFIG_K).alias("sketch")),
        "month-sketches",
    )
    months = month_array(collect_months(sketches))
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "later_sketch")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch", "later_sketch", HLL_LG_CONFIG_K)
    )
    return (
        sketches.withColumn(
            "later", F.explode(F.filter(months, lambda m: m > F.col("month")))
        )
        .join(sketches.toDF("later", "later_sketch"), "later")
        .select(
            month_label(F.col("month")).alias("periodo_a"),
            month_label(F.col("later")).alias("periodo_b"),
            intersection_size.alias("shared_persons"),
            F.least(intersection_size / union_size, F.lit(1.0)).alias("similarity"),
        )
    )


def find_frequent_ids(silver: DataFrame, support: float = 0.005) -> DataFrame:
    """Find all ids in at least a ``support`` fraction of rows, and none below half that fraction.

    The sketch has enough counters to keep its error below a tenth of ``support``, and the filter
    threshold is the midpoint of the two bounds.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("id_pcte"),
        F.lit(int(2 / support)),
        F.lit(int(50 / support)),
    )
    return (
        filter_nonempty_ids(silver.select(person_id().alias("id_pcte")))
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("id_pcte", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= F.col("total_rows") * support * 0.75)
    )
