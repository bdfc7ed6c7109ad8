"""Approximate age distributions using mergeable quantile sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTILES = (10, 50, 90)
# The relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000


def estimate_age_quantiles(gold: DataFrame) -> DataFrame:
    """Estimate percentiles of age in days at the cut-off date, per year and centre."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        gold.withColumn(
            "days", F.datediff("fecha_corte", "fecha_nacimiento").cast("long")
        )
        .filter(F.col("days").isNotNull())
        .groupBy("anio", "nombre_centro")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("days", probabilities, RANK_ACCURACY).alias("days"),
        )
        .withColumns(
            {f"p{pct}_days": F.col("days")[i] for i, pct in enumerate(PERCENTILES)}
        )
        .drop("days")
    )
