"""K-means clustering of centres by their age and insurance tier distributions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.demographics import AGE_BANDS, UNKNOWN_AGE_BAND
from rosterlake.functions.periods import is_calendar_month
from rosterlake.schema import PERIOD, TIERS
from rosterlake.sources.scratch import materialize

SEGMENTS = 4
SEEDS = range(20)

_SHARE_FEATURES = (
    *(("grupo_etario", band) for band in (*AGE_BANDS, UNKNOWN_AGE_BAND)),
    *(("tramo", tier) for tier in TIERS),
)


def centre_profiles(gold: DataFrame) -> DataFrame:
    """Build a ``profile`` of age band and tier shares for each centre and calendar month."""
    shares = (
        F.sum(F.when(F.col(name) == value, F.col("count")).otherwise(0))
        / F.sum("count")
        for name, value in _SHARE_FEATURES
    )
    return (
        gold.filter(is_calendar_month())
        .groupBy(*PERIOD, "nombre_centro", "grupo_etario", "tramo")
        .count()
        .groupBy(*PERIOD, "nombre_centro")
        .agg(F.sum("count").alias("enrolments"), F.array(*shares).alias("profile"))
    )


def _assign_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add each profile's ``segment``, retrying with the next seed if any cluster is empty."""
    if profiles.select("profile").distinct().count() <= num_segments:
        distinct = profiles.select("profile").distinct()
        numbered = distinct.withColumn(
            "segment", F.row_number().over(Window.orderBy("profile"))
        )
        return profiles.join(numbered, "profile")
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    for seed in SEEDS:
        model = KMeans(k=num_segments, seed=seed, maxIter=200, tol=0.0).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model.transform(features_df).withColumn(
                "segment", F.col("prediction") + 1
            )
    raise RuntimeError(f"No start gave {num_segments} non-empty segments")


def segment_centres(gold: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Return each centre's monthly ``segment`` and Euclidean ``distance`` to its centroid."""
    assigned = _assign_segments(
        materialize(centre_profiles(gold), "centre-profiles"), num_segments
    )
    centroid = F.array(
        *(F.avg(F.col("profile")[i]) for i in range(len(_SHARE_FEATURES)))
    )
    centroids = assigned.groupBy("segment").agg(centroid.alias("mean"))
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.join(F.broadcast(centroids), "segment").select(
        *PERIOD, "nombre_centro", "enrolments", "segment", distance.alias("distance")
    )
