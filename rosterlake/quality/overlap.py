"""Detect files with overlapping rows, such as a roster resent under a different name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.identity import row_fingerprint
from rosterlake.operators.skew import spread
from rosterlake.schema import PERIOD
from rosterlake.sources.scratch import materialize

TILE_SIZE = 256


def _file_pairs(file_sets: DataFrame, tile: int) -> DataFrame:
    """Generate ordered pairs from each ``files`` set, tiling large sets to parallelise the work."""
    files, tile_size = F.col("files"), F.lit(tile)
    tiles = (
        file_sets.filter(F.size(files) > 1)
        .withColumn("a", F.explode(F.sequence(F.lit(1), F.size(files), tile_size)))
        .withColumn("b", F.explode(F.sequence("a", F.size(files), tile_size)))
        .select(
            *PERIOD,
            "count",
            *(F.slice(files, F.col(side), tile_size).alias(side) for side in "ab"),
        )
    )
    return (
        spread(tiles)
        .withColumn("file_a", F.explode("a"))
        .withColumn("file_b", F.explode("b"))
        .filter(F.col("file_a") < F.col("file_b"))
    )


def find_overlapping_files(silver: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Return the shared fingerprint count and overlap ratios for each file pair within a period.

    To avoid a row-level self-join, fingerprints are counted by the set of files containing them.
    Each distinct set is expanded once, and every pair it generates appears in the result.
    """
    file_sets = materialize(
        silver.groupBy(F.unhex(row_fingerprint()), *PERIOD)
        .agg(F.sort_array(F.collect_set("source_file")).alias("files"))
        .groupBy(*PERIOD, "files")
        .count(),
        "file-sets",
    )
    fingerprint_counts = (
        file_sets.withColumn("file", F.explode("files"))
        .groupBy(*PERIOD, "file")
        .sum("count")
    )
    return (
        _file_pairs(file_sets, tile)
        .groupBy(*PERIOD, "file_a", "file_b")
        .agg(F.sum("count").alias("shared"))
        .join(fingerprint_counts.toDF(*PERIOD, "file_a", "size_a"), [*PERIOD, "file_a"])
        .join(fingerprint_counts.toDF(*PERIOD, "file_b", "size_b"), [*PERIOD, "file_b"])
        .select(
            *PERIOD,
            "file_a",
            "file_b",
            "shared",
            (F.col("shared") / F.col("size_a")).alias("share_of_a"),
            (F.col("shared") / F.col("size_b")).alias("share_of_b"),
        )
    )
