"""Seeded random row keys that are deterministic across task retries and job reruns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.skew import Lookup, expand_range
from rosterlake.sources.scratch import materialize


def with_random_keys(documents: DataFrame, seed: int) -> DataFrame:
    """Assign each ``row`` its own random 64-bit ``key``, even when ids or rows are duplicated.

    Only rows with a duplicate id (including null) are shuffled, and identical rows are aggregated
    to counts first. The rekeyed rows are materialized to avoid recomputing them on every read.
    """
    keyed = documents.select(
        F.xxhash64(F.lit(seed), "doc_id").alias("key"), F.struct("*").alias("row")
    )
    duplicate_keys = Lookup.of(
        keyed.groupBy("key").count().filter("count > 1").select("key"), "shared-ids"
    )
    if not duplicate_keys.count:
        return keyed
    row_counts = (
        duplicate_keys.join(keyed, ["key"], "left_semi").groupBy("key", "row").count()
    )
    copies = expand_range(row_counts, "copy", F.lit(1).cast("long"), F.col("count"))
    salted_key = F.xxhash64("key", F.to_json("row"), "copy").alias("key")
    rekeyed = materialize(copies.select(salted_key, "row"), "rekeyed")
    return duplicate_keys.join(keyed, ["key"], "left_anti").unionByName(rekeyed)
