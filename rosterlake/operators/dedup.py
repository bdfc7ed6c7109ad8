"""Deduplicate rows by fingerprint.

A row may have a huge number of duplicates, so no step here shuffles all copies of a row into one
task. Every window key includes the period, although the fingerprint implies it, so that period
filters can be pushed down through the window to the scan.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterlake.functions.general import with_pushdown_barrier, reusable
from rosterlake.functions.identity import row_fingerprint, short_fingerprint
from rosterlake.operators.enrich import AllowList, enrich, is_in_scope
from rosterlake.operators.sieve import mask_bloom_key, split_repeated
from rosterlake.operators.skew import expand_range
from rosterlake.rules import DEFAULT_RULES, Rules
from rosterlake.schema import FIELDS, FINGERPRINT_KEY, SILVER_COLUMNS
from rosterlake.session import use_bulk_settings
from rosterlake.sources.scratch import materialize, materialize_compact


@reusable
def survivor_order() -> list[Column]:
    """Order rows with the same fingerprint by file name descending, breaking ties on the fields."""
    return [F.desc("source_file"), *(F.asc_nulls_last(name) for name in FIELDS)]


def fingerprint_window(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy(*FINGERPRINT_KEY, *extra_keys).orderBy(*survivor_order())


def deduplicate_by_fingerprint(silver: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the first-ranked row per fingerprint and ``extra_keys``, with its ``row_hash``.

    Spark plans this as a group limit: each task keeps one row per fingerprint before the shuffle.
    """
    return (
        silver.withColumn("row_hash", row_fingerprint())
        .withColumn("rn", F.row_number().over(fingerprint_window(*extra_keys)))
        .filter(F.col("rn") == 1)
        .drop("rn")
    )


def to_gold(
    silver: DataFrame, allow_list: AllowList, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate, enrich and filter Silver into Gold, retaining ``row_hash``.

    The scope filter runs after ranking, because a row can be outranked by one from another centre
    whose fields concatenate to the same string.
    """
    return enrich(deduplicate_by_fingerprint(silver), allow_list, rules).filter(
        is_in_scope()
    )


def split_duplicate_candidates(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split Silver into rows known to be unique and the few duplicate candidates to rank.

    Candidates are found by counting short hashes; a collision only causes unnecessary ranking.
    Only the hashes are shuffled, regardless of the number of duplicates.
    """
    return split_repeated(silver, short_fingerprint())


def to_gold_prefiltered(
    silver: DataFrame, allow_list: AllowList, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the same rows as :func:`to_gold`, shuffling only the duplicate candidates.

    The enriched rows are materialized with their short hash, so each later pass is a plain scan.
    """
    key = with_pushdown_barrier(mask_bloom_key(short_fingerprint()))
    keyed = enrich(silver, allow_list, rules).withColumn("key", key)
    unique_rows, candidates = split_repeated(
        materialize_compact(keyed, "enriched"), F.col("key")
    )
    deduped = materialize_compact(
        deduplicate_by_fingerprint(candidates.drop("key")).drop("row_hash"), "winners"
    )
    gold = unique_rows.drop("key").unionByName(deduped).filter(is_in_scope())
    added_cols = gold.columns[len(silver.columns) :]
    return gold.select(
        *silver.columns, row_fingerprint().alias("row_hash"), *added_cols
    )


def find_duplicate_candidates(df: DataFrame, silver: DataFrame) -> DataFrame:
    """Materialize the rows of ``silver`` that may share a fingerprint with a row in ``df``."""
    key = short_fingerprint()
    with use_bulk_settings(silver.sparkSession):
        keys = materialize(df.select(key.alias("key")).distinct(), "keys")
        keyed = silver.withColumn("key", with_pushdown_barrier(key))
        return materialize(
            keyed.join(keys.hint("merge"), "key", "semi").drop("key"), "rivals"
        )


def rank_distinct_rows(silver: DataFrame, count_col: str | None = None) -> DataFrame:
    """Return each distinct row with its ``row_hash``, ``copies`` and the first copy's ``rn``.

    For pre-aggregated input, ``count_col`` holds the number of rows each input row represents.
    """
    counted = silver.groupBy(*SILVER_COLUMNS).agg(
        (F.sum(count_col) if count_col else F.count("*")).alias("copies")
    )
    running_window = fingerprint_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counted.withColumn("row_hash", row_fingerprint()).withColumn(
        "rn", F.sum("copies").over(running_window) - F.col("copies") + 1
    )


def _expand_duplicate_copies(ranked: DataFrame) -> DataFrame:
    rank, copies = F.col("rn"), F.col("copies")
    expanded = expand_range(
        ranked.filter(copies > 1), "copy_rn", rank + 1, rank + copies - 1
    )
    return expanded.withColumn("rn", F.col("copy_rn")).drop("copy_rn")


def filter_first_ranked(ranked: DataFrame) -> DataFrame:
    """Return the first-ranked row per fingerprint from :func:`rank_distinct_rows`."""
    return ranked.filter(F.col("rn") == 1).drop("copies")


def duplicates(ranked: DataFrame) -> DataFrame:
    """Return the discarded duplicates from :func:`rank_distinct_rows`, one ranked row per copy."""
    return (
        ranked.filter(F.col("rn") > 1)
        .unionByName(_expand_duplicate_copies(ranked))
        .drop("copies")
    )


def rank_duplicates(silver: DataFrame) -> DataFrame:
    """Return every Silver row with its ``row_hash`` and its rank ``rn`` within that fingerprint."""
    ranked = rank_distinct_rows(silver)
    return ranked.unionByName(_expand_duplicate_copies(ranked)).drop("copies")
