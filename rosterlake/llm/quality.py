"""Quality filtering: reject documents whose statistics are outliers for their language and source.

Two base rules first reject texts that are too short or too repetitive to score. The statistics of
the remaining texts form feature vectors, which are scored against a robust mean and covariance.
Texts are read once; only their statistics are materialized and aggregated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.robust_covariance import (
    chi_square_quantile,
    fit_models,
    squared_mahalanobis_distance,
)
from rosterlake.llm.text_statistics import STATISTICS, text_statistics
from rosterlake.operators.skew import Lookup, with_group_totals
from rosterlake.sources.scratch import materialize, working_tables


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents.

    Each model is fitted to the most central ``support`` fraction of a group's documents. A document
    beyond its model's ``confidence`` quantile is an outlier. Groups with fewer than ``min_peers``
    documents fall back to their language, then to the corpus, and otherwise skip outlier detection.
    Short texts are noisier, so the variance is scaled up, doubling at ``noisy_words`` words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    support: float = 0.75
    confidence: float = 0.9999
    min_peers: int = 50
    noisy_words: int = 50

    def __post_init__(self) -> None:
        if not (0.5 <= self.support < 1 and 0 < self.confidence < 1):
            raise ValueError("Needs 0.5 <= support < 1 and 0 < confidence < 1")


def _features() -> list[tuple[Column, float]]:
    """Return each feature with a standard deviation floor that masks negligible differences."""

    def arcsine_ratio(numerator: str, denominator: Column) -> Column:
        return F.asin(F.sqrt(F.col(numerator) / denominator))

    n_words = F.col("n_words")
    n_chars = F.col("word_chars")
    return [
        (F.log(n_chars / n_words), 0.06),
        (F.log("n_distinct_words") / F.log(n_words + 1), 0.02),
        (arcsine_ratio("n_symbols", n_chars), 0.05),
        (arcsine_ratio("n_letters", n_chars), 0.07),
        (arcsine_ratio("n_capitals", n_chars), 0.07),
        (arcsine_ratio("n_repeat_words", n_words), 0.15),
        (arcsine_ratio("n_dup_lines", F.col("n_lines")), 0.20),
    ]


def _scope_key(*columns: str) -> Column:
    return F.to_json(F.array(*columns).cast("array<string>"))


def _candidate_scopes() -> tuple[Column, Column, Column]:
    """Return the keys of a document's comparison scopes, most specific first."""
    return _scope_key("lang", "source"), _scope_key("lang"), _scope_key()


def _select_scopes(eligible_docs: DataFrame, min_peers: int) -> DataFrame:
    """Map each language and source ``group`` to the narrowest ``scope`` with enough documents."""
    groups = eligible_docs.groupBy("lang", "source").count()
    group_key, language_key, corpus_key = _candidate_scopes()
    counts = groups.select(
        group_key.alias("group"), language_key.alias("language"), "count"
    )
    scope = (
        F.when(F.col("count") >= min_peers, F.col("group"))
        .when(F.col("in_language") >= min_peers, F.col("language"))
        .when(F.lit(eligible_docs.count() >= min_peers), corpus_key)
    )
    totals = with_group_totals(
        counts, ["language"], in_language=(F.sum, F.col("count"))
    )
    return totals.select("group", scope.alias("scope")).dropna()


def _apply_quality_rules(stats: DataFrame, rules: QualityRules) -> DataFrame:
    features, min_stddevs = zip(*_features())
    n_words = F.col("n_words")
    is_eligible = ~F.col("base_failed")
    rows = stats.withColumn("vector", F.when(is_eligible, F.array(*features)))
    scope_lookup = Lookup.of(
        _select_scopes(rows.filter(is_eligible), rules.min_peers), "scopes"
    )
    peers = rows.filter(is_eligible).select(
        F.explode(F.array(*_candidate_scopes())).alias("scope"), "vector"
    )
    active_scopes = scope_lookup.view(lambda df: df.select("scope").distinct())
    vectors = materialize(active_scopes.join(peers, ["scope"], "left_semi"), "vectors")
    models = fit_models(vectors, min_stddevs, rules.support)

    scoped = scope_lookup.join(
        rows.withColumn("group", _candidate_scopes()[0]), ["group"], "left"
    )
    length_weight = F.try_divide(n_words, n_words + rules.noisy_words)
    distance = F.sqrt(squared_mahalanobis_distance(len(features)) * length_weight)
    threshold = chi_square_quantile(rules.confidence, len(features)) ** 0.5
    return (
        models.join(scoped, ["scope"], "left")
        .withColumn("distance", distance)
        .withColumn(
            "kept",
            is_eligible & F.coalesce(F.col("distance") <= threshold, F.lit(True)),
        )
        .select("doc_id", *STATISTICS, "base_failed", "scope", "distance", "kept")
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, the comparison ``scope``, the
    Mahalanobis ``distance`` within that scope, and ``kept`` for each input row.

    Texts that are null or have no words fail the base rules. Documents that fail them have a null
    distance and are excluded from model fitting; those that pass but have no scope are kept. Null
    languages and sources are grouped like any other value, ids are passed through unchanged, and
    duplicate rows are counted once per occurrence.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < max(rules.min_words, 1)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    keys = ("doc_id", "lang", "source")
    stats = documents.select(*keys, text_statistics("text").alias("counts"))
    with working_tables() as scratch:
        stats = materialize(
            stats.select(*keys, "counts.*").withColumn("base_failed", base_failed),
            "text-counts",
        )
        return scratch.keep(materialize(_apply_quality_rules(stats, rules), "quality"))
