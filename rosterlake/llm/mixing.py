"""Mix sources to target weights using entropy balancing (Hainmueller, Political Analysis, 2012).

Among the sampling rates that meet each source's target word count, those closest in relative
entropy to sampling every document once are ``min(max_copies, exp(multiplier * size))``, with one
multiplier per source. The multipliers minimise a convex dual, and each Newton step takes one
aggregation to compute the gradient and curvature. Rates are then rounded to integer copy counts by
Pareto order sampling (Rosén, 1997), which stops at the document that brings its source
closest to the target.

Only a few values per source are collected to the driver. Text is shuffled only for duplicate IDs,
and a source's documents are never moved to a single partition or sorted.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rosterlake.functions.general import with_pushdown_barrier
from rosterlake.llm.random_keys import with_random_keys
from rosterlake.llm.words import word_count
from rosterlake.sources.scratch import materialize, working_tables

MAX_SOURCES = 100_000

_NEWTON_STEPS = 100
_TOLERANCE = 1e-6
_TICKETS = 1 << 50
_RANGES = 1024

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling ``volume`` times the corpus word count, split by source ``weights``.

    Each document is sampled at most ``max_copies`` times. Any shortfall caused by this cap is
    redistributed to the other sources by weight. Sources without a weight are excluded. ``tilt`` is
    the power applied to document size in the rate's exponent: 1 keeps the mix closest to the corpus
    per document, and 0 per word, which preserves each source's document length distribution.
    """

    weights: Weights
    volume: float = 1.0
    max_copies: int = 4
    tilt: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.volume < 0
            or self.max_copies < 1
            or min(self.weights.values(), default=0) < 0
        ):
            raise ValueError(
                "Needs a volume and weights of 0 or more, and max_copies of 1 or more"
            )


def _collect_sorted_by_source(df: DataFrame) -> list[Row]:
    """Collect a per-source table, sorted by source in code point order with nulls last."""
    rows = df.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return sorted(rows, key=lambda row: (row.source is None, row.source))


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> Weights:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = _collect_sorted_by_source(documents.select("source").distinct())
    return dict(zip((row.source for row in sources), itertools.cycle(pattern)))


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing the excess until no share exceeds its cap."""
    shares = np.zeros(len(weights))
    active = weights > 0
    while active.any():
        shares[active] = (
            (total - shares[~active].sum()) * weights[active] / weights[active].sum()
        )
        over_cap = shares > caps
        if not over_cap.any():
            break
        shares[over_cap] = caps[over_cap]
        active &= ~over_cap
    return shares


class _FittedMix:
    """Fitted per-source parameters that determine each document's copy count."""

    def __init__(self, sizes: DataFrame, config: MixConfig) -> None:
        self.recipe = config
        with working_tables():
            size_counts = materialize(
                sizes.groupBy("source", "size").count(), "size-counts"
            )
            total_words = F.sum(F.col("size") * F.col("count")).alias("words")
            source_totals = _collect_sorted_by_source(
                size_counts.groupBy("source").agg(total_words)
            )
            self.sources = [row.source for row in source_totals]
            self.words = np.array([row.words for row in source_totals], np.int64)
            weights = np.array(
                [config.weights.get(source, 0) for source in self.sources], float
            )
            self.targets = allocate_capped_shares(
                config.volume * self.words.sum(),
                weights,
                config.max_copies * self.words,
            )
            self.multipliers = self._solve_dual(size_counts)
            guaranteed_words = F.floor(self._rate()) * F.col("size") * F.col("count")
            (guaranteed_totals,) = self._sums(
                self._beside(size_counts, multiplier=self.multipliers), guaranteed_words
            )
        self.cuts = self._find_cuts(sizes, self.targets - guaranteed_totals)

    def _beside(self, df: DataFrame, **source_params: np.ndarray) -> DataFrame:
        """Join each source's ``index`` and ``source_params`` onto ``df``.

        The broadcast lookup table has at most ``MAX_SOURCES`` rows.
        """
        names = pa.array(self.sources, pa.string())
        table = pa.table(
            {"name": names, "index": np.arange(len(names)), **source_params}
        )
        source_lookup = F.broadcast(df.sparkSession.createDataFrame(table))
        return df.join(source_lookup, F.col("source").eqNullSafe(F.col("name")))

    def _sums(self, df: DataFrame, *exprs: Column) -> np.ndarray:
        sums = np.zeros((len(exprs), len(self.sources)))
        for index, *values in df.groupBy("index").agg(*map(F.sum, exprs)).collect():
            sums[:, index] = values
        return sums

    def _lever(self) -> Column:
        return F.pow("size", self.recipe.tilt)

    def _uncapped_rate(self) -> Column:
        return F.when(
            F.col("size") > 0, F.exp(F.col("multiplier") * self._lever())
        ).otherwise(0)

    def _rate(self) -> Column:
        return F.least(self._uncapped_rate(), F.lit(self.recipe.max_copies))

    def _solve_dual(self, size_counts: DataFrame) -> np.ndarray:
        """Solve for all multipliers by Newton's method, bisecting if a step leaves its bracket."""
        max_copies = self.recipe.max_copies
        targets = self.targets
        multipliers = np.select(
            [targets <= 0, targets >= max_copies * self.words], [-np.inf, np.inf], 0.0
        )
        # size ** tilt is at least 1, so the root is no farther from 0 than log(target / words).
        is_finite = np.isfinite(multipliers)
        log_ratio = np.log(
            np.divide(targets, self.words, where=is_finite, out=np.ones(len(is_finite)))
        )
        low = np.minimum(2 * log_ratio, 0)
        high = np.maximum(2 * log_ratio, 0)
        expected_words = self._rate() * F.col("size") * F.col("count")
        derivative = F.when(
            self._uncapped_rate() <= max_copies, expected_words * self._lever()
        ).otherwise(0)
        for _ in range(_NEWTON_STEPS):
            expected_totals, curvature = self._sums(
                self._beside(size_counts, multiplier=multipliers),
                expected_words,
                derivative,
            )
            gradient = expected_totals - targets
            unconverged = is_finite & (np.abs(gradient) > _TOLERANCE * targets)
            if not unconverged.any():
                return multipliers
            low = np.where(unconverged & (gradient < 0), multipliers, low)
            high = np.where(unconverged & (gradient > 0), multipliers, high)
            with np.errstate(divide="ignore", invalid="ignore"):
                candidate = multipliers - gradient / curvature
            candidate = np.where(
                (low < candidate) & (candidate < high), candidate, (low + high) / 2
            )
            multipliers = np.where(unconverged, candidate, multipliers)
        raise ArithmeticError(f"The rates did not settle within {_NEWTON_STEPS} steps")

    def _ticket(self) -> Column:
        """Return the Pareto rank for an extra copy (lowest first), or null for an integer rate."""
        probability = self._rate() % 1
        uniform = (F.shiftrightunsigned("key", 12) + 0.5) / (1 << 52)
        odds_numerator = uniform * (1 - probability)
        odds_denominator = probability * (1 - uniform)
        return F.when(
            probability > 0,
            F.floor(odds_numerator / (odds_numerator + odds_denominator) * _TICKETS),
        )

    def _find_cuts(self, sizes: DataFrame, room: np.ndarray) -> np.ndarray:
        """Find the rank cutoff per source that best fills its remaining word budget, ``room``.

        Each pass sums word counts into ``_RANGES`` rank buckets, then narrows the search to the
        bucket in which the budget is exhausted. Documents below the cutoff get an extra copy.
        """
        low = np.zeros(len(room), np.int64)
        high = np.full(len(room), _TICKETS)
        rank = F.col("ticket")
        min_rank = F.col("low")
        max_rank = F.col("high")
        source_window = Window.partitionBy("index").orderBy("range")
        while True:
            cutoff_buckets = (
                self._beside(
                    sizes, multiplier=self.multipliers, low=low, high=high, room=room
                )
                .withColumn("ticket", with_pushdown_barrier(self._ticket()))
                .filter(rank.between(min_rank, max_rank))
                .withColumn(
                    "range",
                    F.floor((rank - min_rank) / (max_rank - min_rank + 1) * _RANGES),
                )
                .groupBy("index", "room", "range")
                .agg(
                    F.min(rank).alias("low"),
                    F.max(rank).alias("high"),
                    F.sum("size").alias("words"),
                )
                .withColumn(
                    "room",
                    F.col("room") - F.sum("words").over(source_window) + F.col("words"),
                )
                .filter(F.col("room") > 0)
                .groupBy("index")
                .agg(F.max(F.struct("low", "high", "room", "words")))
                .collect()
            )
            low, high = np.zeros((2, len(room)), np.int64)
            room, bucket_words = np.zeros((2, len(room)))
            for index, bucket in cutoff_buckets:
                low[index], high[index], room[index], bucket_words[index] = bucket
            if np.array_equal(low, high):
                return low + (2 * room > bucket_words)

    def assign(self, sizes: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target``, ``rate`` and ``copies`` columns to ``sizes``."""
        extra_copy = F.when(self._ticket() < F.col("cut"), 1).otherwise(0)
        return self._beside(
            sizes,
            multiplier=self.multipliers,
            cut=self.cuts,
            source_size=self.words,
            target=self.targets,
        ).withColumns(
            {"rate": self._rate(), "copies": F.floor(self._rate()) + extra_copy}
        )


def _compute_document_sizes(keyed_documents: DataFrame, *extra_cols: str) -> DataFrame:
    return keyed_documents.select(
        "key", "row.source", word_count("row.text").alias("size"), *extra_cols
    )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's sampling plan: ``doc_id``, ``source``, ``size`` in words, the source's
    ``source_size`` and ``target``, and the document's ``rate`` and ``copies``.

    Each source's sampled word count is within half a document of its target, and the plan does not
    depend on input partitioning. A null source is treated like any other. Texts that are null or
    have no words get zero copies. Each row is sampled separately, including duplicate rows and rows
    with a shared or null ID. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    with working_tables() as scratch:
        keyed_documents = with_random_keys(documents, config.seed)
        sizes = scratch.keep(
            materialize(_compute_document_sizes(keyed_documents, "row.doc_id"), "sizes")
        )
    plan = _FittedMix(sizes, config).assign(sizes)
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Resample the documents using the copy counts given by :func:`plan_mix`."""
    keyed_documents = with_random_keys(documents, config.seed)
    with working_tables():
        fitted_mix = _FittedMix(
            materialize(_compute_document_sizes(keyed_documents), "sizes"), config
        )
    exploded_copies = F.explode(
        F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    )
    return (
        fitted_mix.assign(_compute_document_sizes(keyed_documents, "row"))
        .select("row", exploded_copies)
        .select("row.*")
    )
