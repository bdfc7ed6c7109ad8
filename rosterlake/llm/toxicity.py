"""Toxicity scoring using a string-kernel support vector machine (SVM) with Nystroem landmarks.

The SVM classifies sentences. A text's score is derived from its highest-scoring sentence and its
number of toxic sentences. Labels may apply to single sentences or to longer texts, as in
multiple-instance learning: all sentences of a clean text are negative, and the currently
highest-scoring sentences of a toxic text are positive (Andrews et al., NIPS 2002).

Word counting and sentence selection run in Spark. The driver collects only a fixed number of words,
plus a few bounded-length sentences per sampled text and pass. Scoring requires no shuffle.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.broken_words import SplitWordMerger
from rosterlake.llm.string_kernel import (
    Landmarks,
    Sentence,
    SubsequenceKernel,
    fit_sigmoid,
    fit_svm,
    sentences,
)
from rosterlake.llm.tasks import map_slices, map_texts, to_utf8_bytes
from rosterlake.sources.scratch import materialize, working_tables

THRESHOLD = 0.7

_MAX_CACHED_WORDS = 600_000
_CANDIDATE_WORDS = 4096
_COMMON_WORDS = 16_384
_SENTENCES_PER_TEXT = 8
# In the initial model, one word with this purity is enough to classify a sentence as toxic.
_PURITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the SVM.

    At most ``max_texts`` texts per class are sampled by a hash of their ids. Each of the ``passes``
    reselects every text's highest-scoring sentences and refits. ``cost`` is the penalty for a
    margin violation. Each toxic sentence is augmented with a copy that has a character inserted
    into each word, and the penalty for that copy is scaled by ``disguise_weight``.
    """

    max_texts: int = 4000
    landmarks: int = 256
    passes: int = 2
    cost: float = 3.0
    disguise_weight: float = 0.5
    kernel: SubsequenceKernel = SubsequenceKernel()
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier whose sentence margin is ``bias`` plus a weighted landmark kernel sum.

    The kernel only matches within words, so ``mender`` first rejoins toxic words split by spaces.
    """

    landmarks: Landmarks
    weights: np.ndarray
    bias: float = -1.0
    sigmoid: Sequence[float] = (1.0, 0.0, 0.0, 0.0)
    mender: SplitWordMerger = SplitWordMerger()

    def _map(self, text: Column | str, return_type: str, summarize: Callable) -> Column:
        """Apply ``summarize(margins, word_sets)`` to each text, caching per-word contributions."""

        def make_mapper() -> Callable[[pa.Array], list]:
            word_scores: dict[bytes, float] = {}
            tokenize = self.mender.distinct_words

            def compute_margins(word_sets: list[set[bytes]]) -> np.ndarray:
                return (
                    np.array(
                        [math.fsum(map(word_scores.get, words)) for words in word_sets]
                    )
                    + self.bias
                )

            def score_texts(texts: pa.Array) -> list:
                tokenized = [
                    list(map(tokenize, sentences(text))) for text in texts.to_pylist()
                ]
                if len(word_scores) > _MAX_CACHED_WORDS:
                    word_scores.clear()
                uncached = list(
                    set().union(*itertools.chain(*tokenized)).difference(word_scores)
                )
                sums = (
                    np.einsum("ij,j->i", b, self.weights)
                    for b in self.landmarks.blocks(uncached)
                )
                word_scores.update(
                    zip(
                        uncached,
                        itertools.chain.from_iterable(s.tolist() for s in sums),
                    )
                )
                return [
                    summarize(compute_margins(word_sets), word_sets)
                    for word_sets in tokenized
                ]

            return score_texts

        return map_slices(to_utf8_bytes(text), return_type, make_mapper)

    def _evidence(self, margins: np.ndarray) -> list[float]:
        """Build calibration features from the top margin and the toxic sentence count and share."""
        toxic_count = np.clip(margins + 0.5, 0, 1).sum()
        max_margin = margins.max() if len(margins) else self.bias
        return [
            math.tanh(max_margin),
            math.log1p(toxic_count),
            math.sqrt(toxic_count / (len(margins) + 2)),
        ]

    def explain(self, text: Column | str) -> Column:
        """Return a struct explaining a text's score.

        ``evidence`` holds the calibration features, and ``worst`` lists the ``margin`` and
        ``words`` of the highest-scoring sentences.
        """

        def to_explanation(margins: np.ndarray, word_sets: list[set[bytes]]) -> tuple:
            top_indices = np.argsort(-margins, kind="stable")[:_SENTENCES_PER_TEXT]
            top_sentences = [
                (margins[i], b" ".join(sorted(word_sets[i]))) for i in top_indices
            ]
            return self._evidence(margins), top_sentences

        sentence_schema = "struct<margin: double, words: binary>"
        return self._map(
            text,
            f"struct<evidence: array<double>, worst: array<{sentence_schema}>>",
            to_explanation,
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score as clean ones."""

        def to_probability(margins: np.ndarray, _: list) -> float:
            log_odds = math.sumprod([*self._evidence(margins), 1], self.sigmoid)
            return (1 + math.tanh(log_odds / 2)) / 2

        return self._map(text, "double", to_probability)


def _build_baseline_model(
    n_toxic: int, n_clean: int, kernel: SubsequenceKernel
) -> ToxicityModel:
    """Build a constant model that scores every text as the share of toxic labels."""
    log_odds = (
        math.log(n_toxic / n_clean)
        if n_toxic and n_clean
        else math.inf if n_toxic else -math.inf
    )
    return ToxicityModel(
        Landmarks([], kernel), np.zeros(0), sigmoid=(0.0, 0.0, 0.0, log_odds)
    )


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return a deduplicated sample of ``text`` and ``toxic``, with a deterministic sort ``key``."""
    valid_labels = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    toxic, clean = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(sample_hash, "doc_id")
        .limit(config.max_texts)
        for label in (True, False)
    )
    return (
        texts.select("doc_id", "text")
        .join(F.broadcast(toxic.union(clean)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .repartition(texts.sparkSession.sparkContext.defaultParallelism, "text")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("key", F.xxhash64("text"))
    )


def _distinct_words(text: bytes) -> list[bytes]:
    return list(set().union(*sentences(text)))


def _greedy_set_cover(
    indices_per_text: list[np.ndarray], purity: np.ndarray, max_words: int
) -> list[int]:
    """Greedily select high-purity words that occur in toxic texts not yet covered by others."""
    text_indices = np.arange(len(indices_per_text)).repeat(
        list(map(len, indices_per_text))
    )
    word_indices = np.concatenate(indices_per_text)
    text_weights = np.ones(len(indices_per_text))
    selected: list[int] = []
    while len(selected) < min(max_words, len(purity)):
        gains = (
            np.bincount(word_indices, text_weights[text_indices], len(purity)) * purity
        )
        gains[selected] = -1
        selected.append(best := int(gains.argmax()))
        text_weights[text_indices[word_indices == best]] *= 1 - purity[best] / 2
    return selected


def _vocabulary(text_words: DataFrame) -> tuple[list[bytes], list[bytes], np.ndarray]:
    """Return the candidate words most associated with toxic texts, the vocabulary (candidates plus
    the most common clean words), and each vocabulary word's toxic and clean document frequency.
    """
    toxic_count = F.count_if("toxic")
    clean_count = F.count_if(~F.col("toxic"))
    counts = text_words.groupBy("word").agg(
        toxic_count.alias("hits"), clean_count.alias("misses")
    )
    counts = materialize(counts, "word-counts")
    odds = F.col("hits") / (F.col("misses") + 1)
    ranked_toxic = counts.filter("hits > 0").orderBy(odds.desc(), F.xxhash64("word"))
    ranked_clean = counts.filter("misses > 0").orderBy(
        F.desc("misses"), F.xxhash64("word")
    )
    candidates = ranked_toxic.limit(_CANDIDATE_WORDS).collect()
    vocabulary = sorted({*candidates, *ranked_clean.limit(_COMMON_WORDS).collect()})
    doc_freqs = np.array([(row.hits, row.misses) for row in vocabulary], float)
    return [row.word for row in candidates], [row.word for row in vocabulary], doc_freqs


def _estimate_purity(
    candidates: Landmarks, words: list[bytes], doc_freqs: np.ndarray
) -> np.ndarray:
    """Estimate how reliably each candidate word indicates a toxic text.

    Counts are kernel-smoothed, so estimates for rare words draw on similarly spelled ones.
    """
    smoothed_freqs = np.zeros((len(candidates.words), 2))
    offset = 0
    for block in candidates.blocks(words):
        smoothed_freqs += (block * block).T @ doc_freqs[offset : offset + len(block)]
        offset += len(block)
    return (smoothed_freqs[:, 0] / (smoothed_freqs.sum(axis=1) + 1)) ** 4


def _candidate_indices_per_text(
    text_words: DataFrame, candidates: list[bytes]
) -> list[np.ndarray]:
    """Return the indices of the candidate words that occur in each toxic text."""
    index_lookup = pa.table(
        {"word": candidates, "number": np.arange(len(candidates), dtype=np.int16)}
    )
    indices_per_text = (
        text_words.filter("toxic")
        .join(
            F.broadcast(text_words.sparkSession.createDataFrame(index_lookup)), "word"
        )
        .groupBy("key")
        .agg(F.collect_list("number").alias("numbers"))
    )
    return list(indices_per_text.toArrow().sort_by("key")["numbers"].to_numpy())


def _build_initial_model(
    sample: DataFrame, config: TrainingConfig
) -> ToxicityModel | None:
    """Build the initial model, or return None if either class has no words.

    The landmarks are the words that best cover the toxic texts, plus similarly spelled words.
    """
    word_array = map_texts("text", "array<binary>", _distinct_words)
    text_words = materialize(
        sample.select("key", "toxic", F.explode(word_array).alias("word")), "words"
    )
    candidates, words, doc_freqs = _vocabulary(text_words)
    if not candidates or not doc_freqs[:, 1].any():
        return None
    purity = _estimate_purity(Landmarks(candidates, config.kernel), words, doc_freqs)
    selected = _greedy_set_cover(
        _candidate_indices_per_text(text_words, candidates),
        purity,
        config.landmarks * 3 // 4,
    )
    toxic_landmarks = Landmarks([candidates[i] for i in selected], config.kernel)
    similarity = np.concatenate(
        [block @ purity[selected] for block in toxic_landmarks.blocks(words)]
    )
    similar_words = (
        words[i]
        for i in np.argsort(-similarity * np.log1p(doc_freqs[:, 1]), kind="stable")
    )
    landmark_words = list(dict.fromkeys([*toxic_landmarks.words, *similar_words]))[
        : config.landmarks
    ]
    weights = np.pad(
        purity[selected] / _PURITY_THRESHOLD, (0, len(landmark_words) - len(selected))
    )
    merger = SplitWordMerger(
        toxic_landmarks.words, ordinary=itertools.compress(words, doc_freqs[:, 1])
    )
    return ToxicityModel(
        Landmarks(landmark_words, config.kernel), weights, mender=merger
    )


def _perturb_sentence(sentence: Sequence[bytes], rng: np.random.Generator) -> Sentence:
    """Return the sentence with one random letter inserted into each word."""
    positions = rng.integers(1, [max(len(word), 2) for word in sentence])
    letters = rng.integers(ord("a"), ord("z") + 1, len(sentence)).tolist()
    return [
        w[:i] + bytes([letter]) + w[i:]
        for w, i, letter in zip(sentence, positions, letters)
    ]


def _refit(
    model: ToxicityModel,
    toxic: list[Sentence],
    clean: list[Sentence],
    config: TrainingConfig,
) -> ToxicityModel:
    """Refit the SVM on labelled sentences, keeping the same landmarks."""
    landmarks = model.landmarks
    rng = np.random.default_rng(config.seed)
    perturbed = [_perturb_sentence(sentence, rng) for sentence in toxic]
    sizes = [len(toxic), len(perturbed), len(clean)]
    projection = landmarks.nystroem_map()
    features = landmarks.features([*toxic, *perturbed, *clean], projection)
    costs = config.cost * np.repeat([1, config.disguise_weight, 1], sizes)
    weights, bias = fit_svm(features, np.repeat([1, 1, -1], sizes), costs)
    return replace(model, weights=projection @ weights, bias=bias)


def _mine_training_examples(sample: DataFrame, model: ToxicityModel) -> pa.Table:
    """Collect each text's ``evidence`` and the ``sentences`` to train on under its label.

    Selects the highest-scoring sentence, plus others that are predicted toxic or, in a clean text,
    are hard negatives.
    """
    min_margin = F.when(F.col("toxic"), 0.0).otherwise(-0.9)
    selected = F.filter(
        "found.worst",
        lambda sentence, rank: (rank == 0) | (sentence.margin > min_margin),
    )
    explained = sample.select("key", "toxic", model.explain("text").alias("found"))
    examples = explained.select(
        "key", "toxic", "found.evidence", selected.words.alias("sentences")
    )
    return examples.toArrow().sort_by("key")


def _get_sentences_by_label(examples: pa.Table, label: bool) -> set[bytes]:
    sentence_lists = examples["sentences"].filter(examples["toxic"].to_numpy() == label)
    return set().union(*sentence_lists.to_pylist())


def train_toxicity(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to ``texts`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Rows with no id, no label or no match in the other DataFrame are ignored. An id or text with
    conflicting labels is treated as toxic, and texts are deduplicated. If either class has no
    words, the model scores every text as the share of toxic labels, or 0 if there are none.
    """
    with working_tables():
        sample = materialize(_sample_training_texts(texts, labels, config), "labelled")
        model = _build_initial_model(sample, config)
        if model is None:
            toxic, clean = sample.agg(
                F.count_if("toxic"), F.count_if(~F.col("toxic"))
            ).first()
            return _build_baseline_model(toxic, clean, config.kernel)
        examples, negatives = _mine_training_examples(sample, model), set()
        for _ in range(config.passes):
            negatives |= _get_sentences_by_label(examples, False)
            toxic = list(
                map(bytes.split, sorted(_get_sentences_by_label(examples, True)))
            )
            clean = list(map(bytes.split, sorted(negatives)))
            model = _refit(model, toxic, clean, config)
            examples = _mine_training_examples(sample, model)
    evidence = np.array(examples["evidence"].to_pylist())
    return replace(
        model, sigmoid=fit_sigmoid(evidence, examples["toxic"].to_numpy()).tolist()
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents whose toxicity score is below ``threshold``."""
    return documents.filter(model.score("text") < threshold)
