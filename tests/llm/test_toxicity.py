"""Toxicity classifier tests on synthetic text, with mild insults standing in for toxic language."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from rosterlake.llm.broken_words import SplitWordMerger
from rosterlake.llm.string_kernel import Landmarks, SubsequenceKernel, sentences
from rosterlake.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    drop_toxic,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.made_up import make_dataframe

INSULTS = ("idiot", "nincompoop", "worthless", "halfwit")
LABELS = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    clean = [generate_text(rng, 12) for _ in range(400)]
    toxic = [
        f"{generate_text(rng, 5)} {insult} {generate_text(rng, 5)}."
        for insult in INSULTS * 30
    ]
    texts = [
        *enumerate([*toxic, *clean, *EDGE_CASE_TEXTS]),
        (None, "no id"),
        (0, toxic[0]),
    ]
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id, _ in texts[:-2]]
    labels += [(0, 0), (1, None), (None, 1), (9999, 1)]
    return train_toxicity(
        documents(spark, texts),
        make_dataframe(spark, LABELS, labels),
        TrainingConfig(300, 64),
    )


def score_texts(spark, model, texts) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored_df.collect())]


def test_detects_insults_regardless_of_obfuscation_or_position(spark, model):
    rng = random.Random(8)
    obfuscated = [
        "IDIOT!",
        "i.d.i.o.t",
        "h a l f w i t",
        "idiiot",
        "worthlxess",
        "nincoompoop",
    ]
    obfuscated += ["half\N{ZERO WIDTH SPACE}wit", "w-o-r-t-h-l-e-s-s", "ｉｄｉｏｔ"]
    obfuscated += ["id iot", "i diot", "hal fw it", "wor thl ess", "Nin-com poop"]
    texts = [
        f"{generate_text(rng, 4)} {word} {generate_text(rng, 4)}"
        for word in (*INSULTS, *obfuscated)
    ]
    texts.append(generate_text(rng, 30_000) + " You worthless idiot")
    assert min(score_texts(spark, model, texts)) >= THRESHOLD


def test_keeps_clean_and_edge_case_texts(spark, model):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        "...",
        *(generate_text(rng, count) for count in (3, 10, 100, 30_000)),
    ]
    scores = score_texts(spark, model, texts)
    assert 0 <= min(scores) and max(scores) < 0.3 and scores[0] == scores[1]
    input_df = documents(
        spark, [(1, "a halfwit"), (2, None), (None, "fine"), (None, "fine")]
    )
    filtered_df = drop_toxic(input_df, model)
    assert Counter(row.doc_id for row in filtered_df.collect()) == {2: 1, None: 2}
    assert_extra_columns_preserved(filtered_df, input_df)


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 1), (2, 0)], 0.5)])
def test_score_falls_back_to_class_prior_when_a_class_has_no_words(
    spark, labels, score
):
    train_df = documents(spark, [(1, "idiot"), (2, None)] if labels else [])
    model = train_toxicity(train_df, make_dataframe(spark, LABELS, labels))
    assert score_texts(spark, model, ["idiot", None, "\N{BULLET}"]) == [score] * 3


def test_kernel_sums_gap_weighted_common_subsequences():
    kernel = SubsequenceKernel()
    words = ["idiot", "idiiot", "banana", "a", "réeuxé"]

    def extract_features(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for indices in itertools.combinations(range(len(padded)), 3):
            if (gaps := indices[2] - indices[0] - 2) <= kernel.max_gaps:
                weights["".join(padded[i] for i in indices)] += kernel.decay**gaps
        return weights

    vectors = list(map(extract_features, words))
    gram = np.array(
        [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    )
    expected = (
        gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    ) ** kernel.power
    landmarks = Landmarks([word.encode() for word in words], kernel)
    np.testing.assert_allclose(next(landmarks.blocks(landmarks.words)), expected)
    embeddings = landmarks.features(
        [[word] for word in landmarks.words], landmarks.nystroem_map()
    )
    np.testing.assert_allclose(embeddings @ embeddings.T, expected, atol=1e-6)


@pytest.mark.parametrize(
    ("sentence", "mended"),
    [
        (b"an id iot", b"an idiot"),
        (b"id id iot s id", b"id idiots"),
        (b"wor th less", b"worthless"),
        (b"it is worth less iot", b"it is worth less iot"),
        (b"iot id", b"iot id"),
        (b"", b""),
    ],
)
def test_merges_split_words_unless_all_fragments_are_common_words(sentence, mended):
    merger = SplitWordMerger(
        [b"idiot", b"idiots", b"worthless"], ordinary=[b"id", b"worth", b"less"]
    )
    assert merger.distinct_words(sentence.split()) == set(mended.split())


def test_sentence_length_is_capped_without_losing_text():
    result = list(sentences(b"One, two. T h r e e!\n" + b"ab" * 40 + b" word" * 100))
    assert result[:2] == [[b"one", b"two"], [b"three"]]
    assert [len(sentence) for sentence in result[2:]] == [48, 48, 8]
