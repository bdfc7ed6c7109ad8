import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rosterlake.llm.quality import evaluate_quality
from rosterlake.llm.robust_covariance import (
    chi_square_cdf,
    chi_square_quantile,
    fit_models,
)
from rosterlake.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    split_words,
)


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_implementation(spark):
    rng = random.Random(10)
    fragments = ["a ", "a ", "b ", "A ", "#$ ", "\n", "\r\n", " \n", "🏥<"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=count)) for count in range(150)),
    ]
    stats_df = documents(spark, enumerate(texts)).select(
        "text", text_statistics("text")
    )
    assert all(
        counts[:5] == reference_quality_counts(text)
        for text, counts in stats_df.collect()
    )


def test_quality_is_evaluated_per_language_and_source(spark):
    rng = random.Random(11)

    def generate_table_text() -> str:
        return " | ".join(generate_words(rng, 200))

    cases = [
        (generate_text(rng, rng.randint(20, 400)), "en", "web", True)
        for _ in range(200)
    ]
    cases += [(generate_table_text(), "en", "web", False) for _ in range(30)]
    cases += [(generate_text(rng, 200).upper(), "en", "web", False) for _ in range(10)]
    cases += [(generate_table_text(), None, None, True) for _ in range(55)]
    cases += [
        (generate_text(rng, 200), None, None, False),
        (generate_text(rng, 30_000), "en", "web", True),
    ]
    cases += [
        (generate_text(rng, 200), "en", "rare", True),
        (generate_table_text(), "en", "rare", False),
    ]
    cases += [
        (generate_text(rng, 200), "xx", "web", True),
        ("a b c d e " * 9, "en", "web", False),
    ]
    cases += [(text, "en", "web", False) for text in EDGE_CASE_TEXTS]
    rows = [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)]
    results = evaluate_quality(
        documents(spark, [*rows, rows[0], (None, *rows[1][1:])])
    ).collect()
    expected = [
        *((doc_id, case[3]) for doc_id, case in enumerate(cases)),
        (0, True),
        (None, True),
    ]
    assert Counter((row.doc_id, row.kept) for row in results) == Counter(expected)
    assert {row.scope for row in results} == {
        '["en","web"]',
        "[null,null]",
        '["en"]',
        "[]",
    }
    assert sum(row.base_failed for row in results) == len(EDGE_CASE_TEXTS) + 1


@pytest.mark.parametrize("count", [0, 2])
def test_keeps_documents_when_too_few_to_fit_model(spark, count):
    input_df = documents(
        spark, enumerate([generate_text(random.Random(1), 20)] * count)
    )
    assert (
        evaluate_quality(input_df).select("distance", "kept").collect()
        == [(None, True)] * count
    )


def test_robust_covariance_is_c_step_fixed_point_and_ignores_outliers(spark):
    rng = np.random.default_rng(12)
    true_covariance = np.array([[1, 0.8], [0.8, 1]])
    outliers = rng.normal(6, 0.2, (900, 2))
    points = np.vstack(
        [rng.multivariate_normal([0, 0], true_covariance, 4000), outliers]
    )
    vectors_df = spark.createDataFrame(
        pa.table({"scope": ["a"] * len(points), "vector": list(points)})
    )
    model = fit_models(vectors_df, [1e-3, 1e-3], 0.75).table.first()
    whitening = np.reshape(model.whitening, (2, 2))
    distances = np.square((points - model.centre) @ whitening.T).sum(axis=1)
    support = points[distances.argsort()[: math.ceil(0.75 * len(points))]]
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 2), 4)
    np.testing.assert_allclose(model.centre, support.mean(axis=0), atol=0.03)
    covariance = np.linalg.inv(whitening.T @ whitening)
    np.testing.assert_allclose(
        covariance, consistency_factor * np.cov(support.T), atol=0.06
    )
    assert (
        distances[4000:].min()
        > chi_square_quantile(0.999, 2)
        == pytest.approx(13.8155, 1e-4)
    )
