import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlake.llm.fingerprints import Fingerprinter, to_hex
from tests.compare import get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.made_up import make_dataframe


@pytest.mark.parametrize("bits", [1, 4])
def test_similarity_is_unbiased_for_sets_much_smaller_and_larger_than_bin_count(
    spark, bits
):
    fingerprinter = Fingerprinter(shingle_words=1, bits=bits)
    rows = []
    for union_size in (4, 40, 1000):
        for trial in range(40):
            words = [f"{union_size}-{trial}-{i}" for i in range(union_size)]
            rows.append(
                (
                    union_size,
                    " ".join(words[: union_size * 3 // 4]),
                    " ".join(words[union_size // 4 :]),
                )
            )
    pairs = make_dataframe(spark, "size int, a string, b string", rows)
    results = pairs.select(
        "size", fingerprinter.likeness(fingerprinter.of("a"), fingerprinter.of("b"))
    ).collect()
    for union_size in (4, 40, 1000):
        estimates = [similarity for size, similarity in results if size == union_size]
        assert (
            np.mean(estimates) == pytest.approx(0.5, abs=0.03)
            and np.std(estimates) < 0.09
        )


def test_fingerprints_match_for_equal_texts_and_differ_for_unrelated_texts(spark):
    fingerprinter = Fingerprinter()
    long_text = generate_text(random.Random(15), 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        long_text,
        long_text[: len(long_text) // 2],
    ]
    input_df = documents(spark, enumerate(texts)).withColumn(
        "print", fingerprinter.of("text")
    )
    similarity = fingerprinter.likeness(
        F.col("print"), fingerprinter.of(F.lit(long_text))
    )
    result = input_df.select("doc_id", to_hex(F.col("print")), similarity)
    _, fingerprints, similarities = zip(*sorted(result.collect()))
    assert all(
        re.fullmatch("[0-9a-f]{256}", fingerprint) for fingerprint in fingerprints
    )
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        4,
        9,
        9,
        11,
    ]
    assert 0 <= min(similarities) and max(similarities[:9]) < 0.08
    assert similarities[9:] == (1, 1, pytest.approx(0.5, abs=0.1))
    assert not re.search("Python|Exchange", get_executed_plan(result))
    assert documents(spark, []).select(fingerprinter.of("text")).collect() == []
