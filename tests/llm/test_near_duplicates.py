import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlake.llm import near_duplicates
from rosterlake.llm.linking import link_within_groups
from rosterlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from rosterlake.llm.odd_sketch import SimilarityConfig
from rosterlake.operators import skew
from tests.compare import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_words,
    split_words,
)
from tests.made_up import make_dataframe


def brute_force_clusters(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> set[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
        shingles[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    roots = {doc_id: doc_id for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            pair = roots[a], roots[b]
            roots = {
                doc_id: min(pair) if root in pair else root
                for doc_id, root in roots.items()
            }
    return {
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def test_clusters_match_brute_force_when_groups_exceed_block_size(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "TEXTS_PER_BLOCK", 8)
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two words", "éé", "ÉÉ"]
    for length, copies, max_edits in ((120, 160, 6), (40, 30, 2), (3000, 8, 100)):
        original = generate_words(rng, length)
        for _ in range(copies):
            words = original.copy()
            for word in generate_words(rng, rng.randint(0, max_edits)):
                words[rng.randrange(length)] = word
            texts.append(" ".join(words))
    chain_words = generate_words(rng, 200)
    threshold_words = generate_words(rng, 22)
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 100, 7)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:19]),
        " ".join(threshold_words[4:]),
    ]
    corpus = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = near_duplicate_classes(
        documents(spark, corpus.items()), SimilarityConfig(3, 85)
    )
    assert collect_row_counts(result_df) == dict.fromkeys(
        brute_force_clusters(corpus, 3, 85), 1
    )


def test_keeps_one_document_per_cluster_with_nulls_and_duplicate_rows(spark):
    words = generate_words(random.Random(4), 100)
    text = " ".join(words)
    similar_text = " ".join([*words, "more"])
    input_df = documents(
        spark,
        [
            (2, similar_text),
            (1, text),
            (1, text),
            (3, text),
            (None, text),
            (4, None),
            (5, ""),
        ],
    )
    deduped_df = drop_near_duplicates(input_df)
    assert collect_row_counts(deduped_df.select("doc_id")) == {
        (1,): 1,
        (None,): 1,
        (4,): 1,
        (5,): 1,
    }
    assert_extra_columns_preserved(deduped_df, input_df)


def test_removes_duplicate_rows_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    retained_rows = [
        (None, "no id"),
        (None, None),
        (1, "one"),
        (1, "another"),
        (3, None),
    ]
    input_df = documents(
        spark, [*retained_rows * 3, (2, "ONE"), (2, "ONE"), (4, "alone")]
    )
    deduped_df = drop_near_duplicates(input_df).select("doc_id", "text")
    assert collect_row_counts(deduped_df) == dict.fromkeys(
        [*retained_rows, (4, "alone")], 1
    )


def test_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_finds_cross_block_edges_and_merges_components_across_tasks(spark):
    def find_edges(tile):
        ids = set(tile["doc_id"].to_pylist())
        return [(node + 1, node) for node in ids if node + 1 in ids and node != 5]

    members_df = make_dataframe(
        spark, "group bigint, doc_id bigint", [(0, node) for node in range(12)]
    )
    members_df = members_df.withColumn("load", F.lit(0.25))
    roots_df = link_within_groups(members_df, find_edges, edges_per_task=9)
    assert dict(roots_df.collect()) == {
        node: node // 6 * 6 for node in range(12) if node % 6
    }


@pytest.mark.parametrize("union", [20, 400, 5_000, 40_000])
def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_pairs_well_below(union):
    similarity = SimilarityConfig(percent=85)
    rng = np.random.default_rng(union)

    def passes_filter(jaccard_pct: int) -> bool:
        hashes = rng.integers(0, 1 << 64, union, np.uint64)
        intersection_size = union * jaccard_pct // 100
        split = rng.integers(intersection_size, union + 1)
        a = np.sort(hashes[:split])
        b = np.sort(np.delete(hashes, slice(intersection_size, split)))
        sketches = similarity.unpack([similarity.fold(a), similarity.fold(b)])
        differing_bits = np.bitwise_count(sketches[0] ^ sketches[1])
        shares_band = (similarity.band_keys(a) == similarity.band_keys(b)).any()
        return (
            shares_band
            and differing_bits.sum()
            <= similarity.most_bits_apart(len(a), np.array([len(b)]))[0]
        )

    assert all(passes_filter(85) for _ in range(50))
    assert not any(passes_filter(60) for _ in range(50))
