"""Tests for the predefined queries and the pipeline on the sample corpus."""

import hashlib
import os
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rosterlake.llm import queries
from rosterlake.llm.bpe import DEFAULT_RANKS
from rosterlake.llm.sql import NEAR_DUPLICATE_CLASSES
from rosterlake.llm.transducer import read_ranks
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_words
from tests.llm.test_bpe import build_encoding
from tests.made_up import make_dataframe


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=["doc_id", column_name]
    )
    return dict(zip(*table.to_pydict().values()))


def test_near_duplicates_match_all_pairs_comparison(spark, medium):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium}/documents.parquet'"
        )
        expected = connection.sql(NEAR_DUPLICATE_CLASSES).to_arrow_table()
    assert_same_rows(queries.near_duplicates(spark, medium), expected)


def test_token_digests(spark, small):
    encoding = build_encoding(
        read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
    )
    expected = []
    for doc_id, text in column(small, "documents", "text").items():
        token_ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert sorted(queries.token_round_trip(spark, small).collect()) == sorted(expected)


def test_shards_contain_all_documents(spark, small):
    texts = {
        doc_id: text.encode()
        for doc_id, text in column(small, "documents", "text").items()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert (
        sorted(row[:3] for row in queries.shuffled_shards(spark, small).collect())
        == expected
    )


def test_toxicity_is_accurate_on_held_out_labels(spark, medium):
    labels = column(medium, "labels", "toxic")
    rows = queries.toxicity_scores(spark, medium).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 2 * false_negatives and false_positives <= 1


def test_quality_filter_agrees_with_labels(spark, medium):
    labels = column(medium, "labels", "quality")
    rows = queries.quality_verdicts(spark, medium).filter("NOT base_failed").collect()
    misclassified = [
        row.kept != labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert sum(misclassified) <= 0.02 * len(misclassified)


def test_pipeline_applies_each_stage_and_retains_only_final_checkpoint(
    spark, small, monkeypatch
):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs, sf_dir):
            assert docs.dtypes == queries.read_corpus(spark, sf_dir).dtypes
            stage_inputs[name] = docs.collect()
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    result = corpus_pipeline.run(spark, small).collect()
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    raw, non_toxic, trimmed, deduped, mixed = stage_inputs.values()

    def count_words(rows: list) -> int:
        return sum(len(split_words(row.text)) for row in rows)

    assert set(non_toxic) < set(raw) and count_words(trimmed) < count_words(non_toxic)
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert set(mixed) <= set(deduped) <= set(trimmed)
    assert count_words(mixed) == pytest.approx(1.5 * count_words(deduped), rel=0.03)
    assert sorted(row.doc_id for row in result) == sorted(row.doc_id for row in mixed)
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in result
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_pipeline_handles_nulls_duplicates_column_collisions_and_empty_input(
    spark, tmp_path, texts
):
    rows = [*enumerate(texts), *enumerate(texts), *((None, "no id") for _ in texts[:1])]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_dataframe(spark, "doc_id bigint, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in result} == {
        doc_id for doc_id, text in rows if split_words(text)
    }
    assert all(row.round_trip for row in result)
