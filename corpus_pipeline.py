"""Pipeline that turns raw documents into a tokenized training mix.

Each stage is materialized to shared storage before the next one reads it, so losing an executor
only reruns tasks from the current stage.

Null and empty texts pass through the first three stages and are excluded from the mix. Near dedup
keeps one of each set of duplicate rows. Rows with a null id are processed normally but never match
as near duplicates. A null source is treated as its own source. Extra columns, whatever their
names, are passed through until tokenization. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.bpe import Tokenizer
from rosterlake.llm.line_dedup import remove_repeated_runs
from rosterlake.llm.mixing import mix_sources
from rosterlake.llm.near_duplicates import drop_near_duplicates
from rosterlake.llm.queries import read_corpus, default_mix_config, build_toxicity_model
from rosterlake.llm.toxicity import drop_toxic
from rosterlake.sources.scratch import materialize, working_tables


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model built from the labels in ``sf_dir``."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and recompute ``n_chars``."""
    return remove_repeated_runs(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep their original id."""
    return mix_sources(docs, default_mix_config(docs))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips. Null text is treated as empty."""
    text = F.coalesce("text", F.lit(""))
    metadata_cols = ("doc_id", "lang", "source")
    round_trip_result = Tokenizer(spark).round_trip(text).alias("both")
    return docs.select(*metadata_cols, "text", round_trip_result).select(
        *metadata_cols,
        F.col("both.ids").alias("token_ids"),
        F.size("both.ids").cast("long").alias("n_tokens"),
        (F.col("both.decoded") == text).alias("round_trip"),
    )


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, releasing each intermediate table once the next is written."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_corpus(spark, sf_dir)
        name, stage = STAGES[num_stages - 1]
        with working_tables() as scope:
            return scope.keep(
                materialize(stage(spark, run_stages(num_stages - 1), sf_dir), name)
            )

    return run_stages(len(STAGES))
