"""Ready-to-run queries over a folder containing ``documents.parquet`` and ``labels.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.bpe import Tokenizer
from rosterlake.llm.licenses import scan_licenses
from rosterlake.llm.line_dedup import find_repeated_runs
from rosterlake.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from rosterlake.llm.near_duplicates import near_duplicate_classes
from rosterlake.llm.odd_sketch import SimilarityConfig
from rosterlake.llm.quality import evaluate_quality
from rosterlake.llm.sharding import write_shards
from rosterlake.llm.tasks import to_utf8_bytes
from rosterlake.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from rosterlake.sources.folder import escape_glob
from rosterlake.sources.scratch import scratch_path
from rosterlake.sources.tables import table_path

SHARDS = 8


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(escape_glob(table_path(folder, table)))


def is_held_out() -> Column:
    """Flag a deterministic third of the documents as the holdout set for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labels, excluding the holdout set."""
    labels = read_corpus(spark, folder, "labels").filter(~is_held_out())
    return train_toxicity(read_corpus(spark, folder), labels)


def default_mix_config(documents: DataFrame) -> MixConfig:
    """Target 150% of the corpus, with at most 2 copies per document and source weights cycling 3, 1, 2."""
    return MixConfig(
        assign_cyclic_weights(documents, (3, 1, 2)), volume=1.5, max_copies=2
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicate_classes(read_corpus(spark, sf_dir), similarity)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix."""
    documents = read_corpus(spark, sf_dir)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_mix(documents, default_mix_config(documents)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    round_trip = Tokenizer(spark).round_trip("text").alias("both")
    encoded = (
        read_corpus(spark, sf_dir)
        .select("doc_id", round_trip)
        .select("doc_id", "both.*")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = build_toxicity_model(spark, sf_dir).score("text")
    return (
        read_corpus(spark, sf_dir)
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
    )


def shuffled_shards(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the corpus as shuffled shards balanced by row count and return a per-slot manifest."""
    path = path or scratch_path(spark, "shards")
    return write_shards(read_corpus(spark, sf_dir), path, SHARDS).select(
        "doc_id",
        (F.length(to_utf8_bytes("text")).cast("long") + 1).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(read_corpus(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the quality rules."""
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(read_corpus(spark, sf_dir))
    distance = F.round("distance", 4).alias("distance")
    return results.select("doc_id", *stat_columns, "base_failed", "kept", distance)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus; return each document and its removed runs."""
    return find_repeated_runs(read_corpus(spark, sf_dir))
