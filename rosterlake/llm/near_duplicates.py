"""Near-duplicate detection using MinHash LSH, odd sketch filtering and exact Jaccard verification.

1. Compute each document's LSH band keys and odd sketch in a single pass over the texts.
2. Deduplicate documents with identical shingle sets, keeping the lowest id.
3. Within each LSH bucket, cluster pairs whose sketches are close enough in Hamming distance.
4. Re-read only the texts in those clusters and link them by comparing their full shingle sets.

Steps 3 and 4 run on the size-bounded tiles provided by :mod:`rosterlake.llm.linking`.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.linking import link_within_groups
from rosterlake.llm.odd_sketch import SKETCH_TYPE, SimilarityConfig
from rosterlake.llm.tasks import map_texts, to_utf8_bytes
from rosterlake.operators.skew import Lookup, lookup_join
from rosterlake.sources.scratch import materialize, working_tables

SKETCHES_PER_BLOCK = 512
TEXTS_PER_BLOCK = 128
TEXT_BYTES_PER_BLOCK = 4 << 20

_DOCUMENT = ["doc_id", "text_hash"]


def _task_load(fraction: Column) -> Column:
    """Cast a load fraction to decimal so that its sums don't depend on row order."""
    return fraction.cast("decimal(18, 9)")


def _find_spanning_links(
    similarity: SimilarityConfig,
    tile: pa.Table,
    sizes: np.ndarray,
    sketches: list[bytes],
    verify_pair: Callable[[int, int], bool],
) -> Iterator[tuple[int, int]]:
    """Yield verified links between rows with similar sketches, skipping already connected pairs."""
    doc_ids = tile["doc_id"].to_pylist()
    components = tile["piece"].to_numpy().copy()
    bits = similarity.unpack(sketches)
    for i in range(len(doc_ids) - 1):
        candidates = i + np.flatnonzero(components[i:] != components[i])
        if not len(candidates):
            continue
        distances = np.bitwise_count(bits[candidates] ^ bits[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[
            distances <= similarity.most_bits_apart(sizes[i], sizes[candidates])
        ]:
            if components[j] != components[i] and verify_pair(i, j):
                components[components == components[j]] = components[i]
                yield doc_ids[j], doc_ids[i]


def _link_sketches(
    similarity: SimilarityConfig, tile: pa.Table
) -> Iterator[tuple[int, int]]:
    sizes = tile["n_shingles"].to_numpy()
    sketches = tile["sketch"].to_pylist()
    return _find_spanning_links(similarity, tile, sizes, sketches, lambda i, j: True)


def _link_texts(
    similarity: SimilarityConfig, tile: pa.Table
) -> Iterator[tuple[int, int]]:
    shingles = list(map(similarity.shingles, tile["text"].to_pylist()))
    sizes = np.array(list(map(len, shingles)))
    sketches = list(map(similarity.fold, shingles))
    return _find_spanning_links(
        similarity,
        tile,
        sizes,
        sketches,
        lambda i, j: similarity.confirms(shingles[i], shingles[j]),
    )


def _build_lsh_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return the members of multi-document LSH buckets, deduplicating buckets by membership."""
    band_entries = distinct_sets.select("doc_id", F.explode("bands").alias("group"))
    candidate_buckets = (
        band_entries.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.min("doc_id").alias("first"),
            F.bit_xor(F.xxhash64("doc_id")).alias("members"),
        )
        .filter(F.col("size") > 1)
        .groupBy("size", "first", "members")
        .agg(F.min("group").alias("group"))
    )
    return (
        lookup_join(
            band_entries, candidate_buckets.select("group"), ["group"], "left_semi"
        )
        .join(distinct_sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
        .withColumn("load", _task_load(F.lit(1 / SKETCHES_PER_BLOCK)))
    )


def _get_cluster_texts(
    documents: DataFrame, distinct_sets: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the texts in each candidate cluster found by sketch comparison."""
    members = roots.union(roots.select("root", "root").distinct()).toDF(
        "doc_id", "group"
    )
    texts = documents.select("doc_id", "text_hash", to_utf8_bytes("text").alias("text"))
    block_fraction = F.greatest(
        F.length("text") / TEXT_BYTES_PER_BLOCK, F.lit(1 / TEXTS_PER_BLOCK)
    )
    return (
        lookup_join(
            texts, members.join(distinct_sets.select(_DOCUMENT), "doc_id"), _DOCUMENT
        )
        .dropDuplicates(_DOCUMENT)
        .select("group", "doc_id", "text", _task_load(block_fraction).alias("load"))
    )


def _document_key() -> tuple[Column, Column]:
    """Return the composite document key. The hash distinguishes texts that share an id."""
    return F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")


def _classify_documents(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    documents = documents.select(*_document_key(), "text")
    summary = map_texts("text", SKETCH_TYPE, similarity.summarize).alias("summary")
    with working_tables() as scratch:
        summaries = materialize(
            documents.select(*_DOCUMENT, summary).select(*_DOCUMENT, "summary.*"),
            "sketches",
        )
        distinct_sets = materialize(
            summaries.dropna(subset=["doc_id", "digest"])
            .groupBy("digest")
            .agg(
                F.min(F.struct(*_DOCUMENT, "n_shingles", "bands", "sketch")).alias(
                    "first"
                ),
                F.max("doc_id").alias("last"),
            )
            .select("digest", "last", "first.*"),
            "distinct-sets",
        )
        buckets = materialize(_build_lsh_buckets(distinct_sets), "buckets")
        candidates = link_within_groups(buckets, partial(_link_sketches, similarity))
        clusters = materialize(
            _get_cluster_texts(documents, distinct_sets, candidates), "clusters"
        )
        roots = link_within_groups(clusters, partial(_link_texts, similarity), deals=2)
        digest_roots = (
            distinct_sets.join(roots.toDF("doc_id", "root"), "doc_id", "left")
            .filter(F.coalesce("root", "doc_id") < F.col("last"))
            .select("digest", F.coalesce("root", "doc_id").alias("root"))
        )
        classified = lookup_join(summaries, digest_roots, ["digest"], "left").select(
            *_DOCUMENT,
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias(
                "component_id"
            ),
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return scratch.keep(
            materialize(classified.withColumn("kept", is_kept), "near-duplicates")
        )


def near_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the lowest id in the document's connected component of near duplicates, and
    the document with that id is kept. Texts that are null or have no words are never linked. Rows
    with a null id are not linked either: they have a null component and are kept. Duplicate rows
    get the same result, and different texts with the same id share their links.
    """
    return _classify_documents(documents, similarity).drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by :func:`near_duplicate_classes`, deduplicated on id and text.

    Only rows with the same id and text are shuffled to choose which copy to keep.
    """
    doc_key = F.struct(*_DOCUMENT).alias("document")
    with working_tables() as scratch:
        classified = _classify_documents(documents, similarity)
        counts = classified.groupBy(doc_key, "kept").count()
        duplicates = Lookup.of(
            counts.filter("NOT kept OR count > 1").drop("count"), "duplicates"
        )
        scratch.keep(duplicates.table)
    rows = documents.select(F.struct("*").alias("row"), *_document_key()).select(
        "row", doc_key
    )
    result = duplicates.join(rows, ["document"], "left_anti")
    exact_duplicates = duplicates.view(lambda df: df.filter("kept"))
    if not exact_duplicates.table.isEmpty():
        copies = exact_duplicates.join(rows, ["document"], "left_semi").groupBy(
            "document"
        )
        result = result.unionByName(
            copies.agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
    return result.select("row.*")
