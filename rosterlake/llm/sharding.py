"""Sharding with a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies
a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniformly
random permutation of the corpus (Sanders, 1998), which is split into shards of equal row count.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.general import total
from rosterlake.llm.random_keys import with_random_keys
from rosterlake.llm.tasks import iter_sorted_groups
from rosterlake.operators.skew import shuffle_partitions
from rosterlake.sources.folder import escape_glob
from rosterlake.sources.scratch import working_tables

BUCKET_BYTES = 32 << 20
# Limits the broadcast of bucket start offsets, which takes 8 bytes per bucket.
MAX_BUCKETS = 1 << 22

_ROW_OVERHEAD_BYTES = 128
_ROWS_PER_BATCH = 1024


def fisher_yates(count: int, seed: int, bucket: int) -> np.ndarray:
    """Return a random permutation of ``range(count)``, deterministic for a seed and bucket."""
    order = list(range(count))
    swaps = np.random.default_rng([seed % (1 << 64), bucket]).integers(
        np.arange(count), count
    )
    for i, j in enumerate(swaps.tolist()):
        order[i], order[j] = order[j], order[i]
    return np.array(order)


def _bucket_count(documents: DataFrame, n_shards: int, bucket_bytes: int) -> int:
    row_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )
    n_buckets = max(
        math.ceil(documents.agg(total(row_bytes)).first()[0] / bucket_bytes), n_shards
    )
    if n_buckets > MAX_BUCKETS:
        raise ValueError(
            f"{n_buckets} buckets are more than {MAX_BUCKETS}; raise bucket_bytes"
        )
    return n_buckets


def _compute_bucket_offsets(bucketed: DataFrame, n_buckets: int) -> np.ndarray:
    """Return each bucket's start offset in the permutation, followed by the total row count."""
    bucket_counts = bucketed.groupBy("bucket").count().toArrow()
    counts = np.zeros(n_buckets + 1, np.int64)
    counts[bucket_counts["bucket"].to_numpy() + 1] = bucket_counts["count"].to_numpy()
    return counts.cumsum()


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _shuffle_into_shards(
    documents: DataFrame, n_shards: int, seed: int, bucket_bytes: int
) -> DataFrame:
    """Assign each ``row`` a ``shard`` and ``slot``, sorted by both within and across partitions."""
    n_buckets = _bucket_count(documents, n_shards, bucket_bytes)
    keyed = with_random_keys(documents, seed)
    bucketed = keyed.withColumn("bucket", F.pmod("key", F.lit(n_buckets)))
    offsets = _compute_bucket_offsets(bucketed, n_buckets)
    broadcast_offsets = documents.sparkSession.sparkContext.broadcast(offsets)

    def shuffle_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_sorted_groups(batches, "bucket"):
            bucket = rows["bucket"][0].as_py()
            records = rows["row"].combine_chunks()
            order = fisher_yates(len(rows), seed, bucket)
            for start in range(0, len(order), _ROWS_PER_BATCH):
                indices = order[start : start + _ROWS_PER_BATCH]
                positions = (
                    broadcast_offsets.value[bucket] + start + np.arange(len(indices))
                )
                yield pa.record_batch(
                    {"position": positions, "row": records.take(indices)}
                )

    n_tasks = min(n_buckets, shuffle_partitions(documents))
    n_rows = max(int(offsets[-1]), 1)
    shard = _integer_divide(F.col("position") * n_shards, n_rows)
    slot = F.col("position") - _integer_divide(shard * n_rows + n_shards - 1, n_shards)
    # Sort by key first so the result does not depend on input row order.
    return (
        bucketed.repartitionById(
            n_tasks, _integer_divide(F.col("bucket") * n_tasks, n_buckets).cast("int")
        )
        .sortWithinPartitions("bucket", "key")
        .mapInArrow(
            shuffle_buckets,
            bucketed.select(F.col("key").alias("position"), "row").schema,
        )
        .select(shard.cast("int").alias("shard"), slot.alias("slot"), "row")
    )


def write_shards(
    documents: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the documents in random order to ``path/shard=<n>/`` and read them back.

    Adds zero-based ``shard`` and ``slot`` (position within the shard) columns, replacing existing
    columns with those names. Shard sizes differ by at most one row, and reading a shard's files in
    name order yields its rows in slot order. The same rows and settings produce the same shards
    regardless of input partitioning. All rows are written, including those with nulls, and
    duplicates are shuffled independently. Empty input produces no shards. ``path`` must not exist.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    with working_tables():
        rows = _shuffle_into_shards(
            documents.drop("shard", "slot"), n_shards, seed, bucket_bytes
        )
        rows = rows.select("row.*", "slot", "shard").sortWithinPartitions(
            "shard", "slot"
        )
        rows.write.partitionBy("shard").parquet(path, compression="zstd")
    return documents.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
