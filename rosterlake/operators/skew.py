"""Joins and row expansions that keep partitions balanced under key skew."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.general import total
from rosterlake.sources.scratch import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_TASK = 500_000
HOT_KEYS = 50_000
STREAM_SALTS = 16
EXPANSION_CHUNK = 50_000


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or default parallelism if it isn't numeric."""
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return (
        int(setting)
        if setting.isdigit()
        else df.sparkSession.sparkContext.defaultParallelism
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key, plus its row count and size in bytes."""

    table: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, df: DataFrame, purpose: str = "lookup") -> "Lookup":
        table = materialize(df, purpose)
        size_bytes = total(F.octet_length(F.to_json(F.struct("*"))))
        return cls(table, *table.agg(F.count("*"), size_bytes).first())

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Apply a rename, filter or projection, reusing the statistics as the table can't grow."""
        return replace(self, table=transform(self.table))

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` to the table: a broadcast join if the table is small, else a salted join."""
        if self.is_small:
            return df.join(F.broadcast(self.table), list(on), how)
        if df.isStreaming:
            return _evenly_salted_join(df, self.table, on, how)
        return salted_join(df, self.table, on, how)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large ``df`` to a lookup table with one row per key, such as a table of files."""
    return Lookup.of(lookup).join(df, on, how)


def _evenly_salted_join(
    stream: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with every key salted uniformly, since a stream's hot keys can't be counted up front."""
    replicated = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALTS - 1)))
    )
    salt = F.pmod(F.hash(F.to_json(F.struct("*"))), F.lit(STREAM_SALTS))
    return (
        stream.withColumn("salt", salt)
        .join(replicated, [*on, "salt"], how)
        .drop("salt")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its row count in ``df``.

    Only the lookup rows of hot keys are replicated. The hot key table is broadcast, so it is capped
    at the most frequent keys; other keys are too infrequent to cause skew and are joined unsalted.
    """
    hot_keys = materialize(
        df.groupBy(*on)
        .agg(F.ceil(F.count("*") / rows_per_task).cast("int").alias("salts"))
        .filter(F.col("salts") > 1)
        .orderBy(F.desc("salts"))
        .limit(HOT_KEYS),
        "hot-keys",
    )
    hot_keys = F.broadcast(hot_keys.select(F.struct(*on).alias("hot_key"), "salts"))
    num_salts = F.coalesce("salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys, F.struct(*on) == F.col("hot_key"), "left")
        return joined.select(*side.columns, salt.alias("salt"))

    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salted = add_salt(df, F.spark_partition_id() % num_salts)
    return salted.join(replicated, [*on, "salt"], how).drop("salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    **aggs: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group aggregates to each row using a salted two-stage aggregation.

    Unlike a plain window, this avoids shuffling a whole group into one task. Each of ``aggs`` pairs
    a function that can merge its own partial results, such as ``F.sum`` or ``F.min``, with the
    column to aggregate. The salt is a hash of the whole row, so rows should be distinct.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(shuffle_partitions(df)))
    salted = df.withColumn("salt", salt)
    group_window = Window.partitionBy(*keys)
    aggregated = (
        salted.groupBy(*keys, "salt")
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()))
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in aggs.items()
            }
        )
    )
    return salted.join(aggregated, [*keys, "salt"]).drop("salt")


def spread(df: DataFrame) -> DataFrame:
    """Repartition by row hash ahead of an operation that multiplies rows, such as an explode.

    The partition count is explicit: adaptive query execution sizes partitions by their bytes before
    the expansion, and would otherwise coalesce them.
    """
    hashable_cols = (
        F.to_json(name) if "map<" in dtype else name for name, dtype in df.dtypes
    )
    return df.repartition(shuffle_partitions(df), F.xxhash64(*hashable_cols))


def expand_range(
    df: DataFrame,
    name: str,
    start: Column,
    end: Column,
    chunk_size: int = EXPANSION_CHUNK,
) -> DataFrame:
    """Explode each row over the inclusive range ``start`` to ``end``, as column ``name``.

    Long ranges are split into chunks and distributed across tasks.
    """
    chunk_starts = df.filter(start <= end).withColumn(
        name, F.explode(F.sequence(start, end, F.lit(chunk_size).cast("long")))
    )
    chunk_values = F.sequence(F.col(name), F.least(F.col(name) + (chunk_size - 1), end))
    return spread(chunk_starts).withColumn(name, F.explode(chunk_values))
