"""Split a DataFrame by key membership using a broadcast Bloom filter, without shuffling rows."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.general import reusable
from rosterlake.session import use_bulk_settings
from rosterlake.sources.scratch import materialize

BLOOM_FILTER_WORDS = 1 << 20


def mask_bloom_key(key: Column) -> Column:
    """Keep only the hash bits the Bloom filter uses, to avoid storing or shuffling the rest."""
    return key.bitwiseAND((BLOOM_FILTER_WORDS << 24) - 1)


@reusable
def _word_index() -> Column:
    return F.shiftrightunsigned("sieve_key", 24) % BLOOM_FILTER_WORDS


@reusable
def _bit_mask() -> Column:
    positions = (
        F.shiftright("sieve_key", i).bitwiseAND(63).cast("int") for i in range(0, 24, 6)
    )
    one = F.lit(1).cast("long")
    bits = (F.call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter of 64-bit hashes, held in a table of at most :data:`BLOOM_FILTER_WORDS` rows.

    The bounded size lets it be broadcast regardless of the number of hashes. It has no false
    negatives. The false positive rate is about 5% at ten million hashes and rises beyond that.
    """

    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> "Sieve":
        keys = df.select(key.alias("sieve_key"))
        keys_by_word = keys.groupBy(_word_index().alias("sieve_word"))
        return cls(keys_by_word.agg(F.bit_or(_bit_mask()).alias("sieve_bits")))

    def stored(self) -> "Sieve":
        """Materialize the Bloom filter for reuse across jobs."""
        with use_bulk_settings(self.words.sparkSession):
            return Sieve(materialize(self.words, "sieve"))

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split into rows whose ``key`` is definitely not in the filter, and possible matches."""
        joined = df.withColumn("sieve_key", key).join(
            F.broadcast(self.words), _word_index() == F.col("sieve_word"), "left"
        )
        might_contain = (
            F.coalesce("sieve_bits", F.lit(0)).bitwiseAND(_bit_mask()) == _bit_mask()
        )
        cols = df.columns
        return joined.filter(~might_contain).select(cols), joined.filter(
            might_contain
        ).select(cols)


def split_repeated(df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose hash ``key`` is definitely unique, and duplicate candidates."""
    duplicate_keys = (
        df.groupBy(mask_bloom_key(key).alias("key")).count().filter("count > 1")
    )
    return Sieve.of(duplicate_keys, F.col("key")).stored().split(df, key)
