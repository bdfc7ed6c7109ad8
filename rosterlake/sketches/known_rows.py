"""A blocked Bloom filter of archived row fingerprints, for checking new files for duplicates.

The filter grows with the archive, so it is a table of 64-bit words rather than one object that
would have to be broadcast. All bits for a fingerprint fall in one word, so building the filter is
one aggregation and probing it is one join. It takes about four bytes per archived row and has a
false positive rate below 0.2%.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.general import sum_if
from rosterlake.functions.identity import row_fingerprint
from rosterlake.functions.periods import period_key
from rosterlake.functions.text import map_lookup
from rosterlake.schema import FILE_KEY, PERIOD
from rosterlake.sources.folder import Folder
from rosterlake.sources.layer import Layer

ROWS_PER_WORD = 3
BITS_PER_ROW = 7


class FingerprintFilter:
    """A persisted Bloom filter, sized separately for each period."""

    def __init__(self, folder: Folder) -> None:
        self._words = Layer(
            folder, "anio int, mes int, word bigint, bits bigint", by_period=False
        )

    def build(self, silver: DataFrame) -> None:
        period_counts = silver.groupBy(period_key()).count().collect()
        words_per_period = [
            (period, count // ROWS_PER_WORD + 1) for period, count in period_counts
        ]
        words = (
            self._with_bits(silver, dict(words_per_period))
            .groupBy(*PERIOD, "word")
            .agg(F.bit_or("mask").alias("bits"))
        )
        self._words.replace(words, sizes=words_per_period)

    def screen(self, new_silver: DataFrame) -> DataFrame:
        """Count total and ``probably_known`` rows per file, with no false negatives."""
        words_per_period = dict(self._words.require().notes["sizes"])
        might_contain = F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask")
        return (
            self._with_bits(new_silver, words_per_period)
            .groupBy(*FILE_KEY, "word", "mask")
            .count()
            .join(self._words.read(), [*PERIOD, "word"], "left")
            .groupBy(*FILE_KEY)
            .agg(
                F.sum("count").alias("row_count"),
                sum_if(might_contain).alias("probably_known"),
            )
        )

    @staticmethod
    def _with_bits(silver: DataFrame, words_per_period: dict[int, int]) -> DataFrame:
        """Add the ``word`` index and bit ``mask``; both are null for periods not in the filter."""
        num_words = map_lookup(words_per_period, period_key()).cast("long")
        bit_masks = (
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), shifted.bitwiseAND(63).cast("int")
            )
            for shifted in (F.shiftright("places", 6 * i) for i in range(BITS_PER_ROW))
        )
        mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
        return (
            silver.withColumn("row_hash", row_fingerprint())
            .withColumn("word", F.pmod(F.xxhash64("row_hash"), num_words))
            .withColumn("places", F.xxhash64("row_hash", F.lit("places")))
            .withColumn("mask", F.when(F.col("word").isNotNull(), mask))
        )
