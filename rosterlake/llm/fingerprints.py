"""Document fingerprints by one-permutation MinHash, in built-in functions alone.

Each shingle is hashed once; the hash's top bits name its bin, and each bin keeps its least hash
(Li, Owen and Zhang, 2012). An empty bin borrows from the first filled one in a random order of its
own (Shrivastava, "Optimal Densification", 2017). Only the lowest bits of each bin are stored, and
the estimate is corrected for their agreeing by chance (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.general import let
from rosterlake.llm.words import WORD_PATTERN

_PROBES = 4


def _is_filled(value: Column) -> Column:
    """Shingle hashes are made even, so that an odd value can stand for an empty bin."""
    return value.bitwiseAND(1) == 0


@dataclass(frozen=True)
class Fingerprinter:
    """Fingerprints of ``bins`` times ``bits`` bits, over shingles of words in lower case."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 64
            or self.bins.bit_count() != 1
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and bins a power of two from 64"
            )

    @property
    def _shift(self) -> int:
        """How many bits of a 63-bit hash lie below the number of its bin."""
        return 64 - self.bins.bit_length()

    def _hashes(self, words: Column) -> Column:
        def shingle(start: Column) -> Column:
            hashed = F.xxhash64(
                *(F.get(words, start + i) for i in range(self.shingle_words))
            )
            return hashed.bitwiseAND((1 << 63) - 2)

        last = F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), shingle)

    def _minima(self, hashes: Column) -> Column:
        """Sort the hashes in with the greatest value of every bin, and take each bin's first."""
        step = 1 << self._shift
        ends = F.sequence(F.lit(step - 1), F.lit((1 << 63) - 1), F.lit(step))
        return let(
            F.sort_array(F.concat(hashes, ends)),
            lambda ordered: F.filter(
                ordered, lambda _, i: (i == 0) | ~_is_filled(F.get(ordered, i - 1))
            ),
        )

    def _densified(self, minima: Column) -> Column:
        def borrowed(index: Column, filled: Column) -> Column:
            # After a few direct probes the rest of the bin's order is searched from the other side,
            # over the filled bins, which are few whenever the probes are likely to fail.
            probes = (
                minima[
                    F.pmod(F.xxhash64(index, F.lit(attempt)), F.lit(self.bins)).cast(
                        "int"
                    )
                ]
                for attempt in range(_PROBES)
            )
            ranked = F.transform(
                filled,
                lambda value: F.struct(
                    F.xxhash64(F.shiftright(value, self._shift), index),
                    value.alias("value"),
                ),
            )
            found = (F.when(_is_filled(probe), probe) for probe in probes)
            # Hashing again keeps bins that borrow the same value from agreeing by chance together.
            return F.xxhash64(index, F.coalesce(*found, F.array_min(ranked).value))

        def samples(filled: Column) -> Column:
            return F.transform(
                minima,
                lambda value, i: F.when(
                    _is_filled(value), F.shiftright(value, 1)
                ).otherwise(borrowed(i, filled)),
            )

        return let(F.filter(minima, _is_filled), samples)

    def _packed(self, samples: Column) -> Column:
        per_word = 64 // self.bits
        mask = (1 << self.bits) - 1

        def word(start: Column) -> Column:
            fields = (
                F.shiftleft(samples[start + i].bitwiseAND(mask), i * self.bits)
                for i in range(per_word)
            )
            return reduce(Column.bitwiseOR, fields)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(per_word)), word
        )

    def of(self, text: Column | str) -> Column:
        """The fingerprint of a whole text, as an array of 64-bit words.

        A text with fewer words than a shingle has them all as one shingle. So null, empty and blank
        texts share one fingerprint, which is like no other.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
        )
        return let(
            let(self._minima(let(words, self._hashes)), self._densified), self._packed
        )

    def likeness(self, a: Column, b: Column) -> Column:
        """The estimated Jaccard similarity of two fingerprints' texts, 0 to 1; null if one is."""
        lowest_bits = (
            sum(1 << at for at in range(0, 64, self.bits)) if self.bits > 1 else -1
        )

        def differing(x: Column, y: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(x.bitwiseXOR(y), by) for by in range(self.bits)
            )
            return F.bit_count(
                reduce(Column.bitwiseOR, shifted).bitwiseAND(lowest_bits)
            )

        apart = (
            F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda x, y: x + y)
            / self.bins
        )
        return let(
            1 - apart / (1 - 2.0**-self.bits), lambda x: F.when(x < 0, 0.0).otherwise(x)
        )


def to_hex(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal text."""
    digits = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(digits, ""))
