"""Word counting and shingling. Words are delimited by ASCII whitespace."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Matches the same words as ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def window_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` words, in order.

    The result is empty if there are fewer than ``width`` words.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words forms a single shingle. A text with no words has none.
    """
    words = text.lower().split()
    hashes = np.sort(window_hashes(words, min(width, len(words)) or width))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
