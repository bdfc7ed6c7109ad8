"""MinHash LSH bands for candidate generation and odd sketches for similarity estimation.

An odd sketch (Mitzenmacher, Pagh and Pham, WWW 2014) flips one bit per MinHash sample. Shared
samples cancel in the XOR of two sketches, so the Hamming distance estimates the number of differing
samples, most accurately when that number is small. This implementation samples a set's smallest
hashes (bottom-k), so a set within the sample size is sketched in full and has no sampling error.
"""

import math

import numpy as np
from xxhash import xxh3_128_digest

from rosterlake.llm.words import shingle_set

SKETCH_TYPE = (
    "struct<n_shingles: bigint, digest: binary, bands: array<bigint>, sketch: binary>"
)

_SHINGLES_PER_STEP = 1024
# Tolerance of the sketch filter for each source of error, in standard deviations.
_ALLOWANCE = 5.0


class SimilarityConfig:
    """Near-duplicate settings: texts match at a shingle Jaccard similarity of ``percent`` or more.

    Each LSH band has ``band_rows`` MinHash values. The band count is chosen so that a pair exactly
    at the threshold is missed with probability at most ``miss_rate``. The false negative rate is
    much lower for pairs above the threshold.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        percent: int = 80,
        band_rows: int = 6,
        miss_rate: float = 1e-6,
        sketch_bits: int = 2048,
        seed: int = 0,
    ) -> None:
        if shingle_words < 1 or not 0 < percent < 100 or sketch_bits % 64:
            raise ValueError(
                "Needs shingle_words >= 1, 0 < percent < 100 and whole 64-bit words"
            )
        self.shingle_words = shingle_words
        self.percent = percent
        self.bits = self.samples = sketch_bits
        self.bands = math.ceil(
            math.log(miss_rate) / math.log1p(-((percent / 100) ** band_rows))
        )
        coeffs = np.random.PCG64(seed).random_raw(
            (2, self.bands, band_rows)
        ) | np.uint64(1)
        self._permutations = coeffs[0].astype(np.uint32).ravel()
        self._band_weights = coeffs[1]

    def shingles(self, text: bytes) -> np.ndarray:
        return shingle_set(text, self.shingle_words)

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per band. Two sets share a key if all its MinHash values match."""
        hashes = shingles.astype(np.uint32)
        batch_minima = [
            np.multiply.outer(
                self._permutations, hashes[i : i + _SHINGLES_PER_STEP]
            ).min(axis=1)
            for i in range(0, len(hashes), _SHINGLES_PER_STEP)
        ]
        signature = np.min(batch_minima, axis=0).reshape(self._band_weights.shape)
        return (signature * self._band_weights).sum(axis=1).view(np.int64)

    def fold(self, shingles: np.ndarray) -> bytes:
        """Compute the odd sketch of a shingle set."""
        bit_indices = (shingles[: self.samples] % np.uint64(self.bits)).astype(np.intp)
        parity = np.bincount(bit_indices, minlength=self.bits).astype(np.uint8) & 1
        return np.packbits(parity).tobytes()

    def summarize(self, text: bytes) -> tuple:
        """Return a text's ``SKETCH_TYPE`` value. Only the count is set if it has no words."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None, None
        digest = xxh3_128_digest(shingles.tobytes())
        return len(shingles), digest, self.band_keys(shingles), self.fold(shingles)

    def unpack(self, sketches: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(sketches), np.uint64).reshape(-1, self.bits // 64)

    def most_bits_apart(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum sketch Hamming distance for near duplicates of the given set sizes.

        The result is negative where the sizes alone rule out a match.
        """
        smaller = np.minimum(size, other_sizes)
        larger = np.maximum(size, other_sizes)
        min_overlap = -(-(smaller + larger) * self.percent // (100 + self.percent))
        fraction = np.minimum(min_overlap / larger, 1)
        n_samples = np.minimum(larger, self.samples)
        stddev = np.sqrt(
            n_samples * fraction * (1 - fraction) * (1 - n_samples / larger)
        )
        min_shared = n_samples * fraction - _ALLOWANCE * (stddev + (n_samples < larger))
        max_diff = np.maximum(
            np.minimum(smaller, self.samples) + n_samples - 2 * min_shared, 0
        )
        load_factor = max_diff / self.bits
        expected = self.bits / 2 * -np.expm1(-2 * load_factor)
        variance = self.bits / 4 * -np.expm1(-4 * load_factor) - max_diff * np.exp(
            -4 * load_factor
        )
        bound = np.minimum(
            max_diff, expected + _ALLOWANCE * np.sqrt(np.maximum(variance, 0)) + 1
        )
        return np.where(min_overlap <= smaller, np.rint(bound), -1)

    def confirms(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * overlap >= self.percent * (len(a) + len(b) - overlap)
