"""Gap-weighted subsequence kernel (Lodhi et al., JMLR 2002) and support vector machine training.

Word similarity is based on shared three-character subsequences, which need not be contiguous. Each
skipped character applies a decay factor. The normalized kernel is raised to a power to suppress
matches between unrelated words, and the kernel of two sentences is the sum over their word pairs.
"""

import itertools
import re
import string
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

MAX_SENTENCE_WORDS = 48
MAX_WORD_BYTES = 32

_PUNCTUATION = string.punctuation.encode()
_SPACED_LETTERS_PATTERN = re.compile(rb" \S \S \S(?: \S)*(?!\S)")
_WORDS_PER_STEP = 512
_KEY_BITS, _GAP_BITS = 48, 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Sentence = list[bytes]


def _split_long_word(word: bytes) -> list[bytes]:
    stride = MAX_WORD_BYTES // 2
    return [
        word[i : i + MAX_WORD_BYTES]
        for i in range(0, max(len(word) - stride, 1), stride)
    ]


def sentences(text: bytes) -> Iterator[Sentence]:
    """Yield each sentence's words, stripping punctuation and merging spaced-out letters.

    Long sentences are split into several, and long words into overlapping chunks.
    """
    text = text.lower()
    for delimiter in (b"\n", b". ", b"! ", b"? "):
        text = text.replace(delimiter, b"\n ")
    text = b" " + text.translate(None, _PUNCTUATION)
    text = _SPACED_LETTERS_PATTERN.sub(
        lambda match: b" " + match[0].replace(b" ", b""), text
    )
    for words in filter(None, map(bytes.split, text.split(b"\n"))):
        if max(map(len, words)) > MAX_WORD_BYTES:
            words = [chunk for word in words for chunk in _split_long_word(word)]
        if len(words) <= MAX_SENTENCE_WORDS:
            yield words
        else:
            yield from map(list, itertools.batched(words, MAX_SENTENCE_WORDS))


def _normalize_word(word: bytes) -> str:
    """Decode a word and pad it with spaces as boundary markers.

    Non-ASCII words are NFKC-normalized, case-folded and stripped of non-alphanumeric characters.
    """
    text = word.decode(errors="ignore")
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).casefold()
        if not text.isalnum():
            text = "".join(filter(str.isalnum, text))
    return f" {text} "


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel that applies ``decay`` per skipped character and allows at most ``max_gaps`` skips."""

    decay: float = 0.7
    max_gaps: int = 3
    power: int = 3

    def embed(
        self, words: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embed words as sparse unit vectors in COO format: word index, subsequence key, weight."""
        normalized = list(map(_normalize_word, words))
        chars = np.frombuffer(
            "".join(normalized).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        word_ids = np.arange(len(words), dtype=np.uint64).repeat(
            list(map(len, normalized))
        )
        packed = []
        for third in range(2, self.max_gaps + 3):
            starts = np.flatnonzero(word_ids[:-third] == word_ids[third:])
            outer_chars = chars[starts] << 42 | chars[starts + third]
            tag = word_ids[starts] << _KEY_BITS + _GAP_BITS | third - 2
            for second in range(1, third):
                keys = (
                    outer_chars | chars[starts + second] << 21
                ) * _HASH_MULTIPLIER >> 64 - _KEY_BITS
                packed.append(tag | keys << _GAP_BITS)
        packed = np.sort(np.concatenate(packed))
        coords = packed >> _GAP_BITS
        run_starts = np.flatnonzero(np.diff(coords, prepend=~coords[:1]))
        gap_weights = self.decay ** np.arange(self.max_gaps + 1)
        weights = np.add.reduceat(
            gap_weights[(packed & (1 << _GAP_BITS) - 1).view(np.int64)], run_starts
        )
        coords = coords[run_starts].view(np.int64)
        rows = coords >> _KEY_BITS
        norms = np.sqrt(np.bincount(rows, weights**2))
        return rows, coords & (1 << _KEY_BITS) - 1, weights / norms[rows]


class Landmarks:
    """Landmark words for the Nystroem approximation, with an inverted index by subsequence."""

    def __init__(self, words: Sequence[bytes], kernel: SubsequenceKernel) -> None:
        if len(words) > 1 << 64 - _KEY_BITS - _GAP_BITS:
            raise ValueError("There are too many landmarks")
        self.words, self._kernel = list(words), kernel
        columns, keys, weights = kernel.embed(words)
        order = keys.argsort(kind="stable")
        self._columns = columns[order]
        self._weights = weights[order]
        keys, starts, counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self._keys = np.append(keys, 1 << _KEY_BITS)
        self._starts, self._counts = starts, counts
        self._shift = _KEY_BITS - len(keys).bit_length() - 2
        prefixes = np.arange(0, 1 << _KEY_BITS, 1 << self._shift)
        self._directory = keys.searchsorted(prefixes).astype(np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's insertion point in the index.

        Keys are hashes, so their leading bits give a close starting point for a linear scan.
        """
        slots = self._directory[keys >> self._shift].astype(np.intp)
        pending = np.flatnonzero(self._keys[slots] < keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys[slots[pending]] < keys[pending]]
        return slots

    def _block(self, words: Sequence[bytes]) -> np.ndarray:
        rows, keys, weights = self._kernel.embed(words)
        slots = self._slots(keys)
        matches = np.flatnonzero(self._keys[slots] == keys)
        starts = self._starts[slots[matches]]
        counts = self._counts[slots[matches]]
        entries = (starts - counts.cumsum() + counts).repeat(counts) + np.arange(
            counts.sum()
        )
        flat_indices = (rows[matches] * len(self.words)).repeat(counts) + self._columns[
            entries
        ]
        products = weights[matches].repeat(counts) * self._weights[entries]
        cosines = np.bincount(flat_indices, products, len(words) * len(self.words))
        cosines = cosines.reshape(len(words), len(self.words))
        values = cosines.astype(float)
        for _ in range(self._kernel.power - 1):
            values *= cosines
        return values

    def blocks(self, words: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix of ``words`` (rows) and landmarks (columns) in row batches."""
        return map(self._block, itertools.batched(words, _WORDS_PER_STEP))

    def features(
        self, input_sentences: Sequence[Sentence], projection: np.ndarray
    ) -> np.ndarray:
        """Project each sentence's kernel values against the landmarks. Repeated words count once."""
        feature_matrix = np.empty(
            (len(input_sentences), projection.shape[1]), np.float32
        )
        for start in range(0, len(input_sentences), 256):
            batch = [
                sorted(set(sentence))
                for sentence in input_sentences[start : start + 256]
            ]
            vocab = {
                word: i for i, word in enumerate(dict.fromkeys(itertools.chain(*batch)))
            }
            values = np.vstack(list(self.blocks(list(vocab))))
            sums = [
                values[[vocab[word] for word in sentence]].sum(axis=0)
                for sentence in batch
            ]
            feature_matrix[start : start + len(batch)] = np.array(sums) @ projection
        return feature_matrix

    def nystroem_map(self) -> np.ndarray:
        """Return the Nystroem projection matrix.

        It maps landmark kernel values to features whose dot products approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack(list(self.blocks(self.words)))
        )
        is_significant = eigenvalues > 1e-6
        return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an SVM with squared hinge loss to +1/-1 ``labels`` and return its weights and bias.

    Uses Newton's method in the primal (Keerthi and DeCoste, JMLR 2005) with step halving.
    """
    solution = np.zeros(features.shape[1] + 1)
    penalty = np.append(np.ones(features.shape[1]), 1e-6)

    def slack(params: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (features @ params[:-1].astype(np.float32) + params[-1]), 0
        )

    def loss(params: np.ndarray) -> float:
        return penalty @ params**2 + costs @ slack(params) ** 2

    for _ in range(100):
        hessian = np.diag(penalty)
        rhs = np.zeros(len(solution))
        support = np.flatnonzero(slack(solution))
        for rows in np.array_split(support, len(support) // 4096 + 1):
            block = np.column_stack([features[rows], np.ones(len(rows))])
            hessian += block.T @ (block * costs[rows, None])
            rhs += block.T @ (costs[rows] * labels[rows])
        step = np.linalg.solve(hessian, rhs) - solution
        prev_loss = loss(solution)
        while (new_loss := loss(solution + step)) > prev_loss and np.abs(
            step
        ).max() > 1e-9:
            step /= 2
        solution += step
        if prev_loss - new_loss <= 1e-5 * prev_loss:
            break
    return solution[:-1], float(solution[-1])


def fit_sigmoid(scores: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit Platt scaling (Platt, 1999) and return the log-odds slopes followed by the intercept."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])
    penalty = np.diag([0.3] * scores.shape[1] + [1e-6])
    solution = np.zeros(len(penalty))
    for _ in range(30):
        probs = (1 + np.tanh(inputs @ solution / 2)) / 2
        hessian = inputs.T @ (inputs * (probs * (1 - probs))[:, None]) + penalty
        solution += np.linalg.solve(
            hessian, inputs.T @ (targets - probs) - penalty @ solution
        )
    return solution
