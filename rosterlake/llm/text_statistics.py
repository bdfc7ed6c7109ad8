"""Word, line and character statistics used to assess text quality."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rosterlake.llm.tasks import map_slices, to_utf8_bytes
from rosterlake.llm.words import window_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_letters",
    "n_capitals",
)

_OTHER, _SPACE, _SYMBOL, _LETTER, _CAPITAL = _CLASSES = range(5)


def _character_classes() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    classes = np.full(len(characters), _OTHER, np.uint8)
    classes[np.char.isalpha(characters)] = _LETTER
    classes[np.char.isupper(characters)] = _CAPITAL
    classes[list(SYMBOLS.encode())] = _SYMBOL
    classes[list(b" \t\n\v\f\r")] = _SPACE
    return classes


def _count_repeated_words(words: list[bytes]) -> int:
    hashes = window_hashes(words, REPEAT_WINDOW)
    order = hashes.argsort()
    duplicate_indices = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    if not len(duplicate_indices):
        return 0
    starts = np.union1d(order[duplicate_indices], order[duplicate_indices + 1])
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def _compute_statistics(text: bytes, classes: np.ndarray) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    class_counts = np.bincount(
        classes.take(code_points), minlength=len(_CLASSES)
    ).tolist()
    return (
        len(words),
        len(code_points) - class_counts[_SPACE],
        class_counts[_SYMBOL],
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        len(set(words)),
        class_counts[_LETTER] + class_counts[_CAPITAL],
        class_counts[_CAPITAL],
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``STATISTICS`` for the full text. All fields are 0 for null input.

    ``word_chars`` counts the code points in words. Blank lines are ignored, and ``n_dup_lines``
    counts lines that duplicate an earlier one. ``n_repeat_words`` counts the words covered by any
    n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text.
    """

    def make_mapper() -> Callable[[pa.Array], list]:
        classes = _character_classes()
        return lambda texts: [
            _compute_statistics(text, classes) for text in texts.to_pylist()
        ]

    fields = ", ".join(f"{name}: bigint" for name in STATISTICS)
    return map_slices(to_utf8_bytes(text), f"struct<{fields}>", make_mapper)
