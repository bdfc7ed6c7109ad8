"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

The pieces are the matches of ``SPLIT_PATTERN``. Boundaries are computed for a batch of texts from
the classes of adjacent characters, which is several times faster than running the regex.
"""

import sys

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

# Contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses Oniguruma because its Unicode version matches the public tokenizers. Python's own tables
    lack the newest letters.
    """
    all_chars = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4").tobytes()
    class_table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, exclude_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_WHITE, r"\S+"),
    ):
        members = Replace(Regex(exclude_pattern), "").normalize_str(
            all_chars.decode("utf-32-le")
        )
        class_table[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return class_table


def _find_piece_boundaries(
    code_points: np.ndarray, classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return a mask of piece starts. Like ``is_text_start``, it ends with a true sentinel."""
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]
    # Split off the last whitespace character before non-whitespace. A space joins the next piece.
    leading = np.flatnonzero(
        (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_text_start[1:-1]
    )
    is_boundary[leading] = True
    is_boundary[leading + 1] = code_points[leading] != ord(" ")
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary


def split_pieces(
    texts: list[bytes], class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 ``texts`` into pieces.

    Returns a flat array of pieces, and each text's start index in it followed by the total count.
    """
    data = b"".join(texts)
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    char_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[char_offsets.searchsorted(text_offsets)] = True
    offsets = char_offsets[
        _find_piece_boundaries(
            code_points, class_table.take(code_points), is_text_start
        )
    ]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return pieces, offsets.searchsorted(text_offsets)
