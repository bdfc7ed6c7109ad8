"""Column functions for byte-level BPE. The vocabulary is broadcast and no shuffle is needed."""

import os
from collections.abc import Callable
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.pieces import character_classes, split_pieces
from rosterlake.llm.tasks import map_slices, to_utf8_bytes
from rosterlake.llm.transducer import (
    StreamDecoder,
    Transducer,
    compile_merges,
    read_ranks,
)

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

_MAX_CACHED_PIECES = 340_000
_MAX_CACHED_PIECE_LENGTH = 32


class _Encoder(dict):
    """Maps pre-tokenized pieces to packed token ids, with a bounded cache for short pieces."""

    def __init__(
        self, tokens: list[bytes], merges: tuple, char_classes: np.ndarray
    ) -> None:
        self._encode = Transducer(tokens, merges).encode
        self._classes = char_classes

    def __missing__(self, piece: bytes) -> bytes:
        ids = self._encode(piece)
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        pieces, first_piece_indices = split_pieces(texts.to_pylist(), self._classes)
        dict_encoded = pieces.dictionary_encode()
        unique_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(list(map(self.__getitem__, unique_pieces)), pa.binary())
        _, byte_offsets, ids = packed_ids.take(dict_encoded.indices).buffers()
        row_offsets = np.frombuffer(byte_offsets, np.int32)[first_piece_indices] // 4
        return pa.ListArray.from_arrays(
            row_offsets, np.frombuffer(ids, np.int32, row_offsets[-1])
        )


def _build_decoder(tokens: list[bytes]) -> Callable[[pa.ListArray], pa.Array]:
    decoder = StreamDecoder(tokens)

    def decode_row(ids: pa.ListScalar) -> bytes:
        values = ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else ()
        return decoder.feed(values) + decoder.finish()

    return lambda rows: pa.array(list(map(decode_row, rows)), pa.string())


def _to_valid_utf8(text: Column | str) -> Column:
    return to_utf8_bytes(F.make_valid_utf8(text))


class Tokenizer:
    """Byte-level BPE tokenizer that pre-tokenizes with :mod:`rosterlake.llm.pieces`.

    ``ranks_path`` is a vocabulary file on the machine that submits the job. It defaults to
    ``DEFAULT_RANKS`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str | PathLike | None = None
    ) -> None:
        tokens = read_ranks(
            ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        )
        lookup_tables = tokens, compile_merges(tokens), character_classes()
        self._vocabulary = spark.sparkContext.broadcast(lookup_tables)

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids. Null or empty text returns an empty array.

        Special tokens aren't supported; their strings are encoded as ordinary text.
        """
        vocabulary = self._vocabulary
        return map_slices(
            _to_valid_utf8(text), "array<int>", lambda: _Encoder(*vocabulary.value)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array returns an empty string.

        Null or unknown ids and invalid UTF-8 sequences are replaced with U+FFFD.
        """
        vocabulary = self._vocabulary
        return map_slices(ids, "string", lambda: _build_decoder(vocabulary.value[0]))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one worker, returning a struct of ``ids`` and ``decoded``."""
        vocabulary = self._vocabulary

        def build_round_trip() -> Callable[[pa.Array], pa.Array]:
            encode = _Encoder(*vocabulary.value)
            decode = _build_decoder(vocabulary.value[0])

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, decode(ids)], ["ids", "decoded"]
                )

            return encode_and_decode

        return map_slices(
            _to_valid_utf8(text),
            "struct<ids: array<int>, decoded: string>",
            build_round_trip,
        )
