"""Byte-pair encoding (BPE) as a finite-state transducer, and decoding as a UTF-8 state machine.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A transducer
can therefore choose token boundaries nondeterministically and validate each token against the
previous one. Determinising it means tracking all viable tokenizations and emitting their common
prefix. For a given vocabulary they differ over a bounded number of bytes, so the number of states
is finite. States are built lazily, as the input reaches them.
"""

import base64
import sys
from array import array
from collections.abc import Sequence
from os import PathLike

import numpy as np

_BYTES = 256
_SINGLE_BYTES = [bytes([byte]) for byte in range(_BYTES)]
_NO_TOKEN = -1

MAX_TRANSITIONS = 340_000


def read_ranks(path: str | PathLike) -> list[bytes]:
    """Read a file with a base64 token and a rank per line, and return the tokens in rank order."""
    with open(path, "rb") as file:
        entries = sorted(
            (int(rank), text) for text, rank in filter(None, map(bytes.split, file))
        )
    tokens = [base64.b64decode(text) for _, text in entries]
    if [rank for rank, _ in entries] != list(range(len(entries))):
        raise ValueError(f"The ranks in {path} must count up from 0")
    if sorted(tokens[:_BYTES]) != _SINGLE_BYTES:
        raise ValueError(f"The first ranks in {path} must be the single bytes")
    return tokens


def compile_merges(tokens: Sequence[bytes]) -> tuple[array, array]:
    """Return the left and right ranks of each token's merge pair. A single byte maps to itself."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    lefts = array("i", range(_BYTES))
    rights = array("i", range(_BYTES))
    for rank, token in enumerate(tokens[_BYTES:], _BYTES):
        parts = [_SINGLE_BYTES[byte] for byte in token]
        while len(parts) > 2:
            merge_ranks = (ranks.get(a + b, rank) for a, b in zip(parts, parts[1:]))
            best_rank, index = min(zip(merge_ranks, range(len(parts))))
            if best_rank >= rank:
                raise ValueError(
                    f"Token {rank} is not a merge of two tokens of lower rank"
                )
            parts[index : index + 2] = [tokens[best_rank]]
        lefts.append(ranks[parts[0]])
        rights.append(ranks[parts[1]])
    return lefts, rights


class Transducer:
    """BPE encoder that reads text byte by byte and emits each token as soon as it is unambiguous.

    A state holds the bytes read but not yet emitted and, for each candidate boundary among them,
    the token that would end there. The transition table is cleared whenever it reaches
    ``max_transitions``, which bounds memory use without affecting the output.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: tuple[array, array],
        max_transitions: int = MAX_TRANSITIONS,
    ) -> None:
        self._tokens, (self._lefts, self._rights) = tokens, merges
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._lengths = array("i", map(len, tokens))
        self._packed = [rank.to_bytes(4, sys.byteorder) for rank in range(len(tokens))]
        # Map each token prefix to 2 * (rank or ``_NO_TOKEN``), plus 1 if a longer token extends it.
        self._trie = {token: 2 * rank for rank, token in enumerate(tokens)}
        for prefix in {
            token[:length] for token in tokens for length in range(len(token))
        }:
            self._trie[prefix] = self._trie.get(prefix, 2 * _NO_TOKEN) + 1
        self._max_transitions = max_transitions
        self._transitions: dict[int, tuple[int, bytes]] = {}
        self._forget()

    def _forget(self) -> None:
        self._transitions.clear()
        self._states: list[tuple] = []
        self._offsets: dict[tuple, int] = {}
        self._offset((_NO_TOKEN, b""))

    def _offset(self, state: tuple) -> int:
        """Return a state's row offset in the transition table, registering the state if new."""
        offset = self._offsets.setdefault(
            state, next_offset := len(self._states) * _BYTES
        )
        if offset == next_offset:
            self._states.append(state)
        return offset

    def _may_follow(self, left: int, right: int) -> bool:
        """Return True if no merge across the boundary of two tokens would precede their own merges.

        Merges are undone in reverse order. Among merges of equal rank, the leftmost applies first.
        """
        if left == _NO_TOKEN:
            return True
        tokens = self._tokens
        get_rank = self._ranks.get
        rank_limit = len(self._tokens)
        while get_rank(tokens[left] + tokens[right], rank_limit) >= rank_limit:
            if left < _BYTES and right < _BYTES:
                return True
            if left > right:
                rank_limit, left = left, self._rights[left]
            else:
                rank_limit, right = right + 1, self._lefts[right]
        return False

    def _emit(self, end_tokens: Sequence, boundary: int) -> bytes:
        """Return the packed ids of the tokens up to ``boundary``."""
        ids = b""
        while boundary:
            ids = self._packed[end_tokens[boundary]] + ids
            boundary -= self._lengths[end_tokens[boundary]]
        return ids

    def _determinise(self, offset: int, byte: int) -> tuple[int, bytes]:
        """Build and cache the transition on ``byte`` from the state at ``offset``."""
        state = self._states[offset // _BYTES]
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            offset = self._offset(state)
        *end_tokens, pending = state
        pending += _SINGLE_BYTES[byte]
        last_token, live_mask = _NO_TOKEN, 0
        for boundary, prev_token in enumerate(end_tokens):
            if (
                prev_token is not None
                and (entry := self._trie.get(pending[boundary:])) is not None
            ):
                # Keep the boundary if a longer token can start there. Only one token ends here.
                live_mask |= (entry & 1) << boundary
                if (
                    last_token == _NO_TOKEN
                    and entry >= 0
                    and self._may_follow(prev_token, entry >> 1)
                ):
                    last_token = entry >> 1
        end_tokens.append(last_token)
        # Backtrack through all candidate tokenizations, latest first, to their common boundary.
        common_boundary = len(pending)
        live_tokens = [None] * len(end_tokens)
        while live_mask:
            live_tokens[common_boundary] = end_tokens[common_boundary]
            live_mask |= (
                1 << common_boundary - self._lengths[end_tokens[common_boundary]]
            )
            common_boundary = live_mask.bit_length() - 1
            live_mask ^= 1 << common_boundary
        if self._trie.get(pending[common_boundary:], 0) & 1:
            live_tokens[common_boundary] = end_tokens[common_boundary]
        target = self._offset(
            (*live_tokens[common_boundary:], pending[common_boundary:])
        )
        transition = self._transitions[offset + byte] = target, self._emit(
            end_tokens, common_boundary
        )
        return transition

    def encode(self, chunk: bytes) -> bytes:
        """Encode ``chunk`` in linear time and return its token ids packed as 32-bit integers."""
        get_transition = self._transitions.get
        offset = 0
        ids = []
        for byte in chunk:
            offset, emitted = get_transition(offset + byte) or self._determinise(
                offset, byte
            )
            ids.append(emitted)
        final_state = self._states[offset // _BYTES]
        return b"".join(ids) + self._emit(final_state, len(final_state) - 2)


# Well-formed UTF-8 (RFC 3629): first and last lead byte, sequence length, and minimum and maximum
# second byte. The remaining continuation bytes range from 0x80 to 0xBF.
_UTF8_SEQUENCES = (
    (0x00, 0x7F, 1, 0x80, 0xBF),
    (0xC2, 0xDF, 2, 0x80, 0xBF),
    (0xE0, 0xE0, 3, 0xA0, 0xBF),
    (0xE1, 0xEC, 3, 0x80, 0xBF),
    (0xED, 0xED, 3, 0x80, 0x9F),
    (0xEE, 0xEF, 3, 0x80, 0xBF),
    (0xF0, 0xF0, 4, 0x90, 0xBF),
    (0xF1, 0xF3, 4, 0x80, 0xBF),
    (0xF4, 0xF4, 4, 0x80, 0x8F),
)
_UTF8_LEAD_BYTES = {
    lead: (length, low, high)
    for first, last, length, low, high in _UTF8_SEQUENCES
    for lead in range(first, last + 1)
}
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def _advance_utf8_state(pending: bytes, data: bytes) -> tuple[bytes, bytes]:
    """Consume ``data`` after the incomplete character ``pending``; return output and next state."""
    output = b""
    for byte in data:
        if pending:
            low, high = (
                _UTF8_LEAD_BYTES[pending[0]][1:] if len(pending) == 1 else (0x80, 0xBF)
            )
            if not low <= byte <= high:
                output, pending = output + _REPLACEMENT, b""
        pending += byte.to_bytes()
        if pending[0] not in _UTF8_LEAD_BYTES:
            output, pending = output + _REPLACEMENT, b""
        elif len(pending) == _UTF8_LEAD_BYTES[pending[0]][0]:
            output, pending = output + pending, b""
    return output, pending


class StreamDecoder:
    """Incremental decoder from token ids to well-formed UTF-8 that buffers incomplete characters.

    Invalid byte sequences and out-of-vocabulary ids are replaced with U+FFFD.
    """

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self._tokens = np.array([*tokens, _REPLACEMENT], object)
        self._partial = np.array(
            [t.decode(errors="ignore").encode() != t for t in self._tokens]
        )
        self._pending = b""

    def feed(self, ids: Sequence[int]) -> bytes:
        """Decode ``ids`` and return the characters they complete."""
        ids = np.asarray(ids)
        unknown_id = len(self._tokens) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(np.intp)
        chunks = self._tokens[ids].tolist()
        # In the start state, valid UTF-8 tokens pass through unchanged, so skip the state machine.
        needs_validation = self._partial[ids]
        needs_validation[1:] |= needs_validation[:-1].copy()
        needs_validation[:1] |= bool(self._pending)
        for i in np.flatnonzero(needs_validation).tolist():
            chunks[i], self._pending = _advance_utf8_state(self._pending, chunks[i])
        return b"".join(chunks)

    def finish(self) -> bytes:
        """Flush any incomplete character as U+FFFD and reset the decoder for a new stream."""
        incomplete, self._pending = self._pending, b""
        return _REPLACEMENT if incomplete else b""
