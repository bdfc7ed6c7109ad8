"""Merge words that were split with spaces to evade a filter."""

import itertools
from collections.abc import Iterable


class SplitWordMerger:
    """Merges adjacent tokens that concatenate to one of ``target_words``.

    Tokens aren't merged if they are all ``ordinary`` words, so "worth less" keeps its meaning.
    """

    def __init__(
        self, target_words: Iterable[bytes] = (), ordinary: Iterable[bytes] = ()
    ) -> None:
        self._words = frozenset(target_words)
        self._beginnings = {
            word[:end] for word in self._words for end in range(1, len(word))
        }
        self._fragments = {
            word[start:end]
            for word in self._words
            for start, end in itertools.combinations(range(len(word) + 1), 2)
        }.difference(ordinary)

    def _end_of_word(self, tokens: list[bytes], start: int) -> int:
        """Return the exclusive end of the longest match at ``start``, or ``start + 1`` if none."""
        candidate, end = tokens[start], start + 1
        for i in range(start + 1, len(tokens)):
            if candidate not in self._beginnings:
                break
            candidate += tokens[i]
            if candidate in self._words and not self._fragments.isdisjoint(
                tokens[start : i + 1]
            ):
                end = i + 1
        return end

    def distinct_words(self, tokens: list[bytes]) -> set[bytes]:
        """Return the distinct words in a tokenized sentence after merging split words."""
        words = set(tokens)
        if words.isdisjoint(self._fragments):
            return words
        words, start = set(), 0
        while start < len(tokens):
            end = self._end_of_word(tokens, start)
            words.add(b"".join(tokens[start:end]))
            start = end
        return words
