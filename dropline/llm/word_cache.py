"""Results for words that come again and again within a Python worker."""

from __future__ import annotations


class WordCache:
    """Keeps the results of the words used last: at least ``size`` of them, and about twice as many at most."""

    def __init__(self, size: int = 400_000):
        self.size = size
        self.known: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def missing(self, words: set[str]) -> set[str]:
        """The words without a result; those of the others are in ``known`` until the next call."""
        if len(self.known) > self.size:
            self._old, self.known = self.known, {}
        new = words.difference(self.known)
        again = {w for w in new if w in self._old}
        self.known.update((w, self._old[w]) for w in again)
        return new - again
