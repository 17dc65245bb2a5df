"""A bounded cache, kept by each Python worker, of values worked out once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

# Entries of about 200 bytes each, so the caches of an executor's workers stay in the low hundreds of MB.
CACHE_ENTRIES = 400_000
# Longer words hardly ever come back.
LONGEST_KEPT = 64


class WordValues(dict):
    """Word to value.  ``learn`` evaluates many unknown words in one call; a full cache starts afresh."""

    def __init__(self, evaluate: Callable[[list[str]], Iterable], entries: int = CACHE_ENTRIES):
        super().__init__()
        self.evaluate = evaluate
        self.entries = entries
        self.frequent: Mapping = {}
        self.long: list[str] = []

    def keep_frequent(self, values: Mapping) -> None:
        """Values that are known beforehand and outlast every clearing."""
        self.frequent = values
        self.update(values)

    def learn(self, words: set[str]) -> None:
        """Give every one of ``words`` a value; long ones are forgotten at the next call."""
        for word in self.long:
            self.pop(word, None)
        unknown = list(words.difference(self))
        if len(self) + len(unknown) > self.entries:
            self.clear()
            self.update(self.frequent)
            unknown = list(words.difference(self))
        self.update(zip(unknown, self.evaluate(unknown)))
        self.long = [word for word in unknown if len(word) > LONGEST_KEPT]
