"""Results per word that a worker keeps while it works through texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Words remembered per generation and worker process. Longer words are rare and not remembered.
REMEMBERED = 300_000
MAX_LENGTH = 64
# Characters of texts whose words are looked up together.
CHARS_AT_ONCE = 1_000_000


class WordMemory(dict):
    """What ``compute`` gave for the words met lately.

    When the memory is full, its words become the old generation and replace the one before. Old
    words that are met again move up, so common words are never forgotten.
    """

    def __init__(self, compute: Callable[[str], bytes], limit: int = REMEMBERED):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.old: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.old.get(word)
        if found is None:
            found = self.compute(word)
        if len(word) <= MAX_LENGTH:
            self.keep(word, found)
        return found

    def keep(self, word: str, found: bytes) -> None:
        if len(self) >= self.limit:
            self.old = self.copy()
            self.clear()
        self[word] = found

    def unknown(self, texts: Iterable[list[str]]) -> list[str]:
        """The distinct words of texts that would have to be computed, without those too long to remember."""
        return [word for word in set().union(*texts) if word not in self and word not in self.old and len(word) <= MAX_LENGTH]


class LastBatch:
    """The result of the latest Arrow batch.

    Spark calls a function again on the same batch for each other function that uses its result.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self.compute = compute
        self.batch = self.result = None

    def __call__(self, batch: pa.Array) -> pa.Array:
        if self.batch is None or not batch.equals(self.batch):
            self.batch = self.result = None  # makes room for the next ones
            self.result = self.compute(batch)
            self.batch = batch
        return self.result


def token_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, "<i4"), *ids])))


def in_groups(texts: Iterable[str]) -> Iterator[list[str]]:
    """Texts in their order, in lists of about ``CHARS_AT_ONCE`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group
