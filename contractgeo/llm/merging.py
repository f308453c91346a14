"""Byte-pair merging of many short words at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Stands for pairs that form no piece; above every rank.
NO_RANK = np.iinfo(np.int32).max


class PairMerger:
    """Joins neighboring symbols by the ranks of the pieces they form.

    ``ranks`` gives every piece a number of its own, which also stands for the piece as a symbol.
    """

    def __init__(self, ranks: dict[bytes, int] | dict[str, int]):
        self.size = max(ranks.values(), default=0) + 1
        formed = {}
        for piece, rank in ranks.items():
            for k in range(1, len(piece)):
                left, right = ranks.get(piece[:k]), ranks.get(piece[k:])
                if left is not None and right is not None:
                    formed[left * self.size + right] = rank
        pairs = np.array(sorted(formed), np.int64)
        self.formed = np.array([formed[pair] for pair in pairs.tolist()] + [NO_RANK], np.int32)
        self.pairs = np.append(pairs, np.iinfo(np.int64).max)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pieces that pairs of symbols form."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.formed[at], NO_RANK)

    def merge(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers and final symbols of words of equal length, those with equally many symbols together.

        Each row of ``symbols`` is a word. A step joins the pair of lowest rank in every row, the
        leftmost one of equals, and looks up the pairs that the new symbol forms with its neighbors.
        """
        words = np.arange(len(symbols))
        pairs = self.rank(symbols[:, :-1], symbols[:, 1:])
        while pairs.size:
            at = pairs.argmin(1)
            low = pairs[np.arange(len(words)), at]
            live = low < NO_RANK
            if not live.all():
                yield words[~live], symbols[~live]
                words, symbols, pairs, at, low = words[live], symbols[live], pairs[live], at[live], low[live]
            rows, width = np.arange(len(words)), symbols.shape[1] - 1
            symbols = _without(symbols, rows, at + 1)
            symbols[rows, at] = low
            pairs = _without(pairs, rows, at)
            after, before = np.flatnonzero(at > 0), np.flatnonzero(at < width - 1)
            pairs[after, at[after] - 1] = self.rank(symbols[after, at[after] - 1], low[after])
            pairs[before, at[before]] = self.rank(low[before], symbols[before, at[before] + 1])
        if len(words):
            yield words, symbols


def by_word(words: list[str], merged: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[str, bytes]]:
    """Every merged word with the bytes of its row."""
    for places, rows in merged:
        raw, width = rows.tobytes(), rows.itemsize * rows.shape[1]
        for k, place in enumerate(places.tolist()):
            yield words[place], raw[k * width:(k + 1) * width]


def _without(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """A copy of ``table`` that lacks one cell of each row."""
    kept = np.ones(table.shape, bool)
    kept[rows, columns] = False
    return table[kept].reshape(len(table), table.shape[1] - 1)
