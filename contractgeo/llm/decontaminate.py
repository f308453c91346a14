"""Find benchmark passages in training text through a broadcast set of their word windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractgeo.session import materialize

WINDOW = 10
# Windows broadcast at once (about 100 bytes each). A larger benchmark is scanned in several sets.
MAX_WINDOWS = 1_000_000

# Bytes that belong to words after lower-casing: digits, a-z and everything outside ASCII.
_KEPT = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
_FACTOR = 0x9E3779B97F4A7C15

FOUND = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])


def words(text: str | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").lower().translate(_KEPT).split()


class WindowSet:
    """Word windows of benchmark items, searched by rolling hash and verified word by word."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], width: int):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], list[str]] = {}
        for name, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text]
            size = min(width, len(ids))
            for k in range(len(ids) - size + 1):
                owners = self.items.setdefault(tuple(ids[k:k + size]), [])
                if name is not None and (not owners or owners[-1] != name):
                    owners.append(name)
        self.hashes = {}
        for size in sorted({len(x) for x in self.items}):
            rows = np.array([x for x in self.items if len(x) == size], np.uint64)
            self.hashes[size] = np.unique(self._roll(rows.reshape(-1), size)[::size])

    @staticmethod
    def _roll(ids: np.ndarray, size: int) -> np.ndarray:
        """Hash of every run of ``size`` ids, wrapping around at 64 bits."""
        count = len(ids) - size + 1
        total = np.zeros(count, np.uint64)
        for k in range(size):
            total = total * np.uint64(_FACTOR) + ids[k:k + count]
        return total ^ (total >> np.uint64(31))

    def search(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans (end exclusive) of all occurrences, and the items they belong to."""
        ids = np.fromiter(map(self.numbers.get, text, [0] * len(text)), np.uint64, len(text))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        spans, items = [], set()
        for size, known in self.hashes.items():
            if not (unknown[size:] == unknown[:-size]).any():
                continue
            rolled = self._roll(ids, size)
            at = np.searchsorted(known, rolled)
            at[at == len(known)] = 0
            for start in np.flatnonzero(known[at] == rolled).tolist():
                owners = self.items.get(tuple(ids[start:start + size].tolist()))
                if owners is not None:
                    spans.append((start, start + size))
                    items.update(owners)
        return spans, items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _window_sets(benchmark: DataFrame, width: int, limit: int, id_col: str, text_col: str):
    """Window sets of at most ``limit`` windows each, read item by item from the benchmark."""
    batch, size = [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), text_col).dropna(subset=[text_col]).toLocalIterator():
        text = words(row[1])
        while text:
            # A very long item continues in the next set, overlapping by all but one word of a window.
            part = text[:limit + width - 1]
            batch.append((row[0], part))
            size += max(1, len(part) - width + 1)
            text = text[limit:] if len(text) > len(part) else []
            if size >= limit:
                yield WindowSet(batch, width)
                batch, size = [], 0
    yield WindowSet(batch, width)


def _scan(windows, text: Column, found: Column | None) -> Column:
    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for value, old in zip(texts, earlier):
            doc = words(value.as_py())
            spans, items = windows.value.search(doc) if doc else ([], set())
            before = old.as_py() or {"spans": [], "items": []}
            spans += [(s["start"], s["end"]) for s in before["spans"]]
            rows.append({"n_words": len(doc), "spans": [{"start": a, "end": b} for a, b in merge_spans(spans)],
                         "items": sorted(items.union(before["items"]))})
        return pa.array(rows, _FOUND)

    return scan(text, found if found is not None else F.lit(None).cast(FOUND))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, out: str = "found", width: int = WINDOW,
                   max_windows: int = MAX_WINDOWS, text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``out``: word count, hit word spans and the benchmark items they come from.

    A window is ``width`` consecutive words of an item; an item of fewer words is one window. A
    span covers every word inside any occurrence. Null or empty texts have no words and no hits;
    items without words have no windows; hits of items without an id count, but name no item; an empty benchmark hits nothing. An existing
    column named ``out`` is replaced; all other columns and repeated rows stay.

    The driver reads the benchmark item by item and broadcasts at most about ``max_windows``
    windows at once; a larger benchmark is scanned set after set, each adding to the same column.
    """
    found = shared = None
    texts = docs.drop(out)
    for windows in _window_sets(benchmark, width, max_windows, item_id_col, item_text_col):
        if shared is not None:
            # What earlier sets found is written, so that workers hold one set at a time.
            texts = materialize(texts, "benchmark-hits")
            shared.unpersist()
        shared = docs.sparkSession.sparkContext.broadcast(windows)
        texts = texts.withColumn(out, _scan(shared, F.col(text_col), found))
        found = F.col(out)
    return texts


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that hold a benchmark window anywhere; columns stay as they are.

    Takes the options of :func:`benchmark_hits`.
    """
    out = options.setdefault("out", "_benchmark_hits")
    return benchmark_hits(docs, benchmark, **options).where(F.size(f"{out}.spans") == 0).drop(out)
