"""Text to the ids of a sentencepiece vocabulary of the merge type, and back."""

from __future__ import annotations

import re
import sys
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from contractgeo.llm.memory import LastBatch, WordMemory, in_groups, token_lists
from contractgeo.llm.merging import PairMerger, by_word

# The library's sign for a blank, and the runs between blanks, each with the blanks before it.
BLANK = "▁"
RUN = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")

# Merged runs that are compared with the library's ids in one call.
CHECKED_AT_ONCE = 10_000


def part_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Where a run can be cut on, because no piece reaches over: after a word, before other characters.

    Word characters that some piece joins with what follows a word don't end a part.
    """
    pairs = {piece[k:k + 2] for piece in pieces for k in range(len(piece) - 1)}
    joined = re.escape("".join(sorted(a for a, b in pairs if re.match(r"\w\W", a + b))) or "_")
    return re.compile(rf"(?:\W|[{joined}])*+(?:[^\W{joined}]++(?:[{joined}](?:\W|[{joined}])*+)?+)*+")


class PieceBpe:
    """Encoder and decoder for one model; unknown characters become the pieces of their bytes."""

    def __init__(self, model: bytes):
        self.model = model
        self.library = SentencePieceProcessor(model_proto=model)
        every = range(self.library.get_piece_size())
        special = {k for k in every if self.library.is_control(k) or self.library.is_unknown(k) or self.library.is_byte(k)}
        self.ids = {self.library.id_to_piece(k): k for k in every if k not in special}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(self.library.is_byte, self.bytes)) or any(map(self.library.is_unused, every)):
            raise ValueError("the model must have a piece for every byte and no unused pieces")
        if self.library.normalize("a") != f"{BLANK}a" or any(BLANK in piece.lstrip(BLANK) for piece in self.ids):
            raise ValueError("the model must put a blank before each text and have no pieces with blanks inside")
        # A higher score merges first.
        self.order = {piece: -self.library.get_score(k) for piece, k in self.ids.items()}
        self.cut = part_pattern(self.ids).findall
        self.parts = WordMemory(self.merge)
        self.runs = WordMemory(self.merge_run)
        self.unchecked: list[tuple[str, bytes]] = []
        self.encode_batch = LastBatch(self._encode_batch)

    def __reduce__(self):
        return PieceBpe, (self.model,)

    def merge_run(self, run: str) -> bytes:
        """Ids of the text between two blanks, which is kept for the next check."""
        ids = b"".join(map(self.parts.__getitem__, self.cut(run)))
        self.check_later(run, ids)
        return ids

    def check_later(self, run: str, ids: bytes) -> None:
        if run != BLANK:  # the library adds no blank to an empty text
            self.unchecked.append((run, ids))
            if len(self.unchecked) >= CHECKED_AT_ONCE:
                self.check()

    def merge(self, run: str) -> bytes:
        """Ids of one part of a run as little-endian 32-bit integers.

        The agenda holds every adjacent pair of symbols that together form a piece, the highest score
        first and then the leftmost. Taking a pair joins its symbols and adds the pairs that the new
        symbol forms with its neighbors. Pairs whose symbols have changed since are passed over.
        """
        size = len(run)
        order = self.order.get
        # Where the symbol that starts at a position ends (0: no symbol starts there), and the start of the one before.
        end, before = [*range(1, size + 1), 0], [*range(-1, size)]
        agenda = [(score, k, k + 2) for k in range(size - 1) if (score := order(run[k:k + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, left, stop = heappop(agenda)
            middle = end[left]
            if not middle or end[middle] != stop:
                continue
            end[left], end[middle], before[stop] = stop, 0, left
            if left and (score := order(run[before[left]:stop])) is not None:
                heappush(agenda, (score, before[left], stop))
            if stop < size and (score := order(run[left:end[stop]])) is not None:
                heappush(agenda, (score, left, end[stop]))
        ids, k = array("i"), 0
        while k < size:
            symbol = run[k:end[k]]
            known = self.ids.get(symbol)
            if known is None:
                ids.extend(self.bytes[b] for b in symbol.encode("utf-8", "replace"))
            else:
                ids.append(known)
            k = end[k]
        return ids.tobytes()

    @cached_property
    def in_order(self) -> list[str]:
        """Pieces in the order in which they merge."""
        return sorted(self.order, key=self.order.get)

    @cached_property
    def has_tie(self) -> Callable[[str], re.Match | None]:
        """Finds merged pieces that share their score with others, where only the place in a text decides."""
        count = Counter(self.order.values())
        return re.compile("|".join(["(?!)", *(re.escape(p) for p, score in self.order.items() if len(p) > 1 < count[score])])).search

    @cached_property
    def merger(self) -> PairMerger:
        return PairMerger({piece: k for k, piece in enumerate(self.in_order)})

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The place in ``in_order`` of every character (-1: no piece), and the id of every place."""
        characters = np.full(sys.maxunicode + 1, -1, np.int32)
        for k, piece in enumerate(self.in_order):
            if len(piece) == 1:
                characters[ord(piece)] = k
        return characters, np.array([self.ids[piece] for piece in self.in_order], np.int32)

    def learn(self, runs: list[str]) -> None:
        """Merge new runs, all of one length together.

        Each run has its own row of the agenda, from which a step takes the best pair. Runs with
        ties, or with characters that are no pieces, are left to ``merge_run``.
        """
        same_length = defaultdict(list)
        for run in runs:
            if not self.has_tie(run):
                same_length[len(run)].append(run)
        characters, ids = self.tables
        for size, same in same_length.items():
            symbols = characters[np.frombuffer("".join(same).encode("utf-32-le", "surrogatepass"), "<u4")].reshape(-1, size)
            known = np.flatnonzero((symbols >= 0).all(1))
            merged = self.merger.merge(symbols[known])
            for run, found in by_word(same, ((known[rows], ids[left]) for rows, left in merged)):
                self.runs.keep(run, found)
                self.check_later(run, found)

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each whole text, without begin and end ids."""
        for group in in_groups(texts):
            cut = [RUN.findall(self.library.normalize(text)) for text in group]
            self.learn(self.runs.unknown(cut))
            for runs in cut:
                yield np.frombuffer(b"".join(map(self.runs.__getitem__, runs)), "<i4")

    def _encode_batch(self, texts: pa.Array) -> pa.Array:
        ids = token_lists(list(self.encode_all(x.as_py() or "" for x in texts)))
        self.check()
        return ids

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))

    def check(self) -> None:
        """Compare all runs that were merged since the last check with the library's ids."""
        # The library puts the first blank back.
        expected = self.library.encode([run[1:] for run, _ in self.unchecked], num_threads=1)
        for (run, ids), ours in zip(self.unchecked, expected):
            if array("i", ours).tobytes() != ids:
                raise ValueError(f"the library gives other ids for {run[:100]!r}")
        self.unchecked.clear()


def share(spark: SparkSession, path: str):
    """Broadcast the encoder of a model file (a fixed vocabulary, about 0.5 MB)."""
    with open(path, "rb") as model:
        return spark.sparkContext.broadcast(PieceBpe(model.read()))


def encode(text: Column, bpe) -> Column:
    """Token ids of whole texts as ``array<int>``; null and empty texts have none.

    What is merged in an Arrow batch is compared with the ids of the sentencepiece library, and a
    difference raises an error. Strings of control pieces in a text are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        return bpe.value.encode_batch(texts)

    return to_ids(text)


def decode(ids: Column, bpe) -> Column:
    """The text that token ids stand for; null ids give an empty text, unknown ids an error."""

    @F.arrow_udf("string")
    def to_text(rows: pa.Array) -> pa.Array:
        # One row at a time: a batch of lists of numbers takes ten times the memory of its ids.
        return pa.array([bpe.value.library.decode(x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else []) for x in rows], pa.string())

    return to_text(ids)
