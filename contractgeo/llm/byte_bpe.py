"""Byte-level BPE: text to token ids by merge ranks, and back to the same bytes."""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from contractgeo.llm.memory import LastBatch, WordMemory, in_groups, token_lists
from contractgeo.llm.merging import PairMerger, by_word

# How text is cut before merging: contractions, words, numbers, other characters, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Children of a node in the segment tree.
FAN = 32
# Above every rank times every position.
NO_RANK = 1 << 60
NO_PAIR = NO_RANK


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: join the neighboring pair of lowest rank, leftmost first, until none is left.

    A segment tree with ``FAN`` children per node lies over the byte positions. Each live position
    holds the rank of the pair that starts there, with the position as tie-breaker, and each node
    the minimum below it. The top names the next merge, and a merge updates the pairs next to it
    in logarithmic time.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    rank = ranks.get
    after, before = list(range(1, size + 2)), list(range(-1, size))
    pairs = [rank(piece[k:k + 2], NO_RANK) * size + k for k in range(size - 1)]
    pairs.append(NO_PAIR)
    levels = [pairs]
    while len(levels[-1]) > FAN:
        levels.append([min(levels[-1][k:k + FAN]) for k in range(0, len(levels[-1]), FAN)])
    top = levels[-1]
    while (low := min(top)) < NO_RANK:
        k = low % size
        gone = after[k]
        end = after[k] = after[gone]
        before[end] = k
        pairs[gone] = NO_PAIR
        pairs[k] = rank(piece[k:after[end]], NO_RANK) * size + k if end < size else NO_PAIR
        left = before[k]
        if left >= 0:
            pairs[left] = rank(piece[left:end], NO_RANK) * size + left
        if top is not pairs:
            _refresh(levels, {k, gone, max(left, 0)})
    ids, k = [], 0
    while k < size:
        end = after[k]
        ids.append(ranks[piece[k:end]])
        k = end
    return ids


def _refresh(levels: list[list[int]], changed: set[int]) -> None:
    """Recompute the minima above changed positions, level by level."""
    for lower, upper in zip(levels, levels[1:]):
        changed = {k // FAN for k in changed}
        for k in changed:
            upper[k] = min(lower[k * FAN:(k + 1) * FAN])


class ByteBpe:
    """Encoder and decoder for one rank table."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT).findall
        self.memory = WordMemory(lambda piece: array("i", merge_piece(piece.encode("utf-8", "replace"), ranks)).tobytes())
        self.encode_batch = LastBatch(self._encode_batch)

    def __reduce__(self):
        return ByteBpe, (self.ranks,)

    @cached_property
    def merger(self) -> PairMerger:
        return PairMerger(self.ranks)

    @cached_property
    def bytes(self) -> np.ndarray:
        """Ranks of the single bytes."""
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    def learn(self, pieces: list[str]) -> None:
        """Merge new pieces whose segment tree is a single node, all of one length together."""
        same_length = defaultdict(dict)
        for piece in pieces:
            raw = piece.encode("utf-8", "replace")
            if len(raw) <= FAN and raw not in self.ranks:
                same_length[len(raw)][piece] = raw
        for size, raws in same_length.items():
            symbols = self.bytes[np.frombuffer(b"".join(raws.values()), np.uint8)].reshape(-1, size)
            for piece, ids in by_word(list(raws), self.merger.merge(symbols)):
                self.memory.keep(piece, ids)

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        for group in in_groups(texts):
            cut = list(map(self.split, group))
            self.learn(self.memory.unknown(cut))
            for pieces in cut:
                yield np.frombuffer(b"".join(map(self.memory.__getitem__, pieces)), "<i4")

    def _encode_batch(self, texts: pa.Array) -> pa.Array:
        return token_lists(list(self.encode_all(x.as_py() or "" for x in texts)))

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def share(spark: SparkSession, path: str):
    """Broadcast the encoder of a rank file (a fixed vocabulary, about 1 MB)."""
    return spark.sparkContext.broadcast(ByteBpe(read_ranks(path)))


def encode(text: Column, bpe) -> Column:
    """Token ids of whole texts as ``array<int>``; null and empty texts have none.

    Special-token strings in a text are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        return bpe.value.encode_batch(texts)

    return to_ids(text)


def decode(ids: Column, bpe) -> Column:
    """The bytes that token ids stand for; null ids give empty bytes, unknown ids an error."""

    @F.arrow_udf("binary")
    def to_bytes(rows: pa.Array) -> pa.Array:
        return pa.array([bpe.value.decode(x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else []) for x in rows], pa.binary())

    return to_bytes(ids)
