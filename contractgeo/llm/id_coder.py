"""Compressed blocks of token ids: an adaptive mix of three predictions drives a range coder.

A block is coded on its own: it starts from an untrained model and carries a checksum. Inside a
block the ids are laid out as parallel lanes, each with its own range coder, while all lanes share
and train one model. So each step codes one id per lane with a few array operations.

The chance of an id mixes how often it occurred (order 0), and what followed the last id (order 1)
and the last two ids (order 2). The mixing weights follow how often each prediction was right.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1 << 20
MAX_LANES = 2048
STEPS_PER_LANE = 256

TOTAL_BITS = 24  # chances are parts of 2**24
TABLE_BITS = 23  # order-0 chances are parts of 2**23, scaled down by what the other orders take
FLOOR = 8  # every id keeps at least this order-0 chance
MAX_WEIGHT = 0.75  # most that one prediction may take, so that every id stays codable
REFRESH = 32  # most steps between updates of order-0 chances and weights; the first come sooner
PAIR_BITS = 18
LEVEL_BITS = 3  # confidence of a prediction
LEVELS = 1 << LEVEL_BITS
GAIN = 32

HEADER = struct.Struct("<5I")  # ids, vocabulary, lanes, checksum, payload words
U = np.uint64
TOTAL, HALF, WORD = U(1 << TOTAL_BITS), U(TABLE_BITS), U(32)


class Mixer:
    """The model that encoder and decoder train alike."""

    def __init__(self, vocabulary: int, lanes: int):
        self.counts = np.ones(vocabulary, np.int64)
        self.after_one = np.zeros(vocabulary, np.int64)  # predicted id and, in the low bits, confidence
        self.after_two = np.zeros(1 << PAIR_BITS, np.int64)
        self.right = np.ones((2, LEVELS))
        self.tried = np.full((2, LEVELS), 4.0)
        self.last = np.zeros(lanes, np.int64)
        self.pair = np.zeros(lanes, np.int64)
        self.steps = 0
        self.fresh: list[np.ndarray] = []

    def predict(self) -> None:
        """Chances of the next ids: two favored ids per lane with their weights, and the order-0 rest."""
        if self.steps % REFRESH == 0 or self.steps & (self.steps - 1) == 0:
            if self.fresh:
                self.counts += GAIN * np.bincount(np.concatenate(self.fresh), minlength=len(self.counts))
                self.fresh = []
            sums = np.concatenate([[0], np.cumsum(self.counts)])
            room = (1 << TABLE_BITS) - FLOOR * len(self.counts)
            self.table = (sums * (room / sums[-1])).astype(U) + U(FLOOR) * np.arange(len(sums), dtype=U)
            self.table[-1] = 1 << TABLE_BITS
            self.weights = (np.minimum(MAX_WEIGHT, self.right / self.tried) * (1 << TOTAL_BITS)).astype(U)
        self.steps += 1
        self.one, self.two = self.after_one[self.last], self.after_two[self.pair]
        self.id_one, self.id_two = self.one >> LEVEL_BITS, self.two >> LEVEL_BITS
        self.weight_two = self.weights[1][self.two & (LEVELS - 1)]
        self.weight_one = self.weights[0][self.one & (LEVELS - 1)] * (TOTAL - self.weight_two) >> U(TOTAL_BITS)
        self.rest = TOTAL - self.weight_one - self.weight_two

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id's part of the total."""
        start = self.table[ids] * self.rest >> HALF
        width = (self.table[ids + 1] * self.rest >> HALF) - start
        width += self.weight_one * (ids == self.id_one) + self.weight_two * (ids == self.id_two)
        start += self.weight_one * (ids > self.id_one) + self.weight_two * (ids > self.id_two)
        return start, width

    def find(self, point: np.ndarray) -> np.ndarray:
        """The ids whose parts hold the given points."""
        swap = self.id_one > self.id_two
        fixed = None
        for favored, weight in ((np.minimum(self.id_one, self.id_two), np.where(swap, self.weight_two, self.weight_one)),
                                (np.maximum(self.id_one, self.id_two), np.where(swap, self.weight_one, self.weight_two))):
            start = self.table[favored] * self.rest >> HALF
            beyond = point >= (self.table[favored + 1] * self.rest >> HALF) + weight
            inside = (point >= start) & ~beyond
            fixed = np.where(inside, favored, -1) if fixed is None else np.where(inside & (fixed < 0), favored, fixed)
            point = point - weight * beyond
        point = np.minimum(point, self.rest - U(1))
        at = ((point + U(1)) << HALF) - U(1)
        return np.where(fixed >= 0, fixed, np.searchsorted(self.table, at // self.rest, "right") - 1)

    def learn(self, ids: np.ndarray) -> None:
        for order, (table, slot, old, guess) in enumerate((
                (self.after_one, self.last, self.one, self.id_one), (self.after_two, self.pair, self.two, self.id_two))):
            hit, level = ids == guess, old & (LEVELS - 1)
            self.tried[order] += np.bincount(level, minlength=LEVELS)
            self.right[order] += np.bincount(level[hit], minlength=LEVELS)
            table[slot] = np.where(hit, old + (level < LEVELS - 1), np.where(level > 1, old - (level + 1 >> 1), ids << LEVEL_BITS))
        self.fresh.append(ids)
        self.pair = (self.last * 0x9E3779B1 + ids * 0x85EBCA6B >> 7) & ((1 << PAIR_BITS) - 1)
        self.last = ids


def encode_block(ids: np.ndarray) -> bytes:
    """One block of up to ``BLOCK_IDS`` ids (below 2**19) as header and payload."""
    count = len(ids)
    lanes = max(1, min(MAX_LANES, count // STEPS_PER_LANE))
    steps = -(-count // lanes)
    vocabulary = int(ids.max(initial=0)) + 1
    grid = np.zeros(lanes * steps, np.int64)
    grid[:count] = ids
    grid = grid.reshape(lanes, steps).T.copy()
    model = Mixer(vocabulary, lanes)
    low, span = np.zeros(lanes, U), np.full(lanes, ~U(0))
    words, used = np.zeros((lanes, steps + 2), U), np.zeros(lanes, np.int64)
    for row in grid:
        model.predict()
        start, width = model.interval(row)
        part = span >> U(TOTAL_BITS)
        moved = low + part * start
        over = np.flatnonzero(moved < low)
        words[over, used[over] - 1] += U(1)
        low, span = moved, part * width
        full = np.flatnonzero(span >> WORD == 0)
        words[full, used[full]] = low[full] >> WORD
        used[full] += 1
        low[full] <<= WORD
        span[full] <<= WORD
        model.learn(row)
    every = np.arange(lanes)
    words[every, used], words[every, used + 1] = low >> WORD, low & U(0xFFFFFFFF)
    used += 2
    for k in range(words.shape[1] - 1, 0, -1):  # carries ripple to the front once, at the end
        words[:, k - 1] += words[:, k] >> WORD
    packed = words.astype("<u4")[np.arange(words.shape[1]) < used[:, None]]
    payload = used.astype("<u4").tobytes() + packed.tobytes()
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return HEADER.pack(count, vocabulary, lanes, check, len(payload) // 4) + payload


def decode_block(data: memoryview, at: int = 0) -> tuple[np.ndarray, int]:
    """The ids of the block that starts at ``at``, and where the next one starts.

    Raises ``ValueError`` if the checksum doesn't match.
    """
    count, vocabulary, lanes, check, size = HEADER.unpack_from(data, at)
    at += HEADER.size
    stored = np.frombuffer(data, "<u4", size, at)
    used, stored = stored[:lanes].astype(np.int64), np.append(stored[lanes:], 0).astype(U)
    place = np.cumsum(used) - used
    model = Mixer(vocabulary, lanes)
    code, span = stored[place] << WORD | stored[place + 1], np.full(lanes, ~U(0))
    place += 2
    grid = np.empty((-(-count // lanes), lanes), np.int64)
    for row in grid:
        model.predict()
        part = span >> U(TOTAL_BITS)
        row[:] = model.find(np.minimum(code // part, TOTAL - U(1)))
        start, width = model.interval(row)
        code, span = code - part * start, part * width
        full = np.flatnonzero(span >> WORD == 0)
        code[full] = code[full] << WORD | stored[place[full]]
        place[full] += 1
        span[full] <<= WORD
        model.learn(row)
    ids = grid.T.reshape(-1)[:count].astype("<u4")
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("a block of token ids is damaged")
    return ids, at + 4 * size
