"""Adaptive context-mixing range coder for token ids.

Ids are cut into blocks that start from a fresh model, carry a checksum and
decode alone. For each id the model looks up which id last followed the two
ids before it (order 2) and the one before it (order 1). Whether a prediction
holds is coded with a probability mixed from two adaptive counters: one for
how often this context was right, one for its order in general. An id that no
prediction hits is coded by its bit length, whose shares adapt (order 0), then by
its remaining bits.

All blocks of a call advance together: step ``t`` codes id ``t`` of every block
with array operations.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
_SLOTS = (1 << 10, 1 << 11)  # prediction slots of order 1 and 2
_TOP, _FULL, _ALL = np.uint64(1 << 24), np.uint64(0xFFFFFFFF), np.uint64(1 << 16)
_0, _1, _8, _16, _24 = map(np.uint64, (0, 1, 8, 16, 24))
_EVEN = 1 << 15
# Bit lengths 0 to 31 begin with equal shares; each keeps at least 1/2048 when it moves towards an aim.
_STARTS = np.arange(33, dtype=np.int32) * 2048
_AIMS = np.array([[i * 32 + (64512 if i > size else 0) for i in range(33)] for size in range(32)], np.int32)
_LOG = np.log(np.clip(np.arange(65537), 32, 65504) / (65536 - np.clip(np.arange(65537), 32, 65504))).astype(np.float32)


class _Writer:
    """Range encoders side by side; carries are settled at the end."""

    def __init__(self, lanes: int, room: int):
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, _FULL)
        self.out = np.zeros((lanes, room), np.uint16)
        self.at = np.zeros(lanes, np.int64)

    def narrow(self, start: np.ndarray, size: np.ndarray, shift: np.ndarray | np.uint64) -> None:
        """Take the part from ``start`` of length ``size`` out of 2**shift; all of it leaves a block as it is."""
        n = len(start)
        part = self.range[:n] >> shift
        whole = size >> shift == 1
        self.low[:n] += part * start
        self.range[:n] = np.where(whole, self.range[:n], part * size)
        rows = np.flatnonzero(self.range[:n] < _TOP)
        while len(rows):
            self._shift(rows)
            rows = rows[self.range[rows] < _TOP]

    def _shift(self, rows: np.ndarray) -> None:
        low = self.low[rows]
        over = rows[low > _FULL]
        self.out[over, self.at[over] - 1] += 1
        self.out[rows, self.at[rows]] = (low & _FULL) >> _24
        self.at[rows] += 1
        self.low[rows] = low << _8 & _FULL
        self.range[rows] <<= _8

    def finish(self) -> list[bytes]:
        for _ in range(4):
            self._shift(np.arange(len(self.at)))
        carry = np.zeros(len(self.at), np.uint16)
        for column in range(int(self.at.max(initial=0)) - 1, -1, -1):
            digit = self.out[:, column] + carry
            self.out[:, column], carry = digit & 255, digit >> 8
        return [row[:n].tobytes() for row, n in zip(self.out.astype(np.uint8), self.at)]


class _Reader:
    """Range decoders side by side."""

    def __init__(self, blocks: list[bytes]):
        self.data = np.zeros((len(blocks), max(map(len, blocks)) + 8), np.uint8)
        for row, block in zip(self.data, blocks):
            row[: len(block)] = np.frombuffer(block, np.uint8)
        self.code = self.data[:, :4].astype(np.uint64) @ np.array([1 << 24, 1 << 16, 1 << 8, 1], np.uint64)
        self.range = np.full(len(blocks), _FULL)
        self.at = np.full(len(blocks), 4)

    def point(self, n: int, shift: np.ndarray | np.uint64) -> np.ndarray:
        """Where the next part of each of the first n blocks lies, out of 2**shift."""
        return np.minimum(self.code[:n] // (self.range[:n] >> shift), (_1 << shift) - _1)

    def narrow(self, start: np.ndarray, size: np.ndarray, shift: np.ndarray | np.uint64) -> None:
        n = len(start)
        part = self.range[:n] >> shift
        whole = size >> shift == 1
        self.code[:n] -= part * start
        self.range[:n] = np.where(whole, self.range[:n], part * size)
        rows, last = np.flatnonzero(self.range[:n] < _TOP), self.data.shape[1] - 1  # damaged blocks may run past their end
        while len(rows):
            self.code[rows] = self.code[rows] << _8 | self.data[rows, np.minimum(self.at[rows], last)]
            self.at[rows] += 1
            self.range[rows] <<= _8
            rows = rows[self.range[rows] < _TOP]


def _run(coder: _Writer | _Reader, lengths: np.ndarray, ids: np.ndarray, known: bool) -> np.ndarray:
    """Code ``ids`` (blocks x steps), which is read if ``known`` and filled in otherwise.

    ``lengths`` must not increase, so that the blocks still running come first.
    """
    lanes = len(lengths)
    guess = [np.zeros(lanes * n, np.int32) for n in _SLOTS]
    trust = [np.zeros(lanes * n, np.uint8) for n in _SLOTS]
    hits = np.full((2, lanes * 8), _EVEN, np.int32)  # by order and how often the context was right
    general = np.full((2, lanes), _EVEN, np.int32)  # by order
    shares = np.tile(_STARTS, (lanes, 1))  # where each bit length begins, out of 2**16
    before, last = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
    every = np.arange(lanes)
    for step in range(int(lengths.max(initial=0))):
        n = int(np.searchsorted(-lengths, -step, side="left"))
        lane, target, open_ = every[:n], ids[:n, step].copy(), np.ones(n, bool)
        slots = [
            last[:n] * 40503 % _SLOTS[0] + lane * _SLOTS[0],
            (last[:n] * 40503 + before[:n] * 30011) % _SLOTS[1] + lane * _SLOTS[1],
        ]
        offers = [guess[order].take(slots[order]) for order in (0, 1)]
        levels = [trust[order].take(slots[order]) for order in (0, 1)]
        for order in (1, 0):
            offered, asked = offers[order], open_ & (levels[order] > 0)
            context = lane * 8 + levels[order]
            own, all_ = hits[order].take(context), general[order, :n]
            mixed = 0.7 * _LOG.take(own) + 0.3 * _LOG.take(all_)
            chance = (65536 / (1 + np.exp(-mixed))).astype(np.uint64)
            right = asked & (target == offered if known else coder.point(n, _16) < chance)
            coder.narrow(np.where(asked & ~right, chance, _0), np.where(right, chance, np.where(asked, _ALL - chance, _ALL)), _16)
            aim = np.where(right, 65535, 0)
            hits[order][context] = np.where(asked, own + (aim - own >> 4), own)
            general[order, :n] = np.where(asked, all_ + (aim - all_ >> 5), all_)
            target = np.where(right, offered, target)
            open_ &= ~right
        if open_.any():
            starts = shares[:n]
            size = np.frexp(target)[1] if known else (starts[:, 1:] <= coder.point(n, _16).astype(np.int32)[:, None]).sum(axis=1)
            cell = lane * starts.shape[1] + size
            start, end = shares.take(cell), shares.take(cell + 1)
            coder.narrow(np.where(open_, start, 0).astype(np.uint64), np.where(open_, end - start, 65536).astype(np.uint64), _16)
            starts += np.where(open_[:, None], _AIMS[size] - starts >> 5, 0)
            rest = np.where(open_, np.maximum(size - 1, 0), 0)
            lead = np.where(size > 0, 1 << np.maximum(size - 1, 0), 0)
            value = np.zeros(n, np.int64)
            for shift in (0, 16) if (rest > 16).any() else (0,):
                bits = np.clip(rest - shift, 0, 16).astype(np.uint64)
                part = ((target - lead) >> shift).astype(np.uint64) & ((_1 << bits) - _1) if known else coder.point(n, bits)
                part = np.where(bits > 0, part, _0)
                coder.narrow(part, np.ones(n, np.uint64), bits)
                value += part.astype(np.int64) << shift
            target = np.where(open_, lead + value, target)
        if not known:
            ids[:n, step] = target
        for order in (0, 1):
            same, level = offers[order] == target, levels[order]
            trust[order][slots[order]] = np.where(same, np.minimum(level + 1, 7), np.maximum(level >> 1, 1))
            guess[order][slots[order]] = np.where(level < 4, target, offers[order])
        before[:n], last[:n] = last[:n], target
    return ids


def encode_ids(ids: np.ndarray, block: int = BLOCK) -> list[bytes]:
    """Blocks of up to ``block`` ids (below 2**31); each begins with the CRC-32 of its ids."""
    if not len(ids):
        return []
    lanes = -(-len(ids) // block)
    table = np.zeros(lanes * block, np.int64)
    table[: len(ids)] = ids
    table = table.reshape(lanes, block)
    lengths = np.full(lanes, block)
    lengths[-1] = len(ids) - block * (lanes - 1)
    writer = _Writer(lanes, 6 * block + 16)
    _run(writer, lengths, table, known=True)
    sums = [zlib.crc32(row[:n].astype("<u4").tobytes()) for row, n in zip(table, lengths)]
    return [s.to_bytes(4, "little") + body for s, body in zip(sums, writer.finish())]


def decode_ids(blocks: list[bytes], count: int, block: int = BLOCK) -> np.ndarray:
    """The ``count`` ids of consecutive blocks, or of the last block alone; ValueError if a checksum fails."""
    if not blocks:
        return np.zeros(0, "<u4")
    lengths = np.full(len(blocks), block)
    lengths[-1] = count - block * (len(blocks) - 1)
    table = _run(_Reader([b[4:] for b in blocks]), lengths, np.zeros((len(blocks), block), np.int64), known=False)
    for row, n, data in zip(table, lengths, blocks):
        if zlib.crc32(row[:n].astype("<u4").tobytes()) != int.from_bytes(data[:4], "little"):
            raise ValueError("a block of token ids is damaged")
    return table.reshape(-1)[:count].astype("<u4")
