"""Lossless coding of token ids: a range coder driven by mixed predictions.

Each id is predicted by three models: how often it occurs at all (order 0), what
last followed the previous id (order 1) and the previous two ids (order 2). Their
mixed probabilities divide the coder's range; how much the order-1 and order-2
guesses weigh follows from how often such guesses have been right so far.

Ids are coded in blocks. Every block starts afresh and has a checksum, so a
damaged one leaves the others readable, and all blocks of a record are worked
through side by side, one id of each at a time.

A record is: the header ``_HEADER``; the compressed table of ids and their
frequencies; per block its number of ids, of 16-bit code words, and the CRC-32 of
its ids as little-endian 32-bit integers; then the code words of all blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1024

_HEADER = struct.Struct("<4sIII")  # mark, number of blocks, different ids, bytes of the compressed table
_MARK = b"MIX1"

_FREQUENCY_BITS = 20
_SHARES = 16  # the mixture is dealt out in sixteenths; order 0 always keeps one
_TOTAL_BITS = np.uint64(_FREQUENCY_BITS + 4)
_SLOTS = BLOCK_IDS  # contexts that a block remembers
_LEAST_RANGE = np.uint64(1 << 32)
_CELL = np.uint64((1 << 48) - 1)
_WORD = np.uint64(16)


class BlockDamagedError(ValueError):
    """The checksums of the blocks numbered in ``damaged`` do not fit; ``sound`` has the ids of each other block by its number."""

    def __init__(self, damaged: list[int], sound: dict[int, np.ndarray]):
        super().__init__(f"damaged blocks: {', '.join(map(str, damaged))}")
        self.damaged, self.sound = damaged, sound


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 that sum to 2**20 and follow the counts."""
    room = (1 << _FREQUENCY_BITS) - len(counts)
    scaled = counts * room // counts.sum() + 1
    scaled[np.argmax(counts)] += (1 << _FREQUENCY_BITS) - scaled.sum()
    return scaled


class _Mixture:
    """Predictions for one id of each of many blocks; both directions of the coder feed it the same ids.

    Arrays of two rows hold the order-1 model in the first and the order-2 model in the second.
    """

    def __init__(self, blocks: int, frequencies: np.ndarray):
        self.frequencies = frequencies
        self.below = np.concatenate([[0], np.cumsum(frequencies)])
        self.guesses = np.zeros(2 * blocks * _SLOTS, np.int32)  # last id to follow a context, times 4, plus trust in it
        self.success = np.full(2 * blocks * 4, 1024, np.int32)  # how often guesses of this trust are right, of 4096
        self.context = np.zeros((2, blocks), np.int64)
        self.previous = np.zeros(blocks, np.int64)
        models = np.arange(2 * blocks).reshape(2, blocks)
        self.base, self.trust_base = models * _SLOTS, models * 4

    def predict(self, n: int) -> None:
        """Look up the guesses of the first ``n`` blocks and their weights."""
        self.places = self.base[:, :n] + (self.context[:, :n] >> 4 & _SLOTS - 1)
        self.found = self.guesses.take(self.places)
        self.guess, self.trust = self.found >> 2, self.found & 3
        self.trusts = self.trust_base[:, :n] + self.trust
        self.rates = self.success.take(self.trusts)
        second = self.rates[1] * (_SHARES - 1) >> 12
        first = self.rates[0] * (_SHARES - 1 - second) >> 12
        self.base_share = _SHARES - first - second
        self.weights = first << _FREQUENCY_BITS, second << _FREQUENCY_BITS

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each symbol's part of the range begins, and its size."""
        start = self.below.take(symbols) * self.base_share
        size = self.frequencies.take(symbols) * self.base_share
        for guess, weight in zip(self.guess, self.weights, strict=True):
            start += weight * (guess < symbols)
            size += weight * (guess == symbols)
        return start, size

    def symbol_at(self, value: np.ndarray, by_frequency: np.ndarray) -> np.ndarray:
        """The symbol whose part holds ``value``: take off the guesses that lie below it, then look the rest up."""
        start, size = self.interval(self.guess)
        above = value >= start + size
        rest = value - self.weights[0] * above[0] - self.weights[1] * above[1]
        symbols = by_frequency.take((rest / self.base_share).astype(np.int64), mode="clip")
        for guess, inside in zip(self.guess, (value >= start) & ~above, strict=True):
            np.copyto(symbols, guess, where=inside)
        return symbols

    def learn(self, symbols: np.ndarray) -> None:
        right = self.guess == symbols
        weaker = np.where(self.trust > 0, self.found - 1, symbols << 2)
        self.guesses[self.places] = np.where(right, self.found + (self.trust < 3), weaker)
        self.success[self.trusts] = self.rates + ((right * np.int32(4095) - self.rates) >> 4)
        n = len(symbols)
        self.context[0, :n] = symbols * 40503
        self.context[1, :n] = self.context[0, :n] + self.previous[:n] * 30011
        self.previous[:n] = symbols


def _narrow(low: np.ndarray, width: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
    step = width >> _TOTAL_BITS
    low += start.astype(np.uint64) * step
    np.multiply(size.astype(np.uint64), step, out=width)


def _shift(low: np.ndarray, width: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Take the settled top 16 bits off the ranges of these blocks; a range over a border is cut there first."""
    bottom, range_ = low[blocks], width[blocks]
    room = _CELL - (bottom & _CELL) + np.uint64(1)
    width[blocks] = np.minimum(range_, room) << _WORD
    low[blocks] = bottom << _WORD
    return (bottom >> np.uint64(48)).astype(np.uint16)


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """One record with all ``ids`` (unsigned 32-bit)."""
    symbols_known, symbols, counts = np.unique(ids, return_inverse=True, return_counts=True)
    blocks = -(-len(ids) // block_ids)
    lengths = np.minimum(block_ids, len(ids) - np.arange(blocks) * block_ids)
    padded = np.zeros(blocks * block_ids, np.int64)
    padded[: len(ids)] = symbols
    steps = np.ascontiguousarray(padded.reshape(blocks, block_ids).T)
    frequencies = _frequencies(counts) if len(ids) else counts
    mixture = _Mixture(blocks, frequencies)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, ~np.uint64(0))
    owners, words = [], []
    for step in range(block_ids if blocks > 1 else len(ids)):
        n = blocks - (lengths[-1] <= step)
        current = steps[step, :n]
        mixture.predict(n)
        _narrow(low[:n], width[:n], *mixture.interval(current))
        mixture.learn(current)
        while len(small := np.flatnonzero(width[:n] < _LEAST_RANGE)):
            owners.append(small)
            words.append(_shift(low, width, small))
    for _ in range(4 if blocks else 0):
        owners.append(np.arange(blocks))
        words.append((low >> np.uint64(48)).astype(np.uint16))
        low <<= _WORD
    owner = np.concatenate(owners or [np.zeros(0, np.int64)])
    code = np.concatenate(words or [np.zeros(0, np.uint16)])[np.argsort(owner, kind="stable")]
    plain = ids.astype("<u4")
    sums = [zlib.crc32(plain[i * block_ids : (i + 1) * block_ids]) for i in range(blocks)]
    index = np.stack([lengths, np.bincount(owner, minlength=blocks), np.array(sums, np.int64)], axis=1) if blocks else np.zeros((0, 3))
    table = zlib.compress(np.concatenate([np.diff(symbols_known, prepend=0), frequencies]).astype("<u4").tobytes())
    head = _HEADER.pack(_MARK, blocks, len(symbols_known), len(table))
    return b"".join([head, table, index.astype("<u4").tobytes(), code.astype("<u2").tobytes()])


def decode(record: bytes) -> np.ndarray:
    """The ids of a record; raises ``BlockDamagedError``, which holds the sound blocks, if a checksum does not fit."""
    mark, blocks, known, table_size = _HEADER.unpack_from(record)
    if mark != _MARK:
        raise ValueError("not a record of token ids")
    if not blocks:
        return np.zeros(0, np.uint32)
    at = _HEADER.size
    table = np.frombuffer(zlib.decompress(record[at : at + table_size]), "<u4").astype(np.int64)
    ids, frequencies = np.cumsum(table[:known]).astype(np.uint32), table[known:]
    index = np.frombuffer(record, "<u4", 3 * blocks, at + table_size).reshape(blocks, 3).astype(np.int64)
    code = np.frombuffer(record, "<u2", offset=at + table_size + 12 * blocks).astype(np.uint64)
    code = np.append(code, np.zeros(1, np.uint64))
    lengths = index[:, 0]
    place = np.cumsum(index[:, 1]) - index[:, 1]
    value = np.zeros(blocks, np.uint64)
    for _ in range(4):
        value = value << _WORD | code[place]
        place += 1
    mixture, by_frequency = _Mixture(blocks, frequencies), np.repeat(np.arange(known), frequencies)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, ~np.uint64(0))
    steps = np.zeros((int(lengths[0]), blocks), np.int64)
    for step in range(len(steps)):
        n = blocks - (lengths[-1] <= step)
        mixture.predict(n)
        inside = ((value[:n] - low[:n]) // (width[:n] >> _TOTAL_BITS)).astype(np.int64)
        current = mixture.symbol_at(np.minimum(inside, (1 << int(_TOTAL_BITS)) - 1), by_frequency)
        steps[step, :n] = current
        _narrow(low[:n], width[:n], *mixture.interval(current))
        mixture.learn(current)
        while len(small := np.flatnonzero(width[:n] < _LEAST_RANGE)):
            _shift(low, width, small)
            value[small] = value[small] << _WORD | code[np.minimum(place[small], len(code) - 1)]
            place[small] += 1
    result = ids[steps.T.ravel()[: lengths.sum()]]
    parts = np.split(result, np.cumsum(lengths)[:-1])
    damaged = [block for block, part in enumerate(parts) if zlib.crc32(part.astype("<u4")) != index[block, 2]]
    if damaged:
        raise BlockDamagedError(damaged, {block: part for block, part in enumerate(parts) if block not in damaged})
    return result
