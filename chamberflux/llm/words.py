"""Words of whole batches of text as NumPy arrays.

Words are maximal runs of word bytes in the UTF-8 text, with A-Z lower-cased.
Every separator is an ASCII byte, so runs of bytes are runs of characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def byte_class(members: str | bytes, beyond_ascii: bool) -> np.ndarray:
    """Lookup table of word bytes: ``members`` and, if asked, all bytes of characters beyond ASCII."""
    table = np.zeros(256, bool)
    table[list(members.encode() if isinstance(members, str) else members)] = True
    table[128:] = beyond_ascii
    return table


#: All but space, tab, line feed, vertical tab, form feed and carriage return.
NON_SPACE = byte_class(bytes(set(range(128)) - {32, *range(9, 14)}), True)
#: Digits, letters and everything beyond ASCII.
ALPHANUMERIC = byte_class("0123456789abcdefghijklmnopqrstuvwxyz", True)
#: Letters and everything beyond ASCII.
LETTERS = byte_class("abcdefghijklmnopqrstuvwxyz", True)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


_powers = np.ones(1, np.uint64)


def powers(count: int) -> np.ndarray:
    """Powers of the hash base modulo 2**64, kept between calls and grown to the longest word seen."""
    global _powers
    if len(_powers) < count:
        grown = np.full(max(count, 2 * len(_powers)), _BASE)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers


@dataclass
class Words:
    """Words of several texts one after another; text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray  # bytes of all words, lower-cased, without separators
    offsets: np.ndarray  # word k is data[offsets[k]:offsets[k + 1]]
    first: np.ndarray
    starts: np.ndarray  # byte position of every word in its own text

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def places(self) -> np.ndarray:
        """Position of every byte within its word."""
        return np.arange(len(self.data)) - np.repeat(self.offsets[:-1], np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        if len(self.offsets) < 2:
            return np.zeros(0, np.uint64)
        table = powers(int(np.diff(self.offsets).max()))
        return mix(np.add.reduceat(_VALUES[self.data] * table[self.places()], self.offsets[:-1]))


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """The words of every text; a null text has none."""
    line_feed, nothing = (pa.scalar(x, pa.large_string()) for x in ("\n", ""))
    joined = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(nothing), line_feed, nothing)
    ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    data = _LOWER[data]
    inside = word_bytes[data]
    inside[ends[1:] - ends[0] - 1] = False  # the line feed after each text
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(stops - starts)])
    first = np.searchsorted(starts, ends - ends[0])
    return Words(data[inside], offsets, first, starts - np.repeat(ends[:-1] - ends[0], np.diff(first)))


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges (start, length) of texts, or of lists of 32-bit numbers, with about ``most_bytes`` together; a longer one stands alone."""
    sizes = pc.multiply(pc.list_value_length(texts), 4) if pa.types.is_list(texts.type) else pc.binary_length(texts)
    sizes = sizes.fill_null(0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + most_bytes, side="right")))
        yield start, stop - start
        start = stop


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring words, across text borders too; callers leave those out."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for place in range(size):
        total = total * _BASE + hashes[place : place + count]
    return mix(total + np.uint64(size))


def binary_column(rows: np.ndarray) -> pa.Array:
    """A binary column with the bytes of each row of a two-dimensional array."""
    rows = np.ascontiguousarray(rows)
    width = rows.itemsize * (rows.shape[1] if rows.ndim > 1 else 1)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def binary_rows(column: pa.Array, dtype: type) -> np.ndarray:
    """The reverse of ``binary_column`` for a column without nulls."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype).reshape(len(column), -1)
