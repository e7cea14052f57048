"""Token ids of whole batches of text, with every distinct piece of text encoded once.

A text is cut before each run of white space. No token of the supported vocabularies
goes on from another character to white space, so every piece can be encoded alone.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa

from chamberflux.llm.words import mix, powers

#: Characters that are cut, hashed and looked up together.
PART_CHARACTERS = 1 << 18
#: Distinct pieces whose tokens a worker remembers, some tens of megabytes.
REMEMBERED_PIECES = 500_000
_BATCH_PIECES = 4096

# White space as the splitting patterns of tokenizers know it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_IS_SPACE = np.array([re.match(f"[{_SPACE}]", chr(code)) is not None for code in range(0x3002)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at ``starts``, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _parts(text: str, border: re.Pattern[str]) -> list[str]:
    """The text, cut at borders of pieces into parts of about ``PART_CHARACTERS``."""
    parts, start = [], 0
    while len(text) - start > 2 * PART_CHARACTERS and (found := border.search(text, start + PART_CHARACTERS)):
        parts.append(text[start : found.start()])
        start = found.start()
    return [*parts, text[start:]]


class PieceEncoder:
    """Encodes texts piece by piece. Subclasses say how new pieces are encoded and may set other borders."""

    #: A place at which a new piece begins in any case.
    border = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode_pieces(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces ``codes[start:start + length]`` in turn, and their number for each."""
        raise NotImplementedError

    def mark_borders(self, codes: np.ndarray, border: np.ndarray) -> None:
        """Mark all places in ``border`` at which pieces begin; the starts of the texts are marked already."""
        space = _IS_SPACE[np.minimum(codes, len(_IS_SPACE) - 1)]
        border[1:] |= space[1:] & ~space[:-1]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and their number per text."""
        parts = [_parts(text, self.border) for text in texts]
        flat = [part for row in parts for part in row]
        found, begin = [], 0
        while begin < len(flat):
            end, size = begin, 0
            while end < len(flat) and (end == begin or size + len(flat[end]) <= PART_CHARACTERS):
                size += len(flat[end])
                end += 1
            found.append(self._encode_parts(flat[begin:end]))
            begin = end
        if not found:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        ids, counts = (np.concatenate(column) for column in zip(*found, strict=True))
        sizes = np.array([len(row) for row in parts])
        return ids, np.add.reduceat(counts, np.cumsum(sizes) - sizes)

    def _encode_parts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        border = np.zeros(len(codes), bool)
        begin = np.cumsum(sizes) - sizes
        border[begin[sizes > 0]] = True
        self.mark_borders(codes, border)
        starts = np.flatnonzero(border)
        lengths = np.diff(starts, append=len(codes))
        weighed = mix(codes.astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[ranges(np.zeros(len(starts), np.int64), lengths)]
        hashes, sample, number = np.unique(mix(np.add.reduceat(weighed, starts)), return_index=True, return_inverse=True)
        rows = self._known(hashes, codes, starts[sample], lengths[sample])[number]
        counts = self._starts[rows + 1] - self._starts[rows]
        total = np.concatenate([[0], np.cumsum(counts)])
        ends = total[np.searchsorted(starts, begin + sizes)]
        return self._ids[ranges(self._starts[rows], counts)], np.diff(ends, prepend=0)

    def _known(self, hashes: np.ndarray, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Rows of the pieces with these ascending hashes among all that were encoded so far."""
        if len(self._hashes) > REMEMBERED_PIECES:
            self._forget()
        place = np.searchsorted(self._hashes, hashes)
        new = np.ones(len(hashes), bool)
        old = place < len(self._hashes)
        new[old] = self._hashes[place[old]] != hashes[old]
        if new.any():
            ids, counts = self.encode_pieces(codes, starts[new], lengths[new])
            rows = len(self._starts) - 1 + np.arange(len(counts))
            self._hashes = np.insert(self._hashes, place[new], hashes[new])
            self._rows = np.insert(self._rows, place[new], rows)
            self._ids = np.concatenate([self._ids, ids])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(counts)])
            place = np.searchsorted(self._hashes, hashes)
        return self._rows[place]


class TokenBytes:
    """The bytes that each id of a vocabulary stands for."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts whose ids are given, ``counts`` for each, and where each text's begin, with the end of the last."""
        total = np.concatenate([[0], np.cumsum(self.sizes[ids])])
        data = np.empty(total[-1], np.uint8)
        for begin in range(0, len(ids), PART_CHARACTERS):
            own = ids[begin : begin + PART_CHARACTERS]
            data[total[begin] : total[begin + len(own)]] = self.data[ranges(self.starts[own], self.sizes[own])]
        return data, total[np.concatenate([[0], np.cumsum(counts)])]


class ByteLevelEncoder(PieceEncoder):
    """A byte-level BPE file of the tokenizers library. Strings of special tokens in a text are plain text unless asked."""

    def __init__(self, path: str, special_tokens: bool = False):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_tokens

    def token_bytes(self) -> list[bytes]:
        """The bytes of every token. Printable characters of Latin-1 stand for themselves, those from U+0100 for the other bytes in turn."""
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        values = {chr(byte): byte for byte in printable} | {chr(256 + place): byte for place, byte in enumerate(others)}
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        return [bytes(values[c] for c in token) for token in tokens]

    def encode_pieces(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = codes[ranges(starts, lengths)].tobytes().decode("utf-32-le", "surrogatepass")
        ends = np.cumsum(lengths).tolist()
        pieces = [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        ids, counts = array("i"), array("q")
        for begin in range(0, len(pieces), _BATCH_PIECES):
            for encoded in self.tokenizer.encode_batch_fast(pieces[begin : begin + _BATCH_PIECES], add_special_tokens=False):
                counts.append(len(encoded))
                ids.extend(encoded.ids)
        return np.array(ids, np.int32), np.array(counts, np.int64)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A list column whose rows hold ``counts`` of the values each."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))
