"""SentencePiece encoding and decoding with vectorised merge rounds.

The symbols of all new words of a batch lie in one flat array. Each round finds every
word's best-ranked pair of neighbours and merges it wherever it stands in the word,
from the left; then the arrays close up. Words without a pair left are done. A word
ends wherever two characters meet that no piece of the vocabulary holds side by side,
so words stay short even in texts without spaces. The vocabulary comes from a model
file of the sentencepiece library, and the ids are those that the library gives.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chamberflux.llm.pieces import PieceEncoder, TokenBytes, lists, ranges
from chamberflux.llm.texts import add_text_columns

SPACE = "▁"

_NONE = np.iinfo(np.int32).max
# Text that models with other rules (another algorithm, normalised characters, user-defined pieces) encode otherwise.
_PROBE = "  Hello\twörld ﬁ ①   12"


def _replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _replace_each_byte)


class SentencePieces(PieceEncoder):
    """A BPE model with byte fallback and a space before each text."""

    border = re.compile(f"(?<=[^ {SPACE}])(?= )")  # no piece has a space after another character

    def __init__(self, path: str):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.pieces = [model.id_to_piece(i) for i in numbers]
        plain = {self.pieces[i]: i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32)
        scores = np.array([-model.get_score(i) for i in numbers])
        levels, rank, shared = np.unique(scores, return_inverse=True, return_counts=True)
        self.rank = np.append(rank, _NONE).astype(np.int32)  # the last one is that of "no piece", -1
        self.tied = np.append(shared > 1, False)
        self.of_character = np.full(0x110000, -1, np.int32)
        for piece, i in plain.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i
        self.of_character[32] = self.of_character[ord(SPACE)]
        halves = [(plain.get(p[:k]), plain.get(p[k:]), i) for p, i in plain.items() for k in range(1, len(p))]
        pairs = np.array([(a * len(self.pieces) + b, i) for a, b, i in halves if a is not None and b is not None], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0])]
        self.pair_keys, self.pair_pieces = np.append(pairs[:, 0], _NONE << 32), np.append(pairs[:, 1], -1).astype(np.int32)
        characters = np.unique(self.of_character)[1:]
        self.number = np.zeros(len(self.pieces), np.int64)
        self.number[characters] = np.arange(len(characters))
        self.beside = np.zeros((len(characters), len(characters)), bool)
        sides = np.array([(self.of_character[ord(a)], self.of_character[ord(b)]) for p in plain for a, b in zip(p, p[1:], strict=False)])
        self.beside[tuple(self.number[sides].T)] = True
        self.longest_space = max(len(p) for p in plain if not p.strip(SPACE))

        surface = [b"" if model.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        for byte, i in enumerate(self.byte_ids):
            surface[i] = bytes([byte])
        surface[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self.token_bytes = surface
        self.surface = TokenBytes(surface)
        self.opens_with_space = np.array([p.startswith(SPACE) for p in self.pieces])
        if self.encode_texts([_PROBE])[0].tolist() != model.encode(_PROBE):
            raise ValueError(f"{path} is not a plain BPE model with byte fallback")

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts without begin and end, and their number per text."""
        return self.encode([" " + text if text else "" for text in texts])

    def mark_borders(self, codes: np.ndarray, border: np.ndarray) -> None:
        # All pieces of spaces alone rank alike, so a row of spaces fills up the longest one from the left.
        space = (codes == 32) | (codes == ord(SPACE))
        rows = np.flatnonzero(border | np.diff(space, prepend=False))
        lengths = np.diff(rows, append=len(codes))[space[rows]]
        rows = rows[space[rows]]
        border[rows] = True
        more = (lengths - 1) // self.longest_space
        border[np.repeat(rows, more) + (ranges(np.zeros(len(more), np.int64), more) + 1) * self.longest_space] = True

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two symbols make together, or -1."""
        keys = np.where((left >= 0) & (right >= 0), left.astype(np.int64) * len(self.pieces) + right, -1)
        place = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[place] == keys, self.pair_pieces[place], -1)

    def encode_pieces(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = codes[ranges(starts, lengths)].astype(np.int32)
        symbols = self.of_character[codes]
        symbols = np.where(symbols < 0, -1 - codes, symbols)  # characters without a piece stay as they are
        owners = np.repeat(np.arange(len(starts)), lengths)
        numbers, known = self.number[np.maximum(symbols, 0)], symbols >= 0
        joined = self.beside[numbers[:-1], numbers[1:]] & known[:-1] & known[1:] & (owners[1:] == owners[:-1])
        words = np.cumsum(np.append(False, ~joined))
        owners = owners[np.flatnonzero(np.diff(words, prepend=-1))]
        pairs = np.full(len(symbols), -1, np.int32)
        inside = np.flatnonzero(joined)
        pairs[inside] = self._merged(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            ranks = self.rank[pairs]
            begin = np.flatnonzero(np.diff(words, prepend=-1))
            sizes = np.diff(begin, append=len(words))
            least = np.minimum.reduceat(ranks, begin)
            if (least == _NONE).any():
                finished = np.repeat(least == _NONE, sizes)
                done.append((symbols[finished], words[finished]))
                symbols, words, pairs = symbols[~finished], words[~finished], pairs[~finished]
                continue
            left = self._chosen(ranks, np.repeat(least, sizes), words)
            symbols[left] = pairs[left]
            kept = np.ones(len(symbols), bool)
            kept[left + 1] = False
            symbols, words, pairs = symbols[kept], words[kept], pairs[kept]
            changed = left - np.arange(len(left))
            before = changed[(changed > 0)] - 1
            for places in (before, changed):
                follow = places[places + 1 < len(words)]
                same = words[follow] == words[follow + 1]
                pairs[places] = -1
                pairs[follow[same]] = self._merged(symbols[follow[same]], symbols[follow[same] + 1])
        symbols, words = (np.concatenate(column) for column in zip(*done, strict=True))
        order = np.argsort(words, kind="stable")
        return self._with_bytes(symbols[order], owners[words[order]], len(starts))

    def _chosen(self, ranks: np.ndarray, least: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Places of the pairs that merge in this round: every other one of those that follow each other and share symbols."""
        left = np.flatnonzero(ranks == least)
        rows = np.flatnonzero(np.diff(left, prepend=-2) != 1)
        left = left[(np.arange(len(left)) - np.repeat(rows, np.diff(rows, append=len(left)))) % 2 == 0]
        repeated = np.diff(words[left], prepend=-1) == 0
        return left[~(repeated & self.tied[ranks[left]])]  # pieces of one rank grow from the left

    def _with_bytes(self, symbols: np.ndarray, words: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece replaced by the pieces of their UTF-8 bytes."""
        codes = -1 - symbols
        sizes = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        starts = np.cumsum(sizes) - sizes
        ids = np.empty(sizes.sum(), np.int32)
        ids[starts[symbols >= 0]] = symbols[symbols >= 0]
        for size, mark in ((1, 0), (2, 0xC0), (3, 0xE0), (4, 0xF0)):
            own = np.flatnonzero((symbols < 0) & (sizes == size))
            for place in range(size):
                bits = codes[own] >> 6 * (size - 1 - place)
                ids[starts[own] + place] = self.byte_ids[bits & 0x3F | 0x80 if place else bits | mark]
        return ids, np.bincount(words, sizes, count).astype(np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The text of every list of ids, without the space that encoding put before it; wrong bytes become U+FFFD."""
        data, ends = self.surface.join(ids, counts)
        visible = np.flatnonzero(self.surface.sizes[ids] > 0)
        first = np.cumsum(counts) - counts
        place = np.searchsorted(visible, first)
        own = place < np.searchsorted(visible, first + counts)
        opening = np.zeros(len(counts), bool)
        opening[own] = self.opens_with_space[ids[visible[place[own]]]]
        kept = np.ones(len(data), bool)
        kept[ends[:-1][opening]] = False
        offsets = np.concatenate([[0], np.cumsum(np.diff(ends) - opening)])
        data = np.ascontiguousarray(data[kept])
        texts = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets), pa.py_buffer(data))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            plain = data.tobytes()
            texts = [plain[a:b].decode("utf-8", "replace-each-byte") for a, b in zip(offsets, offsets[1:], strict=False)]
        return pa.array(texts, pa.string()) if isinstance(texts, list) else texts.cast(pa.string())


@lru_cache(maxsize=2)
def load_model(path: str) -> SentencePieces:
    """The model in a file, loaded once per process."""
    return SentencePieces(path)


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _integers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and row sizes of a column of lists of ids, or of such lists packed as binary values; null is empty."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        rows = [np.frombuffer(row or b"", "<i4") for row in column.to_pylist()]
        return np.concatenate([np.zeros(0, np.int32), *rows]), np.array([len(row) for row in rows], np.int64)
    counts = np.array([len(row) if row.is_valid else 0 for row in column], np.int64)
    return column.flatten().fill_null(0).to_numpy(zero_copy_only=False), counts


def encode_pieces(docs: DataFrame, model: str | None = None, packed: bool = False) -> DataFrame:
    """All columns of ``docs`` and ``piece_ids``: the ids of column ``text`` with the model's begin and end ids.

    ``model`` is the path of a BPE model that every executor can read. A null or empty
    text has only the begin and end ids. ``piece_ids`` is an array of integers or, if
    ``packed``, a binary value of little-endian 32-bit numbers. An existing column of
    that name is replaced.
    """
    path = model or default_model()

    def encode(texts: pa.Array) -> list[pa.Array]:
        pieces = load_model(path)
        ids, counts = pieces.encode_texts([text or "" for text in texts.to_pylist()])
        ends = np.cumsum(counts)
        ids = np.insert(ids, np.stack([ends - counts, ends], axis=1).ravel(), np.tile([pieces.begin, pieces.end], len(ends)))
        if not packed:
            return [lists(ids.astype(np.int32), counts + 2)]
        offsets = np.concatenate([[0], np.cumsum(4 * (counts + 2))]).astype(np.int32)
        return [pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<i4"))])]

    return add_text_columns(docs, "piece_ids binary" if packed else "piece_ids array<int>", encode)


def decode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """All columns of ``docs`` and ``decoded``, the text that ``piece_ids`` (see ``encode_pieces``) stand for; null gives an empty text."""
    path = model or default_model()

    def decode(ids: pa.Array) -> list[pa.Array]:
        return [load_model(path).decode(*_integers(ids))]

    return add_text_columns(docs, "decoded string", decode, text="piece_ids")


def piece_digests(spark, folder: str) -> DataFrame:
    """Number and checksum of every document's piece ids, and the checksum of the text decoded from them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, packed=True).drop("text"))
    n_tokens = F.expr("octet_length(piece_ids) div 4").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, F.sha2("piece_ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"))
