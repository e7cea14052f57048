"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences spell the same bytes. Where a token of each ends at the same byte,
the two are linked and the text is cut; between two cuts lies a group of tokens that
spell the same bytes on both sides. Cuts are found by lockstep merging: one state vector
holds a pointer into either sequence for every document of a batch, each step advances
all pointers at once, and finished documents drop out of the vector. Long documents are
worked through in sections side by side, so no batch waits for its longest text.

Two tokens can only be linked if one ends with the other. Two vocabularies have no more
such pairs than bytes in all their tokens, some hundred thousand, so the links of a whole
corpus have few enough different pairs of ids to send their counts to every task.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chamberflux.llm.pieces import ByteLevelEncoder, TokenBytes, lists
from chamberflux.llm.sentence_pieces import SentencePieces, default_model
from chamberflux.llm.texts import add_text_columns
from chamberflux.session import Workspace

#: Bytes of a section of a document; pointers of all sections advance together.
SECTION_BYTES = 512
#: Text that is aligned at a time.
SLICE_BYTES = 1 << 19

_ALIGNED = ("a_ids", "b_ids", "a_sizes", "b_sizes")


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of both sequences that end at the same byte.

    ``a_ends`` and ``b_ends`` are ascending byte positions over all texts of a batch;
    ``texts`` are the positions at which texts begin, with the end of the last.
    """
    sections = -(-np.diff(texts) // SECTION_BYTES)
    first = np.cumsum(sections) - sections
    number = np.arange(sections.sum()) - np.repeat(first, sections)
    borders = np.append(np.repeat(texts[:-1], sections) + number * SECTION_BYTES, texts[-1])
    a_first, b_first = (np.searchsorted(ends, borders, side="right") for ends in (a_ends, b_ends))
    a, b, a_stop, b_stop = a_first[:-1], b_first[:-1], a_first[1:], b_first[1:]
    a_linked, b_linked = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    while True:
        going = (a < a_stop) & (b < b_stop)
        if not going.all():
            a, b, a_stop, b_stop = a[going], b[going], a_stop[going], b_stop[going]
        if not len(a):
            return np.flatnonzero(a_linked), np.flatnonzero(b_linked)
        a_end, b_end = a_ends[a], b_ends[b]
        both = a_end == b_end
        a_linked[a[both]] = True
        b_linked[b[both]] = True
        a = a + (a_end <= b_end)
        b = b + (b_end <= a_end)


def _spell(data: np.ndarray, ends: np.ndarray, wanted: np.ndarray, wanted_ends: np.ndarray) -> np.ndarray:
    """Which texts have exactly the wanted bytes."""
    sizes, right = np.diff(ends), np.diff(ends) == np.diff(wanted_ends)
    wrong = data[np.repeat(right, sizes)] != wanted[np.repeat(right, np.diff(wanted_ends))]
    right[np.repeat(np.flatnonzero(right), sizes[right])[wrong]] = False
    return right


class TokenizerPair:
    """A byte-level BPE file (A) and a SentencePiece model (B)."""

    def __init__(self, byte_level: str, pieces: str):
        self.a, self.b = ByteLevelEncoder(byte_level), SentencePieces(pieces)
        self.a_bytes, self.b_bytes = TokenBytes(self.a.token_bytes()), self.b.surface

    def align(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Ids of A and B and the sizes of their groups over all texts, each followed by its number per text."""
        spaced = [" " + text if text else "" for text in texts]
        a, a_counts = self.a.encode(spaced)
        b, b_counts = self.b.encode(spaced)
        data = [text.encode() for text in spaced]
        wanted, ends = np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])
        right = _spell(*self.a_bytes.join(a, a_counts), wanted, ends) & _spell(*self.b_bytes.join(b, b_counts), wanted, ends)
        if not right.all():
            a, b = a[np.repeat(right, a_counts)], b[np.repeat(right, b_counts)]
            a_counts, b_counts = a_counts * right, b_counts * right
            ends = np.cumsum([0, *(np.diff(ends) * right)])
        a_last, b_last = common_ends(np.cumsum(self.a_bytes.sizes[a]), np.cumsum(self.b_bytes.sizes[b]), ends)
        groups = np.diff(np.searchsorted(a_last, np.cumsum(a_counts)), prepend=0)
        return a, a_counts, b, b_counts, np.diff(a_last, prepend=-1), groups, np.diff(b_last, prepend=-1), groups


@lru_cache(maxsize=2)
def load_pair(byte_level: str, pieces: str) -> TokenizerPair:
    """The tokenizers of two files, loaded once per process."""
    return TokenizerPair(byte_level, pieces)


def default_pair() -> tuple[str, str]:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), default_model()


def align_tokens(docs: DataFrame, files: tuple[str, str] | None = None) -> DataFrame:
    """All columns of ``docs`` and the tokens of column ``text``, as made by two tokenizers: ``a_ids, b_ids, a_sizes, b_sizes``.

    A space is put before the text. Group ``g`` consists of the next ``a_sizes[g]`` ids
    of A and ``b_sizes[g]`` ids of B, which spell the same bytes; the last of each are
    linked. ``files`` are a byte-level BPE file of the tokenizers library and a BPE
    model of the sentencepiece library that every executor can read. All four arrays
    are empty for a text that is null or empty or that a tokenizer does not spell
    exactly. Existing columns of these names are replaced.
    """
    files = files or default_pair()

    def align(texts: pa.Array) -> list[pa.Array]:
        a, a_counts, b, b_counts, *sizes = load_pair(*files).align([text or "" for text in texts.to_pylist()])
        columns = (a, a_counts), (b, b_counts), sizes[:2], sizes[2:]
        return [lists(values.astype(np.int32), counts) for values, counts in columns]

    return add_text_columns(docs, ", ".join(f"{name} array<int>" for name in _ALIGNED), align, slice_bytes=SLICE_BYTES)


def link_tokens(docs: DataFrame, files: tuple[str, str] | None = None) -> DataFrame:
    """All columns of ``docs`` and a short account of the tokens that ``align_tokens`` gives for column ``text``.

    ``n_a, n_b, n_groups`` are numbers of tokens and groups. ``links`` holds for each
    group its last ids as ``a_id << 32 | b_id``. ``groups_sha256`` is the SHA-256 of
    the groups written as ``a1,a2|b1;a3|b2,b3``, empty for a text without tokens.
    """
    files = files or default_pair()

    def link(texts: pa.Array) -> list[pa.Array]:
        a, a_counts, b, b_counts, a_sizes, groups, b_sizes, _ = load_pair(*files).align([text or "" for text in texts.to_pylist()])
        sides = [_joined(_digits(ids), sizes, ",") for ids, sizes in ((a, a_sizes), (b, b_sizes))]
        written = _joined(pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string())), groups, ";")
        digests = [hashlib.sha256(text.as_buffer()).hexdigest() if n else "" for text, n in zip(written, groups, strict=True)]
        last = a[np.cumsum(a_sizes) - 1].astype(np.int64) << 32 | b[np.cumsum(b_sizes) - 1]
        return [pa.array(a_counts), pa.array(b_counts), pa.array(groups), lists(last, groups), pa.array(digests, pa.string())]

    added = "n_a long, n_b long, n_groups long, links array<long>, groups_sha256 string"
    return add_text_columns(docs, added, link, slice_bytes=SLICE_BYTES)


def count_links(linked: DataFrame) -> DataFrame:
    """``link, count``: how often each pair of ids is linked over all rows of ``link_tokens``."""
    return linked.select(F.explode("links").alias("link")).groupBy("link").count()


def score_links(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """All columns of ``linked`` and ``n_best, count_sum``: how well each text's links agree with ``counts``, those of the corpus.

    n_best links have a count that is the highest of their B id, ties included, and
    count_sum is the sum of all links' counts. Both are 0 for a text without links.
    """
    best = counts.select(F.expr("link & 4294967295").alias("b_id"), "link", "count")
    rows = best.join(best.groupBy("b_id").agg(F.max("count").alias("most")), "b_id").select("link", "count", F.expr("count = most").alias("best"))
    table = rows.orderBy("link").toPandas()  # bounded by the vocabularies, see above
    shared = linked.sparkSession.sparkContext.broadcast((table["link"].to_numpy(), table["count"].to_numpy(), table["best"].to_numpy(np.int64)))

    def score(links: pa.Array) -> list[pa.Array]:
        known, count, best = shared.value
        place = np.searchsorted(known, links.flatten().to_numpy(zero_copy_only=False))
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy(zero_copy_only=False))]).astype(np.int64)
        return [pa.array(np.diff(np.concatenate([[0], np.cumsum(value[place])])[ends])) for value in (best, count)]

    return add_text_columns(linked, "n_best long, count_sum long", score, text="links", slice_bytes=SLICE_BYTES)


@lru_cache(maxsize=1)
def _numbers(count: int) -> pa.Array:
    return pa.array([str(i) for i in range(count)], pa.large_string())


def _digits(ids: np.ndarray) -> pa.Array:
    return _numbers(1 << int(ids.max(initial=0)).bit_length()).take(pa.array(ids))


def _joined(texts: pa.Array, sizes: np.ndarray, separator: str) -> pa.Array:
    """Each next ``sizes`` texts joined into one."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int64())
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, texts), pa.scalar(separator, pa.large_string()))


def alignment_report(spark, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how typical their links are of the whole corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    linked = Workspace(spark).stage(link_tokens(docs).drop("text"), "linked-tokens")
    columns = ["n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"]
    return score_links(linked, count_links(linked)).select("doc_id", *columns)
