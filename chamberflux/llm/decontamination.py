"""Removal of benchmark passages from training texts.

Every run of 13 benchmark words is a window; a shorter item is one window. The
windows' hashes go to all tasks as a set, the texts are scanned once without a
shuffle, and every hash that is found is verified word by word.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chamberflux.llm.texts import add_text_columns, set_aside
from chamberflux.llm.words import ALPHANUMERIC, Words, find_words, window_hashes
from chamberflux.session import Workspace

WINDOW_WORDS = 13
#: Characters of benchmark text whose windows are sent to the tasks at once, some 200 MB of memory.
BROADCAST_CHARACTERS = 4_000_000

_SIEVE_BITS = 22


class WindowIndex:
    """The windows of some benchmark items, by number of words and hash."""

    def __init__(self, items: list[tuple[int, str]], window_words: int):
        words = find_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        hashes = words.hashes()
        self.sieves: dict[int, np.ndarray] = {}
        self.hashes: dict[int, np.ndarray] = {}
        self.items: dict[bytes, set[int]] = defaultdict(set)
        by_size: dict[int, list[np.ndarray]] = defaultdict(list)
        for (item, _), start, stop in zip(items, words.first[:-1], words.first[1:], strict=True):
            if size := min(window_words, stop - start):
                by_size[size].append(window_hashes(hashes[start:stop], size))
                for place in range(start, stop - size + 1):
                    self.items[_spelled(words, place, size)].add(item)
        for size, found in by_size.items():
            self.hashes[size] = np.unique(np.concatenate(found))
            self.sieves[size] = np.zeros(1 << _SIEVE_BITS, bool)
            self.sieves[size][_sieve_slot(self.hashes[size])] = True

    def search(self, words: Words) -> tuple[np.ndarray, list[set[int]]]:
        """Which words lie in a window, and the items found in each text."""
        hashes = words.hashes()
        room = np.repeat(words.first[1:], words.counts) - np.arange(len(hashes))
        change = np.zeros(len(hashes) + 1, np.int64)
        items: list[set[int]] = [set() for _ in words.counts]
        for size, known in self.hashes.items():
            windows = window_hashes(hashes, size)
            places = np.flatnonzero(self.sieves[size][_sieve_slot(windows)] & (room[: len(windows)] >= size))
            near = np.minimum(np.searchsorted(known, windows[places]), len(known) - 1)
            places = places[known[near] == windows[places]]
            texts = np.searchsorted(words.first, places, side="right") - 1
            for place, text in zip(places, texts, strict=True):
                if found := self.items.get(_spelled(words, place, size)):
                    items[text] |= found
                    change[place] += 1
                    change[place + size] -= 1
        return np.cumsum(change[:-1]) > 0, items


def _sieve_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << _SIEVE_BITS) - 1)).astype(np.int64)


def _spelled(words: Words, place: int, size: int) -> bytes:
    """The words of a window with their lengths, which tells any two windows apart."""
    ends = words.offsets[place : place + size + 1]
    return np.diff(ends).tobytes() + words.data[ends[0] : ends[-1]].tobytes()


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, pa.int64()))


def find_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, broadcast_characters: int = BROADCAST_CHARACTERS
) -> DataFrame:
    """All columns of ``docs`` and ``n_words, hit_words, benchmark_items, contaminated``.

    hit_words are the positions of words inside a benchmark window and
    benchmark_items the ids of the items they come from. A text is contaminated
    if at least one word in twenty is hit. A null text has no words; items
    without an id or a text are ignored, and repeated items count once.

    A benchmark of more than ``broadcast_characters`` is searched for in several
    passes, so what a task holds stays bounded.
    """
    spark = docs.sparkSession
    docs, restored = set_aside(docs, "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id is not null and text is not null")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-characters // broadcast_characters))
    work = Workspace(spark)
    names = []
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        shared = spark.sparkContext.broadcast(WindowIndex([tuple(row) for row in part.collect()], window_words))

        def search(texts: pa.Array, shared=shared) -> list[pa.Array]:
            words = find_words(texts, ALPHANUMERIC)
            hit, found = shared.value.search(words)
            hits = np.flatnonzero(hit)
            texts_hit = np.searchsorted(words.first, hits, side="right") - 1
            positions = _lists(hits - words.first[texts_hit], np.bincount(texts_hit, minlength=len(texts)))
            ids = _lists(np.array([i for x in found for i in sorted(x)], np.int64), np.array([len(x) for x in found], np.int64))
            return [pa.array(words.counts), positions, ids]

        names.append((f"hits_{number}", f"items_{number}"))
        docs = add_text_columns(docs, f"n_words long, {names[-1][0]} array<long>, {names[-1][1]} array<long>", search)
        docs = work.stage(docs, "benchmark-hits") if passes > 1 else docs
    hits, ids = (F.array_sort(F.array_distinct(F.concat(*column))) for column in zip(*names, strict=True))
    n_hit = F.size("hit_words")
    found = docs.withColumn("hit_words", hits).withColumn("benchmark_items", ids)
    found = found.withColumn("contaminated", (n_hit > 0) & (20 * n_hit >= F.col("n_words")))
    return restored(found, "n_words", "hit_words", "benchmark_items", "contaminated")


def remove_benchmark_documents(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the contaminated ones; all others stay as they are."""
    docs, restored = set_aside(docs, "text")
    return restored(find_benchmark_words(docs, benchmark, window_words).filter(~F.col("contaminated")))


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with all words inside benchmark windows cut out of their texts, and what stands between such words."""

    def cut(texts: pa.Array, hits: pa.Array) -> list[pa.Array]:
        words = find_words(texts, ALPHANUMERIC)
        lengths = np.diff(words.offsets)
        result = []
        for text, first, places in zip(texts.to_pylist(), words.first, hits.to_pylist(), strict=False):
            if places:
                data, kept, end = text.encode(), [], 0
                for group in np.split(np.array(places), np.flatnonzero(np.diff(places) > 1) + 1):
                    kept.append(data[end : words.starts[first + group[0]]])
                    end = words.starts[first + group[-1]] + lengths[first + group[-1]]
                text = b"".join([*kept, data[end:]]).decode()
            result.append(text)
        return [pa.array(result, pa.string())]

    docs, restored = set_aside(docs, "text")
    trimmed = add_text_columns(find_benchmark_words(docs, benchmark, window_words), "trimmed_text string", cut, "hit_words")
    return restored(trimmed.withColumn("text", F.col("trimmed_text")))


def benchmark_overlap(spark, folder: str) -> DataFrame:
    """Benchmark words and items in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_words(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    ids = F.array_sort(F.transform("benchmark_items", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )
