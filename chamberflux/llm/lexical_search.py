"""Ranked search for the documents that share rare words with each of many queries.

Documents are scored by how often they hold a query's terms, rare terms weighing more and
long documents less. Ranking is accumulator-limited, a term at a time:

1. One pass over the corpus keeps each document's number of terms and its postings, the
   query terms in it. Totals over the postings give every term's weight.
2. Every task goes through its documents in blocks. A query's terms are taken from the
   rarest on, and each adds to the scores of the documents that hold it. As soon as the
   terms left cannot lift a new document to the k-th best partial score, no further
   scores are begun, and the common terms only complete those that exist.
3. Each task's best documents per query are ranked together.

Scores are exact: what is left out cannot reach the first k places.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chamberflux.llm.pieces import lists
from chamberflux.llm.words import ALPHANUMERIC, find_words, text_slices
from chamberflux.session import Workspace

BEST = 50
#: Characters of query texts that are searched for in one pass; more queries take more passes.
QUERY_CHARACTERS = 20_000_000
#: Postings that a task ranks at a time.
BLOCK_POSTINGS = 4_000_000
#: The best documents of all tasks are ranked in this many parts per query before they meet.
RANK_BUCKETS = 32


def query_terms(rows: list[tuple[int, str]]) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Hashes of all terms in ascending order, and the places there of each query's distinct terms."""
    words = find_words(pa.array([text for _, text in rows], pa.string()), ALPHANUMERIC)
    terms, places = np.unique(words.hashes(), return_inverse=True)
    queries: dict[int, list[np.ndarray]] = {}
    for (query, _), start, stop in zip(rows, words.first, words.first[1:], strict=False):
        queries.setdefault(query, []).append(places[start:stop])
    return terms, {query: np.unique(np.concatenate(found)) for query, found in queries.items()}


def postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id, n_terms, terms, times`` for every document: its number of terms, and which of ``terms`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for batch in batches:
            for start, length in text_slices(batch["text"]):
                part = batch.slice(start, length)
                words = find_words(part["text"], ALPHANUMERIC)
                hashes = words.hashes()
                place = np.searchsorted(terms, hashes)
                known = np.flatnonzero(np.append(terms, 0)[place] == hashes) if len(terms) else np.zeros(0, np.int64)
                owner = np.searchsorted(words.first, known, side="right") - 1
                found, times = np.unique(owner * len(terms) + place[known], return_counts=True)
                owner, term = np.divmod(found, max(1, len(terms)))
                counts = np.bincount(owner, minlength=length)
                columns = [lists(term.astype(np.int32), counts), lists(times.astype(np.int32), counts)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(words.counts), *columns], ["doc_id", "n_terms", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    return rows.mapInArrow(find, "doc_id long, n_terms long, terms array<int>, times array<int>")


class Ranking:
    """The best documents of every query among those seen so far."""

    def __init__(self, queries: dict[int, np.ndarray], weights: np.ndarray, frequencies: np.ndarray, documents: int, words: int, best: int):
        self.queries = {query: terms[np.argsort(frequencies[terms], kind="stable")] for query, terms in queries.items()}
        self.weights, self.documents, self.words, self.best = weights, documents, words, best
        nothing = np.zeros(0, np.int64)
        self.found = dict.fromkeys(queries, (nothing, nothing))

    def add(self, doc_ids: np.ndarray, n_terms: np.ndarray, owners: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Rank a block of documents; posting ``i`` says that document ``owners[i]`` of it holds a term."""
        length = 50 + 50 * n_terms * self.documents // max(1, self.words)
        parts = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[owners]))
        order = np.argsort(terms, kind="stable")
        parts, owners = parts[order], owners[order]
        begin = np.searchsorted(terms[order], np.arange(len(self.weights) + 1))
        highest = np.zeros(len(self.weights), np.int64)
        some = np.flatnonzero(np.diff(begin))
        highest[some] = np.maximum.reduceat(parts, begin[some]) if len(some) else 0
        scores = np.zeros(len(doc_ids), np.int64)
        for query, own in self.queries.items():
            own = own[highest[own] > 0]
            if len(own):
                members = self._score(scores, [(owners[begin[t] : begin[t + 1]], parts[begin[t] : begin[t + 1]]) for t in own], highest[own], self._least(query))
                self._keep(query, doc_ids[members], scores[members])
                scores[members] = 0

    def _least(self, query: int) -> int:
        """The score that a further document has to reach."""
        scores = self.found[query][1]
        return int(scores[-1]) if len(scores) == self.best else 1

    def _score(self, scores: np.ndarray, terms: list[tuple[np.ndarray, np.ndarray]], highest: np.ndarray, least: int) -> np.ndarray:
        """Add up the terms' parts in ``scores``, rarest term first, and return the documents that have a score."""
        left = np.cumsum(highest[::-1])[::-1]  # what this and all later terms can add at most
        begun, members = [], None
        for place, (owners, parts) in enumerate(terms):
            if members is None and left[place] < least:
                members = np.unique(np.concatenate(begun)) if begun else np.zeros(0, np.int64)
            if members is None:
                scores[owners] += parts
                begun.append(owners)
                rest = left[place + 1] if place + 1 < len(left) else 0
                if least <= rest < left[0] - rest:
                    partial = scores[np.unique(np.concatenate(begun))]
                    if len(partial) >= self.best:
                        least = max(least, int(np.partition(partial, -self.best)[-self.best]))
            elif len(members):
                at = np.minimum(np.searchsorted(owners, members), len(owners) - 1)
                holds = owners[at] == members
                scores[members[holds]] += parts[at[holds]]
        return np.unique(np.concatenate(begun)) if members is None else members

    def _keep(self, query: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self._least(query)
        old_ids, old_scores = self.found[query]
        doc_ids, scores = np.concatenate([old_ids, doc_ids[good]]), np.concatenate([old_scores, scores[good]])
        order = np.lexsort((doc_ids, -scores))[: self.best]
        self.found[query] = doc_ids[order], scores[order]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch["terms"].flatten())
        if size >= BLOCK_POSTINGS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search(docs: DataFrame, rows: list[tuple[int, str]], best: int, work: Workspace) -> DataFrame:
    """The best documents of every task for these queries."""
    terms, queries = query_terms(rows)
    found = work.stage(postings(docs, terms), "postings")
    documents, words = found.filter("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    frequencies = np.zeros(len(terms), np.int64)
    for term, count in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the terms of this pass
        frequencies[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in frequencies], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights, frequencies))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(*shared.value, documents, words, best)
        for block in _blocks(batches):
            counts = pc.list_value_length(block["terms"]).to_numpy()
            values = [pc.list_flatten(block[name]).to_numpy().astype(np.int64) for name in ("terms", "times")]
            ranking.add(block["doc_id"].to_numpy(), block["n_terms"].to_numpy(), np.repeat(np.arange(len(block)), counts), *values)
        for query, (doc_ids, scores) in ranking.found.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(scores), query)), pa.array(doc_ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return found.filter("size(terms) > 0").mapInArrow(rank, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, query_characters: int = QUERY_CHARACTERS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of ``docs(doc_id, text)`` for every row of ``queries(item_id, text)``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. With N documents that have terms, L terms in all of them, n in one of
    them and df documents that hold a term, its weight is w = floor(1000 ln((2N + 2) /
    (2 df + 1))), and a document that holds it tf times gains w (10^9 tf div (1000 tf +
    20 m)), where m = 50 + 50 n N div L.

    Equal scores rank by ascending doc_id, and only scores above 0 count. Null and
    empty texts have no terms; a query without terms, or whose terms no document holds,
    has no rows. Rows of either table without an id are left out. A repeated item_id is
    one query with the terms of all its rows; repeated documents each count.
    """
    work = Workspace(docs.sparkSession)
    items = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id is not null and text is not null").distinct()
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-characters // query_characters))
    found = None
    for number in range(passes):
        rows = [tuple(row) for row in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()]
        part = _search(docs, rows, best, work)
        found = part if found is None else found.unionAll(part)
    order = [F.col("score").desc(), "doc_id"]
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(RANK_BUCKETS))
    for keys in (["item_id", bucket], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= best)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark, folder: str) -> DataFrame:
    """The documents that are closest to each benchmark item in their words."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
