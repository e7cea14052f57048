"""Near duplicates by MinHash signatures and a multi-index Hamming join.

1. Each text becomes a set of word shingles. Texts with the same set form one
   class; from here on a class counts once, however many copies it has.
2. A class gets a signature of 32 MinHash values of 16 bits. Signatures of two
   sets with similarity 0.8 differ in 6.4 places on average, and in more than
   15 with a probability of about 0.00014.
3. The signature is cut into 8 chunks of 4 values. Two signatures that differ in
   at most 15 places have a chunk with at most one difference (pigeonhole), so
   every chunk is indexed four times, each time without one of its values:
   all pairs within the distance meet under some key.
4. Classes that meet and are within the distance are grouped. Inside each group
   the full shingle sets decide which texts are linked.

Groups of any size are cut into blocks and every pair of blocks is compared in
its own task, so no key or group has to fit into one task and none is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chamberflux.llm.links import block_pairs, components, connect, whole_groups
from chamberflux.llm.texts import set_aside
from chamberflux.llm.words import NON_SPACE, binary_column, binary_rows, find_words, mix, text_slices, window_hashes
from chamberflux.session import Workspace

CHUNKS = 8
CHUNK_VALUES = 4
MOST_DIFFERENCES = 2 * CHUNKS - 1
#: Members of a block of classes that share a key; shingles of a block of a group.
BLOCK_MEMBERS = 4096
BLOCK_SHINGLES = 2_000_000

_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, (CHUNKS * CHUNK_VALUES, 2), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of every text, sorted within it, and where each text's begin.

    A text of fewer than ``size`` words, but not none, has one shingle of all its words.
    """
    words = find_words(texts, NON_SPACE)
    hashes, counts = words.hashes(), words.counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    place = np.repeat(words.first[:-1] - first[:-1], n) + np.arange(first[-1])
    full = np.append(window_hashes(hashes, size), np.zeros(size, np.uint64))
    shingles = full[place]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        shingles[first[text]] = window_hashes(hashes[words.first[text] : words.first[text + 1]], int(counts[text]))[0]
    for start, stop in zip(first[:-1], first[1:], strict=True):
        shingles[start:stop].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[first[:-1][n > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return shingles[new], kept[first]


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node, signature``; node identifies the shingle set and is null for an empty one."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in text_slices(batch["text"]):
                part = batch.slice(start, length)
                shingles, first = shingle_sets(part["text"], size)
                n = np.diff(first)
                some = np.flatnonzero(n)
                begin = first[some]
                node = np.zeros((len(part), 2), np.uint64)
                signature = np.zeros((len(part), len(_SEEDS)), np.uint16)
                if len(some):
                    node[some, 0] = np.add.reduceat(mix(shingles), begin)
                    node[some, 1] = np.add.reduceat(mix(shingles ^ _SEEDS[0, 0]), begin)
                    for k, (flip, factor) in enumerate(_SEEDS):
                        signature[some, k] = mix(np.minimum.reduceat((shingles ^ flip) * factor, begin)) >> np.uint64(48)
                empty = pa.array(n == 0)
                columns = [binary_column(node), binary_column(signature)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_hash"], pa.array(n), *(pc.if_else(empty, None, x) for x in columns)],
                    ["doc_id", "text_hash", "n_shingles", "node", "signature"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(sketch, "doc_id long, text_hash long, n_shingles long, node binary, signature binary")


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """One row of keys for each signature: every chunk without each of its values in turn."""
    chunks = signatures.reshape(-1, CHUNKS, CHUNK_VALUES).astype(np.int64)
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK_VALUES):
            a, b, c = (chunks[:, chunk, k] for k in range(CHUNK_VALUES) if k != left_out)
            keys.append((chunk * CHUNK_VALUES + left_out) << 48 | a << 32 | b << 16 | c)
    return np.stack(keys, axis=1)


def _enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = index_keys(binary_rows(batch["signature"], np.uint16))
        nodes = batch["node"].take(pa.array(np.repeat(np.arange(len(batch)), keys.shape[1])))
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), nodes], ["key", "node"])


def _star(nodes: pa.Array, member: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    linked = member != root
    return pa.RecordBatch.from_arrays([nodes.take(pa.array(member[linked])), nodes.take(pa.array(root[linked]))], ["a", "b"])


def signature_links(classes: DataFrame, similarity: int, block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """``a, b``: links that join all classes whose signatures differ in at most ``MOST_DIFFERENCES`` places."""

    def near(signatures: np.ndarray, sizes: np.ndarray, a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
        small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        return ((signatures[a] != signatures[b]).sum(axis=1) <= MOST_DIFFERENCES) & (100 * small >= similarity * large)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begin in whole_groups(batches, ["key", "block_a", "block_b"]):
            nodes = table["node"].combine_chunks()
            signatures = binary_rows(table["signature"].combine_chunks(), np.uint16)
            sizes = table["n_shingles"].to_numpy()
            root = np.arange(len(table))
            length = np.diff(begin, append=len(table))
            first = begin[length == 2]
            root[first + 1] -= near(signatures, sizes, first, first + 1)
            for start, n in zip(begin[length > 2], length[length > 2], strict=True):
                own, own_sizes = signatures[start : start + n], sizes[start : start + n]
                root[start : start + n] = start + connect(n, lambda x, rest, s=own, z=own_sizes: near(s, z, x, rest))
            yield _star(nodes, np.arange(len(table)), root)

    entries = classes.select("node", "signature").mapInArrow(_enter, "key long, node binary")
    shared = entries.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    blocks = F.ceil(F.col("members") / block_members).alias("blocks")
    met = entries.join(shared.select("key", blocks), "key").join(classes.select("node", "signature", "n_shingles"), "node")
    tasks = met.select("key", "node", "signature", "n_shingles", block_pairs("blocks", "node").alias("at")).select("*", "at.*").drop("at")
    order = ["key", "block_a", "block_b"]
    return tasks.repartition(*order).sortWithinPartitions(*order).mapInArrow(link, "a binary, b binary")


def confirmed_links(docs: DataFrame, classes: DataFrame, groups: DataFrame, size: int, similarity: int, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``a, b``: links that join all classes of each group whose full shingle sets are similar enough."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begin in whole_groups(batches, ["root", "block_a", "block_b"]):
            nodes = table["node"].combine_chunks()
            for start, stop in zip(begin, [*begin[1:], len(table)], strict=True):
                shingles, first = shingle_sets(table["text"][start:stop].combine_chunks(), size)
                yield _star(nodes, np.arange(start, stop), start + connect(stop - start, _SetSimilarity(shingles, first, similarity)))

    members = groups.join(classes, "node").select("root", "node", "member.doc_id", "member.text_hash", "n_shingles")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    members = members.join(blocks, "root").drop("n_shingles")
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.xxhash64("text").alias("hash"))
    found = rows.join(members.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
    tasks = found.select("root", "node", "text", block_pairs("blocks", "node").alias("at")).select("*", "at.*").drop("at")
    order = ["root", "block_a", "block_b"]
    return tasks.repartition(*order).sortWithinPartitions(*order).mapInArrow(link, "a binary, b binary")


class _SetSimilarity:
    """Which of the remaining sets reach the similarity with one set; forgets sets that are no longer asked for."""

    def __init__(self, shingles: np.ndarray, first: np.ndarray, similarity: int):
        self.codes = np.unique(shingles, return_inverse=True)[1]
        self.first, self.sizes, self.similarity = first, np.diff(first), similarity
        self.owners = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.marked = np.zeros(int(self.codes.max(initial=0)) + 1, bool)
        self.left, self.left_codes, self.left_owners = len(self.sizes), self.codes, self.owners

    def __call__(self, member: int, rest: np.ndarray) -> np.ndarray:
        if len(rest) < 0.7 * self.left:
            alive = np.zeros(len(self.sizes), bool)
            alive[rest] = True
            keep = alive[self.left_owners]
            self.left, self.left_codes, self.left_owners = len(rest), self.left_codes[keep], self.left_owners[keep]
        own = self.codes[self.first[member] : self.first[member + 1]]
        self.marked[own] = True
        common = np.bincount(self.left_owners[self.marked[self.left_codes]], minlength=len(self.sizes))[rest]
        self.marked[own] = False
        return 100 * common >= self.similarity * (self.sizes[member] + self.sizes[rest] - common)


def _grouped_rows(docs: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, first``: first is the smallest row of the component, null for a text without shingles."""
    work = Workspace(docs.sparkSession)
    rows = work.stage(sketches(docs, shingle_words), "sketches")
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "n_shingles", "signature")
    classes = rows.filter("node is not null").groupBy("node").agg(F.min(member).alias("member"))
    classes = work.stage(classes.select("node", "member", "member.n_shingles", "member.signature"), "classes")
    groups = components(signature_links(classes, similarity), work)
    found = components(confirmed_links(docs, classes, groups, shingle_words, similarity), work)
    smallest = F.struct("member.unnamed", "member.doc_id", "member.text_hash").alias("smallest")
    own = classes.select("node", smallest)
    linked = own.join(found, "node")
    lowest = linked.groupBy("root").agg(F.min("smallest").alias("lowest"))
    named = own.join(linked.join(lowest, "root").select("node", "lowest"), "node", "left").select("node", F.coalesce("lowest", "smallest").alias("first"))
    return rows.join(named, "node", "left").select("doc_id", "text_hash", "n_shingles", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``, whose ids are whole numbers.

    Texts are linked if their shingle sets have a Jaccard similarity of at least
    ``similarity`` percent; links carry on (a-b and b-c put a and c together).
    component_id is the smallest doc_id of the component, and kept is true where
    it is the row's own. A null, empty or blank text has no shingles and is
    linked with nothing. Rows that share a doc_id are kept or dropped together. A
    null doc_id only counts where the component has no other.
    """
    component = F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    rows = _grouped_rows(docs, shingle_words, similarity)
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """``docs`` with one row of every component, that with the smallest doc_id, a whole number; fully repeated rows become one."""
    docs, restored = set_aside(docs, "doc_id", "text")
    rows = _grouped_rows(docs, shingle_words, similarity)
    gone = rows.filter("first is not null and not (first.doc_id <=> doc_id and first.text_hash = text_hash)")
    keys = {"_id": F.xxhash64(F.col("doc_id").cast("long")), "_text": F.xxhash64("text")}
    gone = gone.select(F.xxhash64("doc_id").alias("_id"), F.col("text_hash").alias("_text"))
    return restored(docs.withColumns(keys).join(gone, ["_id", "_text"], "left_anti").dropDuplicates(["_id", "_text"]))


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """The component of every document, by two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)
