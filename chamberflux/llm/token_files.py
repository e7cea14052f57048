"""Corpora as files of token ids.

A token table is a folder of Parquet files. Documents stand in ascending order of
doc_id; each row holds some megabytes of them: their ids and numbers of tokens, and
all their tokens as records of ``token_coder``. A long text takes several records, so
coding needs the same memory for texts of any length. Spark commits the files, so lost
tasks leave nothing behind, and any store that Spark reads will do.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chamberflux.llm.pieces import ByteLevelEncoder
from chamberflux.llm.token_coder import decode, encode
from chamberflux.llm.words import text_slices
from chamberflux.session import fresh_folder

#: Text per row, unless a single text is longer, and ids that are coded together.
ROW_BYTES = 2 << 20
RECORD_IDS = 1 << 20

_SCHEMA = "part int, number int, n_ids long, doc_ids array<long>, counts array<long>, records array<binary>"


@lru_cache(maxsize=2)
def _encoder(path: str, special_tokens: bool) -> ByteLevelEncoder:
    return ByteLevelEncoder(path, special_tokens)


def coded_rows(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, special_tokens: bool = False) -> Iterator[pa.RecordBatch]:
    """Rows of a token table from batches of ``part, doc_id, text``."""
    encoder = _encoder(tokenizer, special_tokens)
    number = 0
    for batch in batches:
        for start, length in text_slices(batch["text"], ROW_BYTES):
            rows = batch.slice(start, length)
            ids, counts = encoder.encode([text or "" for text in rows["text"].to_pylist()])
            ids, counts = np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32), counts + 1
            row = {"part": rows["part"][0].as_py(), "number": number, "n_ids": len(ids), "doc_ids": rows["doc_id"].to_pylist()}
            row |= {"counts": counts.tolist(), "records": [encode(ids[i : i + RECORD_IDS]) for i in range(0, len(ids), RECORD_IDS)]}
            yield pa.RecordBatch.from_pylist([row], _ARROW)
            number += 1


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, special_tokens: bool = False) -> None:
    """Write the tokens of ``docs(doc_id, text)`` to the new folder ``path``.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library that every
    executor can read. ``end_id`` follows each document. A null or empty text is
    the end id alone. Documents without a doc_id come first; repeated ones are
    all written, side by side. The string of a special token in a text is plain text,
    or that token if ``special_tokens`` are asked for.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return coded_rows(batches, tokenizer, end_id, special_tokens)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dealt = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    dealt.withColumn("part", F.spark_partition_id()).mapInArrow(work, _SCHEMA).write.option("compression", "none").parquet(path)


_LONGS = pa.list_(pa.int64())
_ARROW = pa.schema(
    [("part", pa.int32()), ("number", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", _LONGS), ("counts", _LONGS), ("records", pa.list_(pa.binary()))]
)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, if asked, ``ids`` of every document in a token table.

    start is the number of ids before the document in the whole table, and the
    checksum that of its ids as little-endian unsigned 32-bit integers.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in range(len(batch)):
                row = {name: batch[name][place] for name in batch.schema.names}
                ids = np.concatenate([decode(record.as_py()) for record in row["records"]])
                counts = np.array(row["counts"].as_py(), np.int64)
                ends = np.cumsum(counts)
                documents = np.split(ids, ends[:-1])
                columns = {
                    "part": pa.array(np.full(len(counts), row["part"].as_py(), np.int32)),
                    "number": pa.array(np.full(len(counts), row["number"].as_py(), np.int32)),
                    "doc_id": row["doc_ids"].values,
                    "place": pa.array(ends - counts),
                    "n_tokens": pa.array(counts),
                    "ids_crc32": pa.array([zlib.crc32(x.astype("<u4")) for x in documents], pa.int64()),
                }
                if with_ids:
                    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
                    columns["ids"] = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int64()))
                yield pa.RecordBatch.from_pydict(columns)

    rows = spark.read.schema(_SCHEMA).parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    records = rows.select("part", "number", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("record_start")).join(parts, "part")
    schema = "part int, number int, doc_id long, place long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    documents = rows.select("part", "number", "doc_ids", "counts", "records").mapInArrow(work, schema)
    start = F.col("part_start") + F.col("record_start") + F.col("place")
    return documents.join(records, ["part", "number"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def tokenize_corpus(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, special_tokens: bool = False) -> DataFrame:
    """Write ``docs`` to a new token table in the work folder and return what ``read_tokens`` finds there.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "tokens")
    write_tokens(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id, special_tokens)
    return read_tokens(spark, path, with_ids=False)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's tokens, as read back from the written files."""
    return tokenize_corpus(spark.read.parquet(f"{folder}/documents.parquet"), special_tokens=True)
