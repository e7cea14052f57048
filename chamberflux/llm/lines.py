"""Removal of lines that many documents share, such as menus, notices and licence texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chamberflux.llm.texts import set_aside

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all else as it is. ``lower`` does the same for ASCII texts, and faster."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def drop_shared_lines(docs: DataFrame, least_documents: int = 2, least_characters: int = 10) -> DataFrame:
    """All columns of ``docs(doc_id, text)`` and ``n_lines, n_dropped, kept_text``.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z. A line of at least ``least_characters`` found in at least
    ``least_documents`` documents stays only in the one with the smallest doc_id,
    where every occurrence stays. A null or empty text is one empty line. Rows
    with the same doc_id count as one document; rows without a doc_id are left as
    they are. Existing columns with the new names are replaced.

    Only 128-bit hashes and positions of lines are shuffled, not the lines.
    """
    docs, restored = set_aside(docs, "doc_id", "text")
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    keys = F.transform(F.split(ascii_lower(F.col("text")), "\n", -1), lambda x: F.btrim(x, F.lit(_SPACE)))
    rows = docs.filter("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(keys).alias("place", "key"))
    found = rows.filter(F.char_length("key") >= least_characters).select(
        "doc_id", "text_hash", "place", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b")
    )
    shared = F.min("doc_id") < F.max("doc_id") if least_documents == 2 else F.count_distinct("doc_id") >= least_documents
    repeated = found.groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("keeper"), shared.alias("shared")).filter("shared")
    dropped = found.join(repeated, ["hash_a", "hash_b"]).filter(F.col("doc_id") > F.col("keeper"))
    places = dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("_places"))
    places = places.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), "_places")

    same = (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))
    joined = docs.join(places.hint("shuffle_hash"), same, "left").withColumn("_lines", lines)
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_places")
    kept = F.array_join(F.transform(left, lambda i: F.col("_lines")[i]), "\n")
    result = joined.select(
        *docs.columns,
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("_places").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("kept_text"),
    )
    return restored(result, "n_lines", "n_dropped", "kept_text")


def shared_line_removal(spark, folder: str) -> DataFrame:
    """What is left of every document without the lines it shares with earlier ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
