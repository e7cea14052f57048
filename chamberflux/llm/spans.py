"""Spans found in texts: kind, start and end in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chamberflux.llm.texts import add_text_columns, set_aside

Span = tuple[str, int, int]


def find_spans(docs: DataFrame, kinds: Sequence[str], search: Callable[[str], list[Span]]) -> DataFrame:
    """All columns of ``docs(text)`` and ``spans``, an array of ``kind, start, end`` by start, then in the order of ``kinds``.

    A null text is searched as an empty one. An existing column ``spans`` is replaced.
    """
    rank = {kind: place for place, kind in enumerate(kinds)}
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = (sorted(search(text or ""), key=lambda s: (s[1], rank[s[0]], s[2])) for text in texts.to_pylist())
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found]
        return [pa.array(rows, pa.list_(item))]

    return add_text_columns(docs, "spans array<struct<kind: string, start: int, end: int>>", compute)


def of_kinds(kinds: Sequence[str]) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def spelled(spans: Column | str) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_spans(docs: DataFrame, kinds: Sequence[str], search: Callable[[str], list[Span]]) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; of overlapping spans the first and longest counts."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        masked = []
        for text in texts.to_pylist():
            parts, end = [], 0
            for kind, start, stop in sorted(search(text or ""), key=lambda s: (s[1], -s[2])):
                if start >= end:
                    parts += [text[end:start], f"<{kind}>"]
                end = max(end, stop)
            masked.append("".join([*parts, text[end:]]) if parts else text)
        return [pa.array(masked, pa.string())]

    docs, restored = set_aside(docs, "text")
    return restored(add_text_columns(docs, "masked_text string", compute).withColumn("text", F.col("masked_text")))


def span_digests(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """``doc_id``, the number of spans of each of ``kinds``, a digest of those, and all spans as text."""
    counts = [F.size(of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(spelled(of_kinds(kinds)), 256).alias("base_sha256"), spelled("spans").alias("spans"))
