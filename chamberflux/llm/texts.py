"""Columns computed from the text of each row, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chamberflux.llm.words import SLICE_BYTES, text_slices


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``docs`` with all columns but ``used`` renamed, so that no new column can clash with them, and a function that restores them.

    The function takes the result and the names of any new columns to keep, which replace
    existing ones of the same name.
    """
    names = [name if name in used else f"_c{place}" for place, name in enumerate(docs.columns)]
    original = docs.columns

    def restored(result: DataFrame, *added: str) -> DataFrame:
        taken = {name.lower() for name in added}
        kept = [(name, old) for name, old in zip(names, original, strict=True) if old.lower() not in taken]
        return result.select(*(name for name, _ in kept), *added).toDF(*(old for _, old in kept), *added)

    return docs.toDF(*names), restored


def add_text_columns(docs: DataFrame, added: str, compute: Callable[..., list[pa.Array]], *inputs: str, text: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """All columns of ``docs`` and those of the DDL schema ``added``, which ``compute`` makes from a piece of column ``text``
    and of any columns named as ``inputs``.

    Existing columns with the new names are replaced. Other names may repeat or
    hold any characters. Texts come in pieces of about ``slice_bytes``, so memory
    doesn't depend on the batch size of the session.
    """
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    kept = [(i, name) for i, name in enumerate(docs.columns) if name.lower() not in taken]
    numbered = docs.toDF(*(f"c{i}" for i in range(len(docs.columns)))).select(*(f"c{i}" for i, _ in kept))
    columns = [name for _, name in kept]
    main, *others = (columns.index(name) for name in (text, *inputs))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in text_slices(batch.column(main), slice_bytes):
                part = batch.slice(start, length)
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part.column(main), *map(part.column, others))], names)

    schema = StructType([*numbered.schema.fields, *new.fields])
    names = schema.names
    return numbered.mapInArrow(work, schema).toDF(*columns, *new.names)
