"""Order-dependent work within a file, spread over many tasks.

A log file is an ordered sequence of lines, and several rules look at the
previous line or at running totals from the start of the file. A window
partitioned by file alone would put a whole file into one task, and one
continuously logging instrument can hold a large share of the archive.

Both helpers here split each file into chunks of at most ``chunk_rows``
consecutive ``line_no`` values. The exact work runs in a window per
(file, chunk); a small per-chunk summary, ordered per file, carries the state
across chunk borders and is joined back on (file, chunk). The big side is
shuffled once, by (file, chunk), and the join reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1 << 16
_CHUNK = "_chunk"


def chunk_of(order_col: str, chunk_rows: int) -> Column:
    """Number of the chunk that a row belongs to."""
    c = F.col(order_col)
    return ((c - F.pmod(c, F.lit(chunk_rows))) / F.lit(chunk_rows)).cast("long")


def previous_values(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    values: Sequence[str],
    *,
    prefix: str = "prev_",
    skip_nulls_of: str | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``prev_<value>`` columns holding the previous row's values.

    The previous row is the one just before in ``order`` within ``by``. With
    ``skip_nulls_of`` set, it is the closest earlier row whose column of that
    name is not null. ``order`` must be unique within ``by``.
    """
    by = list(by)
    packed = F.struct(*[F.col(v) for v in values])
    d = df.withColumn(_CHUNK, chunk_of(order, chunk_rows))
    w_in = Window.partitionBy(*by, _CHUNK).orderBy(order)

    if skip_nulls_of is None:
        within = F.lag(packed).over(w_in)
        tail_order = F.col(order)
    else:
        keep = F.col(skip_nulls_of).isNotNull()
        within = F.last(F.when(keep, packed), ignorenulls=True).over(
            w_in.rowsBetween(Window.unboundedPreceding, -1)
        )
        tail_order = F.when(keep, F.col(order))

    d = d.withColumn("_within", within).withColumn("_first_in_chunk", F.lag(F.col(order)).over(w_in).isNull())

    tails = d.groupBy(*by, _CHUNK).agg(F.max_by(packed, tail_order).alias("_tail"))
    w_chunks = Window.partitionBy(*by).orderBy(_CHUNK)
    if skip_nulls_of is None:
        carry = F.lag("_tail").over(w_chunks)
    else:
        carry = F.last("_tail", ignorenulls=True).over(w_chunks.rowsBetween(Window.unboundedPreceding, -1))
    carries = tails.select(*by, _CHUNK, carry.alias("_carry"))

    joined = d.join(carries, [*by, _CHUNK], "left")
    if skip_nulls_of is None:
        prev = F.when(F.col("_first_in_chunk"), F.col("_carry")).otherwise(F.col("_within"))
    else:
        prev = F.coalesce(F.col("_within"), F.col("_carry"))
    out = joined.withColumn("_prev", prev)
    out = out.select(*df.columns, *[F.col("_prev")[v].alias(prefix + v) for v in values])
    return out


def running_totals_before(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    counts: Sequence[str],
    *,
    prefix: str = "before_",
    reaching: int | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``before_<count>``: the sum of ``count`` over all earlier rows in ``by``.

    Chunk sums are combined map-side, then turned into chunk offsets by a
    window over the (small) chunk table; rows add their within-chunk sums. With
    ``reaching`` set, only the chunks in which a total reaches that number are
    ordered and returned.
    """
    by = list(by)
    d = df.withColumn(_CHUNK, chunk_of(order, chunk_rows))
    sums = d.groupBy(*by, _CHUNK).agg(*[F.sum(c).alias(f"_sum_{c}") for c in counts])
    w_chunks = Window.partitionBy(*by).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "*", *[F.coalesce(F.sum(f"_sum_{c}").over(w_chunks), F.lit(0)).alias(f"_off_{c}") for c in counts]
    )
    if reaching is not None:
        reached = [(F.col(f"_off_{c}") < reaching) & (F.col(f"_off_{c}") + F.col(f"_sum_{c}") >= reaching) for c in counts]
        offsets = offsets.filter(reduce(or_, reached))
    joined = d.join(offsets, [*by, _CHUNK], "inner")
    w_in = Window.partitionBy(*by, _CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(w_in), F.lit(0))).cast("long").alias(prefix + c) for c in counts],
    )
