"""Time segmentation: cycle and sample labels, and settling-time removal.

An analyser visits ``samples_per_cycle`` chambers in turn for
``minutes_per_sample`` minutes each; one round is a cycle. Labels come from
whole minutes elapsed since the file's first data line.

Per-file and per-visit values (origin, settling start) are computed with
partial aggregates and joined back, so no single task has to hold a whole
file or a whole visit, even the oversized last cycle of an overrunning run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chamberflux.functions.timeformats import minutes_between, seconds_between


def origins(datetimes: DataFrame) -> DataFrame:
    """(file_id, origin): the datetime of each file's first data line (lowest line_no), possibly null."""
    return datetimes.groupBy("file_id").agg(F.min_by("datetime", "line_no").alias("origin"))


def _cap(value: Column, upper: Column) -> Column:
    # least() would skip a null value and return the cap; a null label must stay null.
    return F.when(value > upper, upper).otherwise(value)


def elapsed_minutes(origin: Column, datetime: Column) -> Column:
    """Whole minutes from origin to datetime, truncated toward zero."""
    return minutes_between(origin, datetime)


def label_columns(e: Column, total_cycles: Column, samples: Column, minutes: Column) -> tuple[Column, Column]:
    """(cycle, sample) from elapsed minutes ``e``.

    cycle = min(floor(e / D) + 1, total_cycles) with D = minutes × samples and
    no lower cap; sample = min(floor((e mod D) / minutes) + 1, samples) with the
    modulo taken non-negative, so overrun rows join the last cycle while the
    sample keeps wrapping.
    """
    d = minutes * samples
    r = F.pmod(e, d)
    cycle_raw = ((e - r) / d).cast("long") + 1
    sample_raw = ((r - F.pmod(r, minutes)) / minutes).cast("long") + 1
    return _cap(cycle_raw, total_cycles), _cap(sample_raw, samples)


def label_cycles(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Add elapsed_minutes, cycle and sample to rows keyed by file_id with a datetime.

    ``runs`` gives per file: origin, total_cycles, samples_per_cycle,
    minutes_per_sample (see ``run_table``). Rows of files absent from ``runs``
    are dropped. A null datetime or origin gives null labels.
    """
    joined = rows.join(runs, "file_id", "inner")
    e = elapsed_minutes(F.col("origin"), F.col("datetime"))
    cycle, sample = label_columns(
        F.col("elapsed_minutes"), F.col("total_cycles"), F.col("samples_per_cycle"), F.col("minutes_per_sample")
    )
    return (
        joined.withColumn("elapsed_minutes", e)
        .withColumn("cycle", cycle)
        .withColumn("sample", sample)
    )


def visit_starts(labelled: DataFrame, by: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """(by..., cycle, sample, start): earliest non-null datetime of each visit."""
    keys = [*by, "cycle", "sample"]
    return (
        labelled.filter(F.col("cycle").isNotNull() & F.col("datetime").isNotNull())
        .groupBy(*keys)
        .agg(F.min("datetime").alias("start"))
    )


def drop_settling(
    labelled: DataFrame, by: tuple[str, ...] = ("file_id",), starts: DataFrame | None = None
) -> DataFrame:
    """Keep rows at or after their visit's start plus ``discard_minutes``.

    The start is the first observed row of the visit, whatever its readings;
    the boundary row stays. Rows with null datetime or labels are dropped.
    ``starts`` may be given (from ``visit_starts`` over the data lines) when
    ``labelled`` holds several rows per line, to avoid aggregating the larger
    table.
    """
    keys = [*by, "cycle", "sample"]
    if starts is None:
        starts = visit_starts(labelled, by)
    valid = labelled.filter(F.col("cycle").isNotNull() & F.col("datetime").isNotNull())
    joined = valid.join(starts, keys, "inner")
    settled = seconds_between(F.col("start"), F.col("datetime")) >= F.col("discard_minutes").cast("decimal(20,0)") * 60
    return joined.filter(settled).drop("start")
