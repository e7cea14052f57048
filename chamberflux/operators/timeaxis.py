"""Time axis of each log: per-file format choice, parsed timestamps and cadence.

A file takes one time format for all rows. A format qualifies when it parses
every non-empty time field and the spread of the gaps between consecutive data
lines (largest minus smallest, in seconds) is under one hour; with fewer than
two gaps parsing alone suffices. The first qualifying format, in priority
order, wins. The rule bounds the spread, not the largest gap: a steady
two-hour cadence passes, while a minute log with a 90-minute outage fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chamberflux.functions.text import trim_ws
from chamberflux.functions.timeformats import seconds_between, FORMAT_RANKS, with_time_candidates
from chamberflux.operators.ordered import DEFAULT_CHUNK_ROWS, previous_values

SPREAD_LIMIT_S = 3600.0

_T = [f"t{k}" for k in FORMAT_RANKS]


def _seconds_between(earlier, later):
    return seconds_between(earlier, later).cast("double")


def with_time_fields(scanned: DataFrame) -> DataFrame:
    """Add time_text (first field, trimmed; empty gives null) and its parse t1..t5 under each format."""
    text = trim_ws(F.get(F.col("fields"), 0))
    return with_time_candidates(scanned.withColumn("time_text", F.when(text != "", text)), "time_text", "t")


def time_candidates(parsed: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per data line: the time field, its parse under each format and the gap to the previous line.

    ``parsed`` carries file_id, line_no, time_text and t1..t5 (see
    ``with_time_fields``). Adds gap1..gap5 in seconds, null when either side
    is null or on the file's first data line.
    """
    base = parsed.select("file_id", "line_no", "time_text", *_T)
    with_prev = previous_values(base, ["file_id"], "line_no", _T, chunk_rows=chunk_rows)
    gaps = [_seconds_between(F.col(f"prev_{t}"), F.col(t)).alias(f"gap{k}") for k, t in zip(FORMAT_RANKS, _T)]
    return with_prev.select("file_id", "line_no", "time_text", *_T, *gaps)


def chosen_time(format_rank: str = "format_rank"):
    """The candidate timestamp of the file's chosen format rank."""
    return F.element_at(F.array(*[F.col(t) for t in _T]), F.col(format_rank).cast("int"))


def format_stats(candidates: DataFrame) -> DataFrame:
    """One row per file and format rank with parse and gap statistics.

    Columns: file_id, format_rank, rows, parses_all, gaps, min_gap_s,
    max_gap_s, spread_s (null unless parses_all with at least one gap),
    qualifies. One partial aggregate per file.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for k, t in zip(FORMAT_RANKS, _T):
        aggs += [
            F.count(F.when(F.col("time_text").isNotNull() & F.col(t).isNull(), 1)).alias(f"fail{k}"),
            F.count(f"gap{k}").alias(f"gaps{k}"),
            F.min(f"gap{k}").alias(f"min{k}"),
            F.max(f"gap{k}").alias(f"max{k}"),
        ]
    per_file = candidates.groupBy("file_id").agg(*aggs)
    ranks = F.array(
        *[
            F.struct(
                F.lit(k).cast("long").alias("format_rank"),
                (F.col(f"fail{k}") == 0).alias("parses_all"),
                F.col(f"gaps{k}").alias("gaps"),
                F.col(f"min{k}").alias("min_gap_s"),
                F.col(f"max{k}").alias("max_gap_s"),
            )
            for k in FORMAT_RANKS
        ]
    )
    long = per_file.select("file_id", "rows", F.inline(ranks))
    spread = F.when(F.col("parses_all") & (F.col("gaps") > 0), F.col("max_gap_s") - F.col("min_gap_s"))
    return long.withColumn("spread_s", spread).withColumn(
        "qualifies", F.col("parses_all") & (F.col("spread_s").isNull() | (F.col("spread_s") < SPREAD_LIMIT_S))
    )


def chosen_formats(stats: DataFrame) -> DataFrame:
    """(file_id, format_rank) of the first qualifying format, for files that have one."""
    return stats.filter("qualifies").groupBy("file_id").agg(F.min("format_rank").alias("format_rank"))


def format_candidates(stats: DataFrame) -> DataFrame:
    """Every file and candidate format: parses_all, spread_s, qualifies and chosen."""
    chosen = chosen_formats(stats).withColumnRenamed("format_rank", "chosen_rank")
    return stats.join(chosen, "file_id", "left").select(
        "file_id",
        "format_rank",
        "parses_all",
        "spread_s",
        "qualifies",
        F.coalesce(F.col("format_rank") == F.col("chosen_rank"), F.lit(False)).alias("chosen"),
    )


def cadence_profile(stats: DataFrame) -> DataFrame:
    """Gap profile per file under the first format that parses every time field.

    The spread rule is ignored when picking the format; ``passes`` tells
    whether the spread is under an hour (or there is no gap).
    """
    first = stats.filter("parses_all").groupBy("file_id").agg(F.min("format_rank").alias("format_rank"))
    prof = stats.join(first, ["file_id", "format_rank"], "inner")
    return prof.select(
        "file_id",
        "format_rank",
        F.col("rows").cast("long").alias("rows"),
        "min_gap_s",
        "max_gap_s",
        (F.col("max_gap_s") - F.col("min_gap_s")).alias("spread_s"),
        ((F.col("gaps") == 0) | ((F.col("max_gap_s") - F.col("min_gap_s")) < SPREAD_LIMIT_S)).alias("passes"),
    )


def infer_datetimes(parsed: DataFrame, chosen: DataFrame) -> DataFrame:
    """(file_id, line_no, datetime) for every data line of files with a qualifying format."""
    joined = parsed.join(chosen, "file_id", "inner")
    return joined.select("file_id", "line_no", chosen_time().alias("datetime"))


def chosen_gaps(candidates: DataFrame, chosen: DataFrame) -> DataFrame:
    """(file_id, line_no, gap_s) under each file's chosen format; null gaps dropped."""
    joined = candidates.join(chosen, "file_id", "inner")
    gap = F.element_at(F.array(*[F.col(f"gap{k}") for k in FORMAT_RANKS]), F.col("format_rank").cast("int"))
    return joined.select("file_id", "line_no", gap.alias("gap_s")).filter(F.col("gap_s").isNotNull())
