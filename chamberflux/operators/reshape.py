"""Reshaping results: wide per-timestamp tables and plotting summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chamberflux.operators.flux import FLUX_METRICS

RESULT_KEYS = ("file_id", "cycle", "sample", "datetime")


def result_columns(gases: Sequence[str]) -> list[str]:
    """Wide result columns, metric by metric, each listing every gas."""
    return [f"{g}_{m}" for m in FLUX_METRICS for g in gases]


def pivot_results(stats: DataFrame, gases: Sequence[str]) -> DataFrame:
    """One row per (file_id, cycle, sample, datetime) with a column per gas and metric.

    Repeated timestamps collapse to the first line in file order, even when its
    value is null. ``gases`` fixes the column set for the whole job, so every
    run shares one schema; a run without a gas has nulls there. ``stats`` has a row
    per line and gas, or a row per line as ``flux.correct_lines`` gives it, which is
    never taken apart by gas.
    """
    if "fluxes" in stats.columns:
        return widen_lines(first_lines(stats), gases)
    line = F.col("line_no")
    metrics = F.struct(*[F.col(m) for m in FLUX_METRICS])
    aggs = []
    for g in gases:
        mine = F.col("gas") == F.lit(g)
        aggs.append(F.min_by(F.when(mine, metrics), F.when(mine, line)).alias(f"_{g}"))
    wide = stats.groupBy(*RESULT_KEYS).agg(*aggs)
    return wide.select(*RESULT_KEYS, *[F.col(f"_{g}")[m].alias(f"{g}_{m}") for m in FLUX_METRICS for g in gases])


def first_lines(lines: DataFrame) -> DataFrame:
    """The first line in file order of every timestamp of a visit.

    Lines are dealt out and sorted by visit, so they can be joined with visits as they lie.
    Do that afterwards: what is joined before is sorted along with every line.
    """
    lines = lines.repartition("file_id", "cycle", "sample")
    place = F.row_number().over(Window.partitionBy(*RESULT_KEYS).orderBy("line_no"))
    return lines.withColumn("_place", place).filter("_place = 1").drop("_place")


def widen_lines(lines: DataFrame, gases: Sequence[str]) -> DataFrame:
    """A column per gas and metric for lines of ``flux.correct_lines``, one per timestamp of a visit."""
    mapped = lines.select(*RESULT_KEYS, F.map_from_entries("fluxes").alias("fluxes"), "visit")
    found = [F.element_at("visit", F.lit(g)).alias(f"_{g}") for g in gases]
    wide = mapped.select(*RESULT_KEYS, *(F.element_at("fluxes", F.lit(g)).alias(f"_{g}_flux") for g in gases), *found)

    def metric(g: str, name: str) -> Column:
        if name == "flux":
            return F.col(f"_{g}_flux")
        if name == "flux_corrected":
            return F.col(f"_{g}_flux") - F.col(f"_{g}")["flux_blank_avg"]
        return F.col(f"_{g}")[name]

    return wide.select(*RESULT_KEYS, *(metric(g, m).alias(f"{g}_{m}") for m in FLUX_METRICS for g in gases))


def tidy_series(results: DataFrame, gases: Sequence[str]) -> DataFrame:
    """Stack wide results into one row per result row and gas present in its run.

    A gas is present in a run when any of its six columns is non-null on some
    row of the run. ``gases`` are those that the results have columns for. ``raw`` is the corrected flux. Columns: file_id, sample,
    cycle, gas, raw, avg, sem.
    """
    columns = {g: [F.col(f"{g}_{m}") for m in FLUX_METRICS] for g in gases}
    found = F.array(*(F.max(F.coalesce(*metrics).isNotNull()) for metrics in columns.values()))
    present = F.broadcast(results.groupBy("file_id").agg(found.alias("present")))  # a few bytes per run
    series = [
        F.when(
            F.col("present")[i],
            F.struct(
                F.lit(g).alias("gas"),
                F.col(f"{g}_flux_corrected").alias("raw"),
                F.col(f"{g}_flux_corrected_avg").alias("avg"),
                F.col(f"{g}_flux_corrected_sem").alias("sem"),
            ),
        )
        for i, g in enumerate(gases)
    ]
    stacked = results.join(present, "file_id", "inner")
    return stacked.select("file_id", "sample", "cycle", F.inline(F.array_compact(F.array(*series))))


def error_bar_summary(tidy: DataFrame) -> DataFrame:
    """Error bars per run, sample, gas and value of ``avg``.

    Grouping is by the value of avg, not by cycle: cycles with exactly equal
    means merge into one bar at their row-weighted mean cycle.
    """
    return (
        tidy.filter(F.col("avg").isNotNull())
        .groupBy("file_id", "sample", "gas", "avg")
        .agg(
            F.avg(F.col("cycle").cast("double")).alias("x"),
            F.avg("avg").alias("y"),
            F.avg("sem").alias("yerr"),
        )
    )
