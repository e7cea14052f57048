"""Run parameters: one current, validated row per run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARAM_COLUMNS = (
    "total_cycles",
    "samples_per_cycle",
    "minutes_per_sample",
    "discard_minutes",
    "flow_rate",
    "soil_surface_area",
    "blank_mode",
    "blank_index",
)

MULTIPLEXED = "multiplexed"
SINGLE = "single"
BLANK_MODES = (MULTIPLEXED, SINGLE)


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def params_valid() -> Column:
    """True when every parameter is present and usable (see effective_params)."""
    col = F.col
    any_null = F.lit(False)
    for name in PARAM_COLUMNS:
        any_null = any_null | col(name).isNull()
    checks = (
        (col("total_cycles") >= 1)
        & (col("samples_per_cycle") >= 1)
        & (col("minutes_per_sample") >= 1)
        & (col("blank_index") >= 1)
        & (col("discard_minutes") >= 0)
        & (col("soil_surface_area") != 0)
        & _finite(col("soil_surface_area"))
        & _finite(col("flow_rate"))
        & col("blank_mode").isin(*BLANK_MODES)
    )
    return F.when(any_null, F.lit(False)).otherwise(checks)


def effective_params(run_params: DataFrame) -> DataFrame:
    """Pick each run's latest parameter version and validate it.

    Exact copies count once. The latest ``set_at`` wins. A run is 'invalid'
    when a field is null, a count or index is below 1, the settling time is
    negative, the area is zero or not finite, the flow is not finite, or the
    blank mode is not exactly 'multiplexed' or 'single'. A blank index beyond
    the samples or cycles stays valid and yields null corrections later.

    A single partial aggregate per run: no window, so a run with many versions
    never needs one task to hold them all.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in PARAM_COLUMNS], F.col("set_at")), F.col("set_at"))
    per_run = run_params.groupBy("file_id").agg(
        latest.alias("p"), F.count_distinct("set_at").alias("versions")
    )
    out = per_run.select(
        "file_id", *[F.col("p")[c].alias(c) for c in PARAM_COLUMNS], F.col("p.set_at").alias("set_at"), "versions"
    )
    return out.withColumn("status", F.when(params_valid(), F.lit("valid")).otherwise(F.lit("invalid")))


def latest_versions(run_params: DataFrame) -> DataFrame:
    """The current (age 0) and the previous (age 1) parameter version of each run, validated.

    Columns: file_id, the parameters, set_at, versions, status (see
    ``effective_params``) and age. The previous version is the current one of what
    remains without the latest.
    """
    current = effective_params(run_params)
    latest = current.select("file_id", F.col("set_at").alias("latest"))
    older = run_params.join(latest, "file_id").filter(F.col("set_at") < F.col("latest")).drop("latest")
    previous = effective_params(older).withColumn("versions", F.col("versions") + 1)
    return current.withColumn("age", F.lit(0)).unionByName(previous.withColumn("age", F.lit(1)))
