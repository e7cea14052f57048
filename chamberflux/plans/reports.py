"""Reports over a processed archive: coverage, quality checks and summaries.

Every function takes a ``FluxArchive`` and returns a DataFrame; nothing is
collected to the driver. Lookups against the fixed-size ``analysers`` table
are broadcast; everything keyed by file is joined and left to adaptive
execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chamberflux.functions.sums import CONCENTRATION_PLACES, exact_mean, exact_part, mean_of_sums, part_beyond
from chamberflux.functions.timeformats import seconds_between
from chamberflux.operators import flux as fx
from chamberflux.operators import gases as gs
from chamberflux.operators import schedule as sc
from chamberflux.operators import timeaxis as ta
from chamberflux.operators.ordered import previous_values
from chamberflux.operators.params import MULTIPLEXED, SINGLE, latest_versions
from chamberflux.plans.archive import FluxArchive

# Settling times tried by the sensitivity sweep, in minutes.
DISCARD_SWEEP = tuple(range(0, 11))

# Buckets used to pre-rank candidates before the per-gas top-k; a hot gas is
# ranked in this many tasks first.
TOP_K_BUCKETS = 1024


def _finite(c):
    return F.when(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def file_sites(archive: FluxArchive) -> DataFrame:
    """(file_id, analyser_id, received_at, site, family) per manifest file; copies count once.

    analyser_id, site and family are null when the analyser is missing or unknown.
    """
    files = archive.tables.log_files.dropDuplicates(["file_id"]).select("file_id", "analyser_id", "received_at")
    known = F.broadcast(archive.tables.analysers.select("analyser_id", "site", "family"))
    joined = files.join(known, "analyser_id", "left")
    return joined.select(
        "file_id",
        F.when(F.col("family").isNotNull(), F.col("analyser_id")).alias("analyser_id"),
        "received_at",
        "site",
        "family",
    )


# --------------------------------------------------------------------- blanks
def _blank_columns(is_blank: Column) -> list[Column]:
    sums = (F.sum(F.when(is_blank, F.col(name))) for name in ("total", "beyond", "readings"))
    return [
        F.coalesce(F.sum(F.when(is_blank, F.col("rows"))), F.lit(0)).alias("blank_rows"),
        mean_of_sums(*sums).alias("flux_blank_avg"),
    ]


def sample_blank_means(archive: FluxArchive) -> DataFrame:
    """Blank chamber mean flux per run, cycle and gas of multiplexed runs."""
    visits = archive.visit_fluxes.filter(F.col("blank_mode") == MULTIPLEXED)
    return visits.groupBy("file_id", "cycle", "gas").agg(*_blank_columns(F.col("sample") == F.col("blank_index")))


def cycle_blank_means(archive: FluxArchive) -> DataFrame:
    """Blank cycle mean flux per run and gas of single-blank runs."""
    visits = archive.visit_fluxes.filter(F.col("blank_mode") == SINGLE)
    return visits.groupBy("file_id", "gas").agg(*_blank_columns(F.col("cycle") == F.col("blank_index")))


# -------------------------------------------------------------- flux summaries
def site_monthly_flux(archive: FluxArchive) -> DataFrame:
    """Monthly mean of visit mean corrected flux per site and gas."""
    visits = archive.visits.join(file_sites(archive).select("file_id", "site"), "file_id", "left")
    return visits.groupBy("site", "gas", F.date_format("first_datetime", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), F.avg(_finite(F.col("flux_corrected_avg"))).alias("mean_flux")
    )


def cumulative_emissions(archive: FluxArchive) -> DataFrame:
    """Gas emitted per square metre by each chamber over its run, by the trapezoid rule between visits.

    Visits without a finite flux are left out and bridged; a single visit has no
    emission. Uptake counts negative. Visits are ordered one chamber and gas of a
    run at a time, over the visit table only.
    """
    visits = archive.visits.filter(_finite(F.col("flux_corrected_avg")).isNotNull())
    keys = ["file_id", "sample", "gas"]
    before = F.lag(F.struct("first_datetime", "flux_corrected_avg")).over(Window.partitionBy(*keys).orderBy("first_datetime", "cycle"))
    steps = visits.withColumn("before", before)
    minutes = seconds_between(F.col("before.first_datetime"), F.col("first_datetime")).cast("double") / 60
    mean = (F.col("before.flux_corrected_avg") + F.col("flux_corrected_avg")) / 2
    return steps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("first_datetime").alias("first_time"),
        F.max("first_datetime").alias("last_time"),
        F.sum(mean * minutes).alias("emission"),
    )


def correction_impact(archive: FluxArchive) -> DataFrame:
    """Chamber fluxes of runs with corrected parameters, under the current and the previous version.

    A visit found under one version only is 'added' or 'removed'. An invalid
    version has no visits. Only runs with two versions or more are recomputed, both
    versions in one pass.
    """
    versions = latest_versions(archive.tables.run_params).filter("versions > 1 and status = 'valid'")
    by = ("age", "file_id")
    runs = archive.work.stage(sc.origins(archive.datetimes).join(versions, "file_id"), "version_runs")
    starts = archive.work.stage(sc.visit_starts(sc.label_cycles(archive.datetimes, runs), by), "version_starts")
    settled = gs.gas_rows(sc.drop_settling(gs.with_readings(sc.label_cycles(archive.reading_lines, runs)), by, starts))
    visits = archive.work.stage(fx.visit_fluxes(fx.compute_flux(settled, archive.tables.gas_masses), by), "version_visits")
    before, after = F.col("age") == 1, F.col("age") == 0
    found = fx.correct_visits(visits, by).groupBy("file_id", "cycle", "sample", "gas")
    status = F.when(F.count("age") == 2, "both").when(F.max("age") == 0, "added").otherwise("removed")
    return found.agg(
        status.alias("status"),
        F.max(F.when(before, F.col("flux_corrected_avg"))).alias("flux_before"),
        F.max(F.when(after, F.col("flux_corrected_avg"))).alias("flux_after"),
    )


def analyser_agreement(archive: FluxArchive) -> DataFrame:
    """Hourly mean concentrations of every two analysers of a site that measured the same gas in the same hours.

    Readings are averaged per analyser, gas and hour before analysers meet, so the
    join sees at most one row per analyser and hour. Means are exact, so an analyser
    that always reads the same has equal hourly values and no correlation.
    """
    readings = archive.standardized.filter(F.col("datetime").isNotNull() & _finite(F.col("concentration")).isNotNull())
    placed = file_sites(archive).filter(F.col("analyser_id").isNotNull()).select("file_id", "analyser_id", "site")
    hour = [F.to_date("datetime").alias("day"), F.hour("datetime").alias("hour")]
    hourly_mean = exact_mean(F.col("concentration"), CONCENTRATION_PLACES)
    hourly = archive.work.stage(
        readings.join(placed, "file_id").groupBy("site", "gas", "analyser_id", *hour).agg(hourly_mean.alias("mean")),
        "hourly",
    )
    shared = ["site", "gas", "day", "hour"]
    a = hourly.select(*shared, F.col("analyser_id").alias("analyser_a"), F.col("mean").alias("a"))
    b = hourly.select(*shared, F.col("analyser_id").alias("analyser_b"), F.col("mean").alias("b"))
    pairs = a.join(b, shared).filter("analyser_a < analyser_b")
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return pairs.groupBy("site", "gas", "analyser_a", "analyser_b").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("a").alias("mean_a"),
        F.avg("b").alias("mean_b"),
        F.when(varied, correlation).alias("correlation"),
    )


def top_chamber_fluxes(archive: FluxArchive, k: int = 10) -> DataFrame:
    """The k visits with the largest mean corrected flux per gas (ties by file, cycle, sample).

    Candidates are first ranked within hash buckets of each gas, so no task
    ranks a whole gas; only k per bucket reach the final per-gas ranking.
    """
    c = archive.visits.filter(F.col("flux_corrected_avg").isNotNull() & ~F.isnan("flux_corrected_avg"))
    order = [F.col("flux_corrected_avg").desc(), "file_id", "cycle", "sample"]
    bucket = F.pmod(F.xxhash64("file_id", "cycle", "sample"), F.lit(TOP_K_BUCKETS))
    pre = (
        c.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy("gas", "_bucket").orderBy(*order)))
        .filter(F.col("_r") <= k)
    )
    ranked = pre.withColumn("rank", F.row_number().over(Window.partitionBy("gas").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= k).select("gas", "rank", "file_id", "cycle", "sample", "flux_corrected_avg")


def flux_quantiles_approx(archive: FluxArchive, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of visit mean corrected flux per gas."""
    c = archive.visits.filter(_finite(F.col("flux_corrected_avg")).isNotNull())
    q = F.percentile_approx("flux_corrected_avg", [0.05, 0.5, 0.95], accuracy)
    return c.groupBy("gas").agg(F.count(F.lit(1)).alias("visits"), q.alias("q")).select(
        "gas", "visits", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def _left_after(minute: int) -> Column:
    """Aggregate: what blanks and statistics need of the readings that settled for ``minute`` minutes or more."""

    def kept(value: Column) -> Column:
        return F.when(F.col("settled") >= minute, value)

    return F.struct(
        F.lit(minute).cast("long").alias("discard_minutes"),
        F.count(kept(F.lit(1))).alias("rows"),
        F.count(kept(F.col("flux"))).alias("readings"),
        F.sum(kept(F.col("exact"))).alias("total"),
        F.sum(kept(F.col("beyond"))).alias("beyond"),
        fx.deviation_squares(kept(F.col("flux"))).alias("squares"),
    )


def discard_sensitivity(archive: FluxArchive, sweep: tuple[int, ...] = DISCARD_SWEEP) -> DataFrame:
    """Chamber flux table recomputed with each settling time of ``sweep`` in place of the run's own.

    Visit starts do not depend on the settling time. So one pass over the readings
    adds each to the sums of all settling times that it outlasts.
    """
    visit = ["file_id", "cycle", "sample"]
    labelled = sc.label_cycles(archive.reading_lines, archive.runs).filter(
        F.col("cycle").isNotNull() & F.col("datetime").isNotNull()
    )
    joined = gs.with_readings(labelled).join(archive.visit_starts, visit, "inner")
    minute = F.floor(seconds_between(F.col("start"), F.col("datetime")) / 60)
    settled = joined.withColumn("settled", F.least(minute, F.lit(max(sweep))).cast("int")).drop("start")
    fluxes = fx.compute_flux(gs.gas_rows(settled), archive.tables.gas_masses)
    fluxes = fluxes.withColumns({"exact": exact_part(F.col("flux")), "beyond": part_beyond(F.col("flux"))})
    keys = [*visit, "gas", "blank_mode", "blank_index"]
    per_visit = fluxes.groupBy(*keys).agg(F.array(*map(_left_after, sweep)).alias("left"))
    swept = per_visit.select(*keys, F.inline("left")).filter("rows > 0")
    table = fx.correct_visits(archive.work.stage(swept, "swept"), ("discard_minutes", "file_id"))
    return table.select(
        "discard_minutes", "file_id", "cycle", "sample", "gas", "rows", "flux_corrected_avg", "flux_corrected_sem"
    )


# ------------------------------------------------------------------ coverage
def archive_coverage(archive: FluxArchive) -> DataFrame:
    """Files received, accepted and data lines per site, analyser family and month of arrival."""
    files = file_sites(archive).withColumn("month", F.date_format("received_at", "yyyy-MM"))
    layouts = archive.layouts.select("file_id", "data_lines", (F.col("status") == "accepted").alias("accepted"))
    joined = files.join(layouts, "file_id", "left")
    return joined.groupBy("site", "family", "month").agg(
        F.count_distinct("file_id").alias("files"),
        F.count_distinct(F.when(F.col("accepted"), F.col("file_id"))).alias("accepted"),
        F.coalesce(F.sum("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
    )


def arrival_lag(archive: FluxArchive) -> DataFrame:
    """Seconds between each file's last reading and its arrival."""
    last = archive.datetimes.groupBy("file_id").agg(F.max("datetime").alias("last_reading"))
    files = archive.tables.log_files.dropDuplicates(["file_id"]).select("file_id", "received_at")
    joined = last.join(files, "file_id", "inner")
    lag = seconds_between(F.col("last_reading"), F.col("received_at")).cast("double")
    return joined.select("file_id", "last_reading", "received_at", lag.alias("lag_s"))


def analyser_daily_coverage(archive: FluxArchive) -> DataFrame:
    """Files, data lines and distinct minutes with data per analyser and day."""
    lines = archive.reading_lines.filter("datetime is not null and size(columns) > 0").select("file_id", "datetime")
    joined = lines.join(file_sites(archive).select("file_id", "analyser_id"), "file_id", "left")
    return joined.groupBy("analyser_id", F.to_date("datetime").alias("day")).agg(
        F.count_distinct("file_id").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.hour("datetime"), F.minute("datetime")).alias("minutes"),
    )


def cadence_quantiles_approx(archive: FluxArchive, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile gap per analyser family (files with a chosen format)."""
    gaps = ta.chosen_gaps(archive.time_candidates, archive.chosen_formats)
    joined = gaps.join(file_sites(archive).select("file_id", "family"), "file_id", "left")
    q = F.percentile_approx("gap_s", [0.5, 0.95, 0.99], accuracy)
    return joined.groupBy("family").agg(F.count(F.lit(1)).alias("gaps"), q.alias("q")).select(
        "family", "gaps", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"), F.col("q")[2].alias("p99_s")
    )


# ---------------------------------------------------------------- row checks
def duplicate_timestamps(archive: FluxArchive) -> DataFrame:
    """Timestamps held by two or more data lines of a file, with the first such line."""
    return (
        archive.datetimes.filter(F.col("datetime").isNotNull())
        .groupBy("file_id", "datetime")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no"))
        .filter(F.col("lines") >= 2)
    )


def out_of_order_rows(archive: FluxArchive) -> DataFrame:
    """Data lines whose time is earlier than the previous line's non-null time."""
    rows = archive.labelled_lines.select("file_id", "line_no", "datetime", "cycle")
    with_prev = previous_values(
        rows, ["file_id"], "line_no", ["datetime"], skip_nulls_of="datetime", chunk_rows=archive.chunk_rows
    )
    return with_prev.filter(F.col("datetime") < F.col("prev_datetime")).select(
        "file_id", "line_no", "datetime", F.col("prev_datetime").alias("previous_datetime"), "cycle"
    )


def run_schedule_fit(archive: FluxArchive) -> DataFrame:
    """Observed span against programmed length per run, with overrun and early rows."""
    scheduled = F.col("total_cycles") * F.col("samples_per_cycle") * F.col("minutes_per_sample")
    e = F.col("elapsed_minutes")
    rows = archive.labelled_lines.withColumn("_scheduled", scheduled)
    return rows.groupBy("file_id").agg(
        F.first("_scheduled").cast("long").alias("scheduled_minutes"),
        F.max(e).cast("long").alias("span_minutes"),
        F.count("datetime").alias("rows"),
        F.count(F.when(e >= F.col("_scheduled"), 1)).alias("overrun_rows"),
        F.count(F.when(e < 0, 1)).alias("early_rows"),
    )


def visit_timing(archive: FluxArchive) -> DataFrame:
    """Scheduled start against first observed row per visit, with total and kept rows."""
    keys = ["file_id", "cycle", "sample"]
    labelled = archive.labelled_lines.filter(F.col("cycle").isNotNull())
    groups = labelled.groupBy(*keys).agg(
        F.min("datetime").alias("first_seen"),
        F.count(F.lit(1)).alias("rows"),
        F.first("origin").alias("origin"),
        F.first("samples_per_cycle").alias("spc"),
        F.first("minutes_per_sample").alias("mps"),
    )
    kept = archive.settled_lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("kept_rows"))
    offset = ((F.col("cycle") - 1) * F.col("spc") + F.col("sample") - 1) * F.col("mps")
    start = F.col("origin") + F.make_dt_interval(F.lit(0), F.lit(0), offset.cast("int"), F.lit(0))
    out = groups.join(kept, keys, "left").withColumn("scheduled_start", start)
    delay = seconds_between(F.col("scheduled_start"), F.col("first_seen")).cast("double")
    return out.select(
        *keys,
        "scheduled_start",
        "first_seen",
        delay.alias("delay_s"),
        "rows",
        F.coalesce(F.col("kept_rows"), F.lit(0)).cast("long").alias("kept_rows"),
    )


def run_row_counts(archive: FluxArchive) -> DataFrame:
    """Rows at each stage for every processed run.

    Lines left after the blank correction are counted per timestamp, then per visit and
    run, so no set of distinct values is needed.
    """

    def per_file(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("file_id").agg(F.count(F.lit(1)).alias(name))

    visit = ["file_id", "cycle", "sample"]
    times = archive.corrected_lines.groupBy(*visit, "datetime").agg(F.count(F.lit(1)).alias("lines"), F.max(F.size("visit")).alias("gases"))
    visits = times.groupBy(*visit).agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("times"), F.max("gases").alias("gases"))
    parts = [
        archive.layouts.filter(F.col("status") == "accepted").select("file_id", "data_lines"),
        per_file(archive.datetimes.filter(F.col("datetime").isNotNull()), "timestamps"),
        per_file(archive.settled_lines, "settled"),
        visits.groupBy("file_id").agg(
            F.sum("lines").alias("after_blank"), F.sum("gases").alias("groups"), F.sum("times").alias("result_rows")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "file_id", "left")
    cols = ["data_lines", "timestamps", "settled", "after_blank", "groups", "result_rows"]
    return out.select("file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
