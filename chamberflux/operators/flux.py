"""Flux, blank correction and per-visit statistics.

Most functions take long rows (one per line and gas) and a ``by`` tuple naming
the columns that identify a run, ``("file_id",)`` by default. Extra leading
keys (for example a parameter sweep) simply extend ``by``.

A blank mean is the same for all rows of a visit and gas. So the rows are
aggregated once per visit (``visit_fluxes``), and blanks, corrections and
statistics follow from that small table (``correct_visits``). Only results with
a row per reading join it back, to whole lines that hold an array of their fluxes
(``with_fluxes``), because there are several times fewer of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chamberflux.functions.readings import MOLAR_VOLUME, NANO, UNIT_SCALE, flux
from chamberflux.functions.sums import exact_sum, mean_of_sums, sum_beyond
from chamberflux.operators.params import MULTIPLEXED

FLUX_METRICS = (
    "flux",
    "flux_blank_avg",
    "flux_corrected",
    "flux_corrected_avg",
    "flux_corrected_std",
    "flux_corrected_sem",
)

# Columns of the chamber flux table, one row per visit and gas.
CHAMBER_COLUMNS = (
    "file_id",
    "cycle",
    "sample",
    "gas",
    "rows",
    "flux_blank_avg",
    "flux_corrected_avg",
    "flux_corrected_std",
    "flux_corrected_sem",
)


def compute_flux(readings: DataFrame, gas_masses: DataFrame) -> DataFrame:
    """flux = concentration × flow_rate / soil_surface_area × molar_mass × 1e9.

    Inner join on gas with the (fixed-size, broadcast) mass table: a gas
    without a mass vanishes. Rows must carry flow_rate and soil_surface_area.
    """
    joined = readings.join(F.broadcast(gas_masses.select("gas", "molar_mass")), "gas", "inner")
    return joined.withColumn(
        "flux", flux(F.col("concentration"), F.col("flow_rate"), F.col("soil_surface_area"), F.col("molar_mass"))
    ).drop("concentration", "molar_mass")


def with_fluxes(lines: DataFrame, masses: list[tuple[str, float]]) -> DataFrame:
    """``lines`` with fluxes, an array of gas and flux, in place of readings (see ``gases.with_readings``).

    The rule is that of ``compute_flux``; ``masses`` is the fixed-size mass catalogue.
    """
    mass = F.create_map(*(F.lit(value) for pair in masses for value in pair)).cast("map<string,double>")

    def gas_flux(reading: Column) -> Column:
        molar_mass = F.element_at(mass, reading["gas"])
        value = flux(reading["concentration"], F.col("flow_rate"), F.col("soil_surface_area"), molar_mass)
        return F.struct(reading["gas"].alias("gas"), value.alias("flux"))

    known = F.filter("readings", lambda reading: F.map_contains_key(mass, reading["gas"]))
    return lines.withColumn("fluxes", F.transform(known, gas_flux)).drop("readings")


def flux_per_ppm(valid_runs: DataFrame, masses: list[tuple[str, float]]) -> DataFrame:
    """Flux that a 1 ppm reading gives, per run and catalogue gas (a calibration check).

    ``masses`` is the fixed-size mass catalogue as (gas, molar_mass) pairs; it
    is inlined as a literal array, so every run row fans out to one row per gas.
    """
    conc = F.lit(UNIT_SCALE["ppm"]) / F.lit(MOLAR_VOLUME)
    catalogue = F.array(
        *[F.struct(F.lit(g).alias("gas"), F.lit(float(m)).alias("molar_mass")) for g, m in masses]
    )
    paired = valid_runs.select("file_id", "flow_rate", "soil_surface_area", F.inline(catalogue))
    return paired.select(
        "file_id",
        "gas",
        (conc * F.col("flow_rate") / F.col("soil_surface_area") * F.col("molar_mass") * F.lit(NANO)).alias(
            "flux_per_ppm"
        ),
    )


def _blank_key():
    # Multiplexed runs have one blank per cycle; single runs one per run. The
    # key is compared only within one run, whose mode is fixed.
    return F.when(F.col("blank_mode") == MULTIPLEXED, F.col("cycle")).otherwise(F.lit(0).cast("long"))


def _is_blank():
    return F.when(F.col("blank_mode") == MULTIPLEXED, F.col("sample") == F.col("blank_index")).otherwise(
        F.col("cycle") == F.col("blank_index")
    )


def deviation_squares(value: Column) -> Column:
    """Aggregate: sum of squared deviations from the mean of the non-null values; 0 if there are none."""
    return F.coalesce(F.var_pop(value) * F.count(value), F.lit(0.0))


def visit_fluxes(fluxes: DataFrame, by: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per visit and gas with what blanks and statistics need of its fluxes.

    Columns: by..., cycle, sample, gas, first_datetime, rows (null flux included),
    readings (non-null flux), total and beyond (their exact sums, see
    ``functions.sums``), squares (see ``deviation_squares``) and the run's
    blank_mode and blank_index.
    """
    keys, blank = [*by, "cycle", "sample", "gas"], ["blank_mode", "blank_index"]
    # A run has one blank. As keys, its columns leave only numbers to aggregate, which needs no sorting.
    sums = {
        "first_datetime": F.min("datetime"),
        "rows": F.count(F.lit(1)),
        "readings": F.count("flux"),
        "total": exact_sum(F.col("flux")),
        "beyond": sum_beyond(F.col("flux")),
        "squares": deviation_squares(F.col("flux")),
    }
    visits = fluxes.groupBy(*keys, *blank).agg(*(value.alias(name) for name, value in sums.items()))
    return visits.select(*keys, *sums, *blank)


def blank_means(visits: DataFrame, by: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Mean flux of the blank per blank group and gas, from ``visit_fluxes``.

    Columns: by..., gas, blank_key, blank_rows (rows, null flux included),
    flux_blank_avg (mean of non-null flux; NaN spreads; null if none).
    Multiplexed: the blank sample within each cycle. Single: every row of the
    blank cycle, whatever its sample, weighing equally.
    """
    blanks = visits.filter(_is_blank()).withColumn("blank_key", _blank_key())
    mean = mean_of_sums(F.sum("total"), F.sum("beyond"), F.sum("readings"))
    return blanks.groupBy(*by, "gas", "blank_key").agg(F.sum("rows").alias("blank_rows"), mean.alias("flux_blank_avg"))


def detection_limits(visits: DataFrame, by: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """How far the blank's own readings stray from its mean, per run and gas, from ``visit_fluxes``.

    Columns: by..., gas, blank_rows (finite deviations of blank fluxes from the mean that
    is subtracted) and detection_limit, three times their standard deviation. The limit
    is null for fewer than two, and for blanks that never vary, which say nothing about
    noise. Blanks whose mean isn't finite have no finite deviations.
    """
    blanks = visits.filter(_is_blank()).withColumn("blank_key", _blank_key())
    joined = blanks.join(blank_means(visits, by).drop("blank_rows"), [*by, "gas", "blank_key"])
    mean = F.col("flux_blank_avg")
    gap = mean_of_sums(F.col("total"), F.col("beyond"), F.col("readings")) - mean
    squares = F.col("squares") + F.coalesce(F.col("readings") * gap * gap, F.lit(0.0))
    finite = F.abs(mean) < float("inf")
    limits = joined.groupBy(*by, "gas").agg(
        F.coalesce(F.sum(F.when(finite, F.col("readings"))), F.lit(0)).alias("blank_rows"),
        F.sum(F.when(finite, squares)).alias("blank_squares"),
    )
    deviation = F.sqrt(F.try_divide(F.col("blank_squares"), F.col("blank_rows") - 1))
    known = (F.col("blank_rows") > 1) & (F.col("blank_squares") > 0)
    return limits.withColumn("detection_limit", F.when(known, 3 * deviation)).drop("blank_squares")


def correct_visits(visits: DataFrame, by: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Chamber visits with their blank mean and the statistics of their corrected flux; blank visits are dropped.

    Adds blank_rows, flux_blank_avg, flux_corrected_avg, flux_corrected_std and
    flux_corrected_sem to ``visit_fluxes``. A missing blank gives null corrections,
    not lost visits. Subtracting a finite blank leaves the deviation as it is; any
    other makes it NaN. The standard error divides by the root of the row count
    including null flux; mean and deviation skip nulls.
    """
    rest = visits.filter(~_is_blank()).withColumn("blank_key", _blank_key())
    joined = rest.join(blank_means(visits, by), [*by, "gas", "blank_key"], "left").drop("blank_key")
    blank, readings = F.col("flux_blank_avg"), F.col("readings")
    deviation = F.sqrt(F.try_divide(F.col("squares"), readings - 1))
    return (
        joined.withColumn("flux_corrected_avg", mean_of_sums(F.col("total"), F.col("beyond"), readings) - blank)
        .withColumn("flux_corrected_std", F.when((readings > 1) & blank.isNotNull(), deviation + (blank - blank)))
        .withColumn("flux_corrected_sem", F.col("flux_corrected_std") / F.sqrt(F.col("rows").cast("double")))
    )


def correct_lines(lines: DataFrame, corrected_visits: DataFrame) -> DataFrame:
    """Lines of chamber visits with visit, a map from each gas to its blank mean and statistics."""
    keys = ["file_id", "cycle", "sample"]
    statistics = F.struct("flux_blank_avg", "flux_corrected_avg", "flux_corrected_std", "flux_corrected_sem")
    per_visit = corrected_visits.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("gas", statistics))).alias("visit"))
    return lines.join(per_visit, keys, "inner")


def flux_statistics(corrected_lines: DataFrame) -> DataFrame:
    """One row per line and gas of ``correct_lines``, with flux_corrected and the visit's blank mean and statistics."""
    kept = [name for name in corrected_lines.columns if name not in ("fluxes", "visit")]
    rows = corrected_lines.select(*kept, "visit", F.inline("fluxes"))
    rows = rows.select(*kept, "gas", "flux", F.element_at("visit", F.col("gas")).alias("visit"))
    return rows.select(*kept, "gas", "flux", "visit.*", (F.col("flux") - F.col("visit.flux_blank_avg")).alias("flux_corrected"))


def missing_blanks(corrected_visits: DataFrame) -> DataFrame:
    """Cycles and gases whose correction is null, with why: no blank rows, or blank all null."""
    affected = corrected_visits.filter(F.col("flux_blank_avg").isNull())
    return affected.groupBy("file_id", "cycle", "gas").agg(
        F.first("blank_mode").alias("blank_mode"),
        F.sum("rows").alias("rows"),
        F.when(F.max(F.coalesce("blank_rows", F.lit(0))) == 0, F.lit("no_blank_rows"))
        .otherwise(F.lit("all_null"))
        .alias("reason"),
    )
