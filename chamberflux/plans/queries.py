"""Named jobs over an archive folder, each a function of (spark, folder).

Each function reads the archive's Parquet tables from ``folder``, builds the
plan for one result and returns it as a DataFrame with stable columns. They
are the library's entry points for scheduled jobs and reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chamberflux.operators import flux as fx
from chamberflux.operators import gases as gs
from chamberflux.operators import layout as lo
from chamberflux.operators import timeaxis as ta
from chamberflux.operators.params import MULTIPLEXED, SINGLE
from chamberflux.operators.reshape import error_bar_summary as _error_bars
from chamberflux.operators.reshape import tidy_series as _tidy
from chamberflux.plans import reports as rp
from chamberflux.plans.archive import FluxArchive, open_archive
from chamberflux.session import fresh_folder
from chamberflux.sources.readings import partition_report, write_readings
from chamberflux.sources.tables import gas_mass_pairs

LINE_KEYS = ("file_id", "line_no")
FLUX_ROW = ("file_id", "line_no", "cycle", "sample", "datetime", "gas", "flux")
CORRECTED_ROW = (*FLUX_ROW, "flux_blank_avg", "flux_corrected")


def archive(spark: SparkSession, folder: str) -> FluxArchive:
    """The processing chain over the archive tables in ``folder``."""
    return open_archive(spark, folder)


# ----------------------------------------------------------------- ingest
def detect_separators(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).separators.select("file_id", "separator", "tabs", "commas")


def detect_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).header_rows.select("file_id", "header_line_no", "first_data_line_no")


def scan_logs(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).scanned.select("file_id", "line_no", "fields")


def repeated_line_rows(spark: SparkSession, folder: str) -> DataFrame:
    return lo.repeated_line_rows(archive(spark, folder).log_lines)


def header_inventory(spark: SparkSession, folder: str) -> DataFrame:
    a = archive(spark, folder)
    return lo.header_inventory(a.header_names, a.tables.gas_headers)


def log_layouts(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).layouts


def ingest_rejections(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).rejections


# -------------------------------------------------------------- time axis
def infer_datetimes(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).datetimes


def cadence_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ta.cadence_profile(archive(spark, folder).format_stats)


def format_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return ta.format_candidates(archive(spark, folder).format_stats)


def duplicate_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return rp.duplicate_timestamps(archive(spark, folder))


def arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    return rp.arrival_lag(archive(spark, folder))


def cadence_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return rp.cadence_quantiles_approx(archive(spark, folder))


# ------------------------------------------------------------ gas columns
def select_gas_columns(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).selected_columns.select("file_id", "position", "header", "gas")


def detect_units(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).units


def canonical_gas_names(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).canonical_names


def clean_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).cleaned.select("file_id", "line_no", "gas", "raw", "value")


def to_molar_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return gs.to_molar_concentration(archive(spark, folder).cleaned)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).standardized


def publish_readings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write all standardised readings as a table under ``root``; return one row per gas and month written.

    Without ``root`` a fresh folder under the session's work folder is used.
    """
    readings = archive(spark, folder).standardized
    return partition_report(write_readings(readings, root or fresh_folder(spark, "readings")))


def numeric_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return gs.numeric_parse_failures(archive(spark, folder).cleaned)


def reading_summary(spark: SparkSession, folder: str) -> DataFrame:
    return gs.reading_summary(archive(spark, folder).standardized)


def analyser_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return rp.analyser_daily_coverage(archive(spark, folder))


# --------------------------------------------------------------- params
def effective_params(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).params


def flux_per_ppm(spark: SparkSession, folder: str) -> DataFrame:
    a = archive(spark, folder)
    return fx.flux_per_ppm(a.valid_params, gas_mass_pairs(a.tables.gas_masses))


# -------------------------------------------------------------- schedule
def label_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).labelled_lines.select("file_id", "line_no", "datetime", "cycle", "sample")


def drop_settling(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).settled_lines.select("file_id", "line_no", "datetime", "cycle", "sample")


def unpivot_gases(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).settled_readings.select(
        "file_id", "line_no", "cycle", "sample", "datetime", "gas", "concentration"
    )


def out_of_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rp.out_of_order_rows(archive(spark, folder))


def run_schedule_fit(spark: SparkSession, folder: str) -> DataFrame:
    return rp.run_schedule_fit(archive(spark, folder))


def visit_timing(spark: SparkSession, folder: str) -> DataFrame:
    return rp.visit_timing(archive(spark, folder))


# ------------------------------------------------------------------- flux
def compute_flux(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).flux_rows.select(*FLUX_ROW)


def blank_by_sample(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).statistics.filter(F.col("blank_mode") == MULTIPLEXED).select(*CORRECTED_ROW)


def blank_by_cycle(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).statistics.filter(F.col("blank_mode") == SINGLE).select(*CORRECTED_ROW)


def sample_blank_means(spark: SparkSession, folder: str) -> DataFrame:
    return rp.sample_blank_means(archive(spark, folder))


def cycle_blank_means(spark: SparkSession, folder: str) -> DataFrame:
    return rp.cycle_blank_means(archive(spark, folder))


def missing_blanks(spark: SparkSession, folder: str) -> DataFrame:
    return fx.missing_blanks(archive(spark, folder).visits)


def flux_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).statistics.select(
        *CORRECTED_ROW, "flux_corrected_avg", "flux_corrected_std", "flux_corrected_sem"
    )


def chamber_flux_table(spark: SparkSession, folder: str) -> DataFrame:
    return archive(spark, folder).visits.select(*fx.CHAMBER_COLUMNS)


def discard_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return rp.discard_sensitivity(archive(spark, folder))


def process_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Wide results of every accepted run: one row per (file_id, cycle, sample, datetime)."""
    return archive(spark, folder).results


# ---------------------------------------------------------------- reports
def site_monthly_flux(spark: SparkSession, folder: str) -> DataFrame:
    return rp.site_monthly_flux(archive(spark, folder))


def cumulative_emissions(spark: SparkSession, folder: str) -> DataFrame:
    return rp.cumulative_emissions(archive(spark, folder))


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    return rp.correction_impact(archive(spark, folder))


def analyser_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return rp.analyser_agreement(archive(spark, folder))


def top_chamber_fluxes(spark: SparkSession, folder: str) -> DataFrame:
    return rp.top_chamber_fluxes(archive(spark, folder))


def flux_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return rp.flux_quantiles_approx(archive(spark, folder))


def archive_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return rp.archive_coverage(archive(spark, folder))


def run_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rp.run_row_counts(archive(spark, folder))


def tidy_series(spark: SparkSession, folder: str) -> DataFrame:
    runs = archive(spark, folder)
    return _tidy(runs.written_results, runs.gases)


def error_bar_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _error_bars(tidy_series(spark, folder))
