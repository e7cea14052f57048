"""The whole processing chain over an archive of logs, stage by stage.

``FluxArchive`` wires the operators into one lazily built plan. Each property
is one stage, built once per instance, so reports that share a stage share its
plan (and Spark reuses the shuffles within a query).

::

    log_lines ─ separators ─ header rows ─ scan ─ time formats ─ datetimes
                                            └─ gas columns ─ units ─ names ─ cells ─ standardized
    run_params ─ effective params ─ runs (+ origin)
    standardized × runs ─ labels ─ settling ─ flux ─ blank ─ statistics ─ results (wide)

Rejected files drop out at the first stage that fails; ``layouts`` lists
every file with its status.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chamberflux.functions import text, timeformats
from chamberflux.functions.readings import molar_concentration, parse_reading
from chamberflux.operators import flux as fx
from chamberflux.operators import gases as gs
from chamberflux.operators import layout as lo
from chamberflux.operators import ordered
from chamberflux.operators import schedule as sc
from chamberflux.operators import timeaxis as ta
from chamberflux.operators.ordered import DEFAULT_CHUNK_ROWS
from chamberflux.operators.params import PARAM_COLUMNS, effective_params
from chamberflux.operators.reshape import first_lines, widen_lines
from chamberflux.session import Workspace
from chamberflux.sources.layers import SharedLayers
from chamberflux.sources.tables import LogArchive, gas_mass_pairs, read_archive, table_path

# Rejection reasons, in the order they are tested.
REJECTION_REASONS = (
    "no_lines",
    "separator",
    "header",
    "time_format",
    "unit",
    "duplicate_gas",
    "params_missing",
    "params_invalid",
)
ACCEPTED = "accepted"


class FluxArchive:
    """All stages of the flux job over one archive.

    Per-file decision tables (separator, header, time-format statistics, gas
    columns, parameters, run origins, visit starts) are small: a few rows per
    file or visit. They are written once to a fresh folder under the session's
    checkpoint folder and read back, which cuts their lineage out of every
    downstream plan and gives the planner their real size when it chooses a
    join strategy. The per-line layers that several later stages read — the
    distinct lines with their facts, the parsed data lines and, for results with
    a row per reading, the settled lines with their fluxes — are written once as well, so no
    consumer repeats their shuffles. Everything else stays lazy.

    What depends on the log lines alone is also shared between jobs if ``layers`` is
    given, which must stand for the files that ``tables.log_lines`` reads in full.
    """

    def __init__(
        self, tables: LogArchive, chunk_rows: int = DEFAULT_CHUNK_ROWS, layers: SharedLayers | None = None
    ):
        self.tables = tables
        self.chunk_rows = chunk_rows
        self.layers = layers
        self.work = Workspace(tables.log_lines.sparkSession)

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        return self.work.stage(df, name)

    def _layer(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table that depends on the log lines alone: an earlier job's, or else built and written now."""
        layer = self.layers.find(name) if self.layers else None
        if layer is None:
            layer = self._stage(build(), name)
            if self.layers:
                self.layers.publish(self.work)
        return layer

    def close(self) -> None:
        """Delete the intermediate tables that are not shared; results that were not written by then can no longer be read."""
        self.work.close()

    # ------------------------------------------------------------------ ingest
    @cached_property
    def log_lines(self) -> DataFrame:
        return self.tables.log_lines.select("file_id", "line_no", "line")

    @cached_property
    def line_facts(self) -> DataFrame:
        """Every distinct line of files with a separator, and whether it is a data line (written once).

        Deduplicating first spreads the raw text over the cluster, so the
        per-line text work runs in parallel however the input files are laid
        out; later stages read these distinct lines instead of the raw table.
        """
        return self._layer("line_facts", lambda: lo.line_facts(lo.distinct_lines(self.log_lines, self.chunk_rows), self.separators))

    @cached_property
    def separators(self) -> DataFrame:
        """The separator of every file, from counts per line; no text is written for it."""

        def detect() -> DataFrame:
            counts = self._stage(lo.separator_counts(self.log_lines), "separator_counts")
            return lo.detect_separators(counts, self.log_lines, self.chunk_rows)

        return self._layer("separators", detect)

    @cached_property
    def header_rows(self) -> DataFrame:
        return self._layer("header_rows", lambda: lo.detect_header_rows(self.line_facts))

    @cached_property
    def file_layouts(self) -> DataFrame:
        return self._layer("file_layouts", lambda: lo.file_layouts(self.separators, self.header_rows))

    @cached_property
    def scanned(self) -> DataFrame:
        """Data lines split into fields, with the time field parsed under every format (written once)."""

        def scan() -> DataFrame:
            lines = self.line_facts.select("file_id", "line_no", "line")
            return ta.with_time_fields(lo.scan_logs(lines, self.file_layouts, deduplicate=False))

        return self._layer("scanned", scan)

    @cached_property
    def header_names(self) -> DataFrame:
        return lo.header_names(self.line_facts.select("file_id", "line_no", "line"), self.file_layouts)

    # --------------------------------------------------------------- time axis
    @cached_property
    def time_candidates(self) -> DataFrame:
        return ta.time_candidates(self.scanned, self.chunk_rows)

    @cached_property
    def format_stats(self) -> DataFrame:
        return self._layer("format_stats", lambda: ta.format_stats(self.time_candidates))

    @cached_property
    def chosen_formats(self) -> DataFrame:
        return ta.chosen_formats(self.format_stats)

    @cached_property
    def datetimes(self) -> DataFrame:
        """infer_datetimes: (file_id, line_no, datetime) of files with a qualifying format."""
        return ta.infer_datetimes(self.scanned, self.chosen_formats)

    # ------------------------------------------------------------- gas columns
    @cached_property
    def selected_columns(self) -> DataFrame:
        return self._stage(gs.select_gas_columns(self.header_names, self.tables.gas_headers), "gas_columns")

    @cached_property
    def units(self) -> DataFrame:
        return gs.detect_units(self.selected_columns)

    @cached_property
    def canonical_names(self) -> DataFrame:
        return gs.canonical_gas_names(self.selected_columns, self.units)

    @cached_property
    def ingest_plans(self) -> DataFrame:
        """Files that pass every ingest check: (file_id, format_rank, columns)."""
        ok = (
            self.chosen_formats.join(gs.unit_failures(self.units), "file_id", "left_anti")
            .join(gs.clash_failures(self.canonical_names), "file_id", "left_anti")
        )
        plans = ok.join(gs.gas_column_lists(self.canonical_names), "file_id", "left").withColumn(
            "columns", F.coalesce(F.col("columns"), F.array().cast("array<struct<position:bigint,gas:string,unit:string>>"))
        )
        return self._stage(plans, "ingest_plans")

    @cached_property
    def reading_lines(self) -> DataFrame:
        """Data lines of accepted-so-far files with their fields and gas columns: file_id, line_no, datetime, fields, columns.

        Whatever concerns whole lines, such as labels and settling, is done on these
        before ``gs.line_cells`` turns them into a row per gas.
        """
        joined = self.scanned.join(self.ingest_plans, "file_id", "inner")
        return joined.select("file_id", "line_no", ta.chosen_time().alias("datetime"), "fields", "columns")

    @cached_property
    def gas_cells(self) -> DataFrame:
        """Cells of accepted-so-far files: file_id, line_no, datetime, gas, unit, raw."""
        return gs.line_cells(self.reading_lines)

    @cached_property
    def cleaned(self) -> DataFrame:
        return self.gas_cells.withColumn("value", parse_reading(F.col("raw")))

    @cached_property
    def standardized(self) -> DataFrame:
        """standardize: (file_id, line_no, datetime, gas, concentration) in mol/L."""
        return self.cleaned.select(
            "file_id", "line_no", "datetime", "gas", molar_concentration(F.col("value"), F.col("unit")).alias("concentration")
        )

    # --------------------------------------------------------------- params
    @cached_property
    def params(self) -> DataFrame:
        return self._stage(effective_params(self.tables.run_params), "params")

    @cached_property
    def valid_params(self) -> DataFrame:
        return self.params.filter(F.col("status") == "valid").select("file_id", *PARAM_COLUMNS)

    @cached_property
    def runs(self) -> DataFrame:
        """Per valid run with a parsed time axis: origin and parameters."""
        return self._stage(sc.origins(self.datetimes).join(self.valid_params, "file_id", "inner"), "runs")

    # -------------------------------------------------------------- schedule
    @cached_property
    def labelled_lines(self) -> DataFrame:
        """label_cycles over data lines, with elapsed_minutes and parameters."""
        return sc.label_cycles(self.datetimes, self.runs)

    @cached_property
    def settled_lines(self) -> DataFrame:
        return sc.drop_settling(self.labelled_lines, starts=self.visit_starts)

    @cached_property
    def line_readings(self) -> DataFrame:
        """Settled data lines with an array of their readings and the run parameters.

        Cells are parsed before visit starts are joined, so no text takes part in that join.
        """
        labelled = sc.label_cycles(self.reading_lines, self.runs)
        return sc.drop_settling(gs.with_readings(labelled), starts=self.visit_starts)

    @cached_property
    def settled_readings(self) -> DataFrame:
        """unpivot_gases: settled long readings with run parameters attached."""
        return gs.gas_rows(self.line_readings)

    @cached_property
    def visit_starts(self) -> DataFrame:
        """Earliest datetime of every visit (written once; one row per visit).

        Its size is known to the planner once written, so joining it to the
        readings is a broadcast while it is small and a sort-merge join when
        it is not.
        """
        return self._stage(sc.visit_starts(self.labelled_lines), "visit_starts")

    # ------------------------------------------------------------------ flux
    @cached_property
    def flux_rows(self) -> DataFrame:
        """compute_flux rows with their run parameters."""
        return fx.compute_flux(self.settled_readings, self.tables.gas_masses)

    @cached_property
    def visits(self) -> DataFrame:
        """Chamber visits per gas with blank mean and corrected statistics (aggregated and written once)."""
        return fx.correct_visits(self.visit_fluxes)

    @cached_property
    def visit_fluxes(self) -> DataFrame:
        """One row per visit and gas, blanks included, with the sums of its fluxes (written once)."""
        return self._stage(fx.visit_fluxes(self.flux_rows), "visit_fluxes")

    @cached_property
    def statistics(self) -> DataFrame:
        """flux_statistics: flux rows of chamber visits with their correction and statistics."""
        return fx.flux_statistics(self.corrected_lines)

    @cached_property
    def corrected_lines(self) -> DataFrame:
        """Settled lines of chamber visits with their fluxes and their visit's correction and statistics."""
        return fx.correct_lines(self.line_fluxes, self.line_visits)

    @cached_property
    def line_fluxes(self) -> DataFrame:
        """Settled lines with an array of their fluxes; they feed both visits and results, so they are written once."""
        lines = fx.with_fluxes(self.line_readings, self.masses)
        return self._stage(lines.select("file_id", "line_no", "datetime", "cycle", "sample", "blank_mode", "blank_index", "fluxes"), "line_fluxes")

    @cached_property
    def line_visits(self) -> DataFrame:
        """``visits``, from the written lines."""
        return fx.correct_visits(self._stage(fx.visit_fluxes(gs.gas_rows(self.line_fluxes, "fluxes")), "visit_fluxes"))

    @cached_property
    def masses(self) -> list[tuple[str, float]]:
        """The mass catalogue, by gas name."""
        return gas_mass_pairs(self.tables.gas_masses)

    @cached_property
    def gases(self) -> list[str]:
        """The job's gas list: every gas of the mass catalogue, by name."""
        return [g for g, _ in self.masses]

    @cached_property
    def results(self) -> DataFrame:
        """process_runs: wide results per (file_id, cycle, sample, datetime).

        Repeated timestamps are settled before statistics are joined, so only narrow lines are sorted.
        """
        return widen_lines(fx.correct_lines(first_lines(self.line_fluxes), self.line_visits), self.gases)

    @cached_property
    def written_results(self) -> DataFrame:
        """``results``, written once for steps that read them more than once."""
        return self._stage(self.results, "results")

    # ---------------------------------------------------------------- status
    @cached_property
    def all_files(self) -> DataFrame:
        listed = self.tables.log_files.select("file_id")
        logged = self.separators.select("file_id")
        return listed.union(logged).distinct()

    @cached_property
    def layouts(self) -> DataFrame:
        """log_layouts: one row per file with what each stage found and its status."""
        data_lines = self.scanned.groupBy("file_id").agg(F.count(F.lit(1)).alias("data_lines"))
        gases = self.canonical_names.groupBy("file_id").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("position", "gas"))), lambda s: s["gas"]).alias("gases")
        )
        unit_bad = gs.unit_failures(self.units).withColumn("unit_bad", F.lit(True))
        clash_bad = gs.clash_failures(self.canonical_names).withColumn("clash_bad", F.lit(True))
        logged = self.separators.select("file_id").withColumn("has_lines", F.lit(True))
        params = self.params.select("file_id", "status")
        t = (
            self.all_files.join(logged, "file_id", "left")
            .join(self.separators.select("file_id", "separator"), "file_id", "left")
            .join(self.header_rows.select("file_id", "header_line_no"), "file_id", "left")
            .join(self.chosen_formats, "file_id", "left")
            .join(data_lines, "file_id", "left")
            .join(gases, "file_id", "left")
            .join(unit_bad, "file_id", "left")
            .join(clash_bad, "file_id", "left")
            .join(params, "file_id", "left")
        )
        reason = (
            F.when(F.col("has_lines").isNull(), "no_lines")
            .when(F.col("separator").isNull(), "separator")
            .when(F.col("header_line_no").isNull(), "header")
            .when(F.col("format_rank").isNull(), "time_format")
            .when(F.col("unit_bad").isNotNull(), "unit")
            .when(F.col("clash_bad").isNotNull(), "duplicate_gas")
            .when(F.col("status").isNull(), "params_missing")
            .when(F.col("status") != "valid", "params_invalid")
        )
        reached_names = F.col("header_line_no").isNotNull() & F.col("unit_bad").isNull()
        return t.select(
            "file_id",
            "separator",
            "header_line_no",
            "format_rank",
            F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
            F.when(reached_names, F.coalesce(F.col("gases"), F.array().cast("array<string>"))).alias("gases"),
            F.coalesce(reason, F.lit(ACCEPTED)).alias("status"),
        )

    @cached_property
    def rejections(self) -> DataFrame:
        """ingest_rejections: (file_id, reason) for every file that is not processed."""
        return self.layouts.filter(F.col("status") != ACCEPTED).select("file_id", F.col("status").alias("reason"))

    @cached_property
    def accepted_files(self) -> DataFrame:
        return self.layouts.filter(F.col("status") == ACCEPTED).select("file_id")


def open_archive(spark: SparkSession, folder: str) -> FluxArchive:
    """The chain over the archive tables in ``folder``, sharing parsed lines with other jobs over the same files."""
    rules = "".join(inspect.getsource(module) for module in (lo, ta, ordered, text, timeformats))
    layers = SharedLayers(spark, table_path(folder, "log_lines"), rules)
    return FluxArchive(read_archive(spark, folder), layers=layers)


def chamber_table_from_readings(readings: DataFrame, params: DataFrame, gas_masses: DataFrame) -> DataFrame:
    """Chamber flux table from standardised readings and effective parameters.

    ``readings`` holds (file_id, line_no, datetime, gas, concentration);
    copies of a row count once. ``params`` is the effective-parameter table.
    This is the same chain as ``FluxArchive`` from labelling on, for inputs
    that already arrive standardised (for example from a stream).
    """
    readings = readings.select("file_id", "line_no", "datetime", "gas", "concentration").distinct()
    lines = readings.select("file_id", "line_no", "datetime").distinct()
    valid = params.filter(F.col("status") == "valid").select("file_id", *PARAM_COLUMNS)
    runs = sc.origins(lines).join(valid, "file_id", "inner")
    starts = sc.visit_starts(sc.label_cycles(lines, runs))
    settled = sc.drop_settling(sc.label_cycles(readings, runs), starts=starts)
    return fx.correct_visits(fx.visit_fluxes(fx.compute_flux(settled, gas_masses))).select(*fx.CHAMBER_COLUMNS)
