"""Emissions over a run, corrected parameters, and analysers side by side, on hand-made logs."""

import math
from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from chamberflux.operators.flux import correct_visits, visit_fluxes
from chamberflux.plans import reports as rp
from chamberflux.plans.archive import FluxArchive
from helpers import make_archive, params_row
from test_worked_example import K, log_text

EARLY, LATE = datetime(2025, 1, 1), datetime(2025, 2, 1)


def test_emission_is_the_area_under_the_visits(spark):
    """Chamber 2 emits 4 K at 00:05 and 3 K at 00:13: eight minutes at 3.5 K on average."""
    archive = make_archive(
        spark,
        {1: log_text(), 2: log_text()},
        [params_row(1, 2, 2, 4, 1, 1.0, 1.0, "multiplexed", 1), params_row(2, 2, 2, 4, 1, 1.0, 1.0, "single", 1)],
    )
    got = {(r.file_id, r.sample): r for r in rp.cumulative_emissions(archive).collect()}
    assert set(got) == {(1, 2), (2, 1), (2, 2)}
    row = got[1, 2]
    assert (row.visits, row.first_time, row.last_time) == (2, datetime(2025, 1, 1, 0, 5), datetime(2025, 1, 1, 0, 13))
    assert math.isclose(row.emission / K, 28, rel_tol=1e-6)
    assert got[2, 1].visits == 1 and got[2, 1].emission is None


def test_corrected_parameters_are_compared_with_the_version_before(spark):
    good = (2, 2, 4, 1, 1.0, 1.0, "multiplexed", 1)
    doubled = (2, 2, 4, 1, 2.0, 1.0, "multiplexed", 1)
    invalid = (2, 2, 4, 1, 1.0, 0.0, "multiplexed", 1)
    versions = {1: (good, doubled), 2: (invalid, good), 3: (good, invalid), 4: (good,)}
    params = [params_row(run, *v, at) for run, vs in versions.items() for v, at in zip(vs, (EARLY, LATE))]
    params += [params_row(1, *(2, 2, 4, 0, 9.0, 1.0, "single", 1), datetime(2024, 1, 1)), params_row(4, *good, EARLY)]
    archive = make_archive(spark, {run: log_text() for run in versions}, params)
    got = {(r.file_id, r.cycle, r.sample): r for r in rp.correction_impact(archive).collect()}
    assert {key: r.status for key, r in got.items()} == {
        (run, cycle, 2): status for run, status in ((1, "both"), (2, "added"), (3, "removed")) for cycle in (1, 2)
    }
    assert math.isclose(got[1, 1, 2].flux_before / K, 4, rel_tol=1e-6)
    assert math.isclose(got[1, 1, 2].flux_after / K, 8, rel_tol=1e-6)
    assert got[2, 1, 2].flux_before is None and got[3, 1, 2].flux_after is None


def test_analysers_of_a_site_are_compared_by_shared_hours(spark):
    def log(values):
        times = [f"2025-01-01 {hour:02d}:{minute:02d}:00" for hour in range(len(values)) for minute in range(0, 60, 10)]
        return ["Date & Time,NO Conc,Flow,Status", *(f"{t},{values[i // 6]},0.5,ok" for i, t in enumerate(times))]

    tables = make_archive(spark, {1: log([1, 2, 3]), 2: log([2, 6, 4, 9]), 3: log([5, 5, 5]), 4: log([7, 8, 9])}, []).tables
    files = tables.log_files.withColumn("analyser_id", F.col("file_id"))
    sites = [(1, "nox", "A", "meadow"), (2, "nox", "B", "meadow"), (3, "nox", "C", "meadow"), (4, "nox", "D", "forest")]
    analysers = spark.createDataFrame(sites, tables.analysers.schema)
    archive = FluxArchive(replace(tables, log_files=files.union(files), analysers=analysers))
    got = {(r.analyser_a, r.analyser_b): r for r in rp.analyser_agreement(archive).collect()}
    assert set(got) == {(1, 2), (1, 3), (2, 3)}
    assert all((r.site, r.gas, r.hours) == ("meadow", "NO", 3) for r in got.values())
    assert math.isclose(got[1, 2].mean_b / got[1, 2].mean_a, 2, rel_tol=1e-9)
    assert math.isclose(got[1, 2].correlation, 0.5, rel_tol=1e-9)
    assert got[1, 3].correlation is None


def test_blanks_without_a_finite_mean_spread_to_the_corrections(spark):
    schema = "file_id bigint, cycle bigint, sample bigint, gas string, datetime timestamp_ntz, flux double, blank_mode string, blank_index bigint"
    blanks = {1: math.nan, 2: math.inf, 3: None, 4: 1.0}
    rows = [(1, cycle, 1, "NO", EARLY, blank, "multiplexed", 1) for cycle, blank in blanks.items()]
    rows += [(1, cycle, 2, "NO", EARLY, flux, "multiplexed", 1) for cycle in blanks for flux in (2.0, 4.0, None)]
    got = {r.cycle: r for r in correct_visits(visit_fluxes(spark.createDataFrame(rows, schema))).collect()}
    assert math.isnan(got[1].flux_corrected_avg) and math.isnan(got[1].flux_corrected_std)
    assert got[2].flux_corrected_avg == -math.inf and math.isnan(got[2].flux_corrected_std)
    assert got[3].flux_corrected_avg is None and got[3].flux_corrected_std is None
    assert (got[4].rows, got[4].flux_corrected_avg) == (3, 2.0)
    assert math.isclose(got[4].flux_corrected_std, math.sqrt(2)) and math.isclose(got[4].flux_corrected_sem, math.sqrt(2 / 3))
