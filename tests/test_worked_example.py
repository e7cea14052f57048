"""End-to-end check on a hand-computed run: one gas, 2 cycles × 2 samples × 4 minutes."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import make_archive, params_row

# Flux of 1 ppm of a nitrogen gas at flow 1 L/min over 1 m², in ng·m⁻²·min⁻¹.
K = 572.5124005

# Minute-by-minute readings; each visit's first reading settles away, the
# null counts in the standard error, and minute 16 overruns into cycle 2.
READINGS = [9, 1, 2, 3, 9, 5, 7, None, 9, 2, 2, 2, 9, 4, 6, 8, 6]


def log_text():
    rows = ["Date & Time,NO Conc,Flow,Status"]
    for minute, value in enumerate(READINGS):
        cell = "" if value is None else f"{value}"
        rows.append(f"2025-01-01 00:{minute:02d}:00,{cell},0.5,ok")
    return rows


@pytest.mark.parametrize(
    "mode,expected",
    [
        ("multiplexed", {(1, 2): (3, 2.0, 4.0, 1.414214, 0.816497), (2, 2): (3, 3.0, 3.0, 2.0, 1.154701)}),
        ("single", {(2, 1): (4, 3.6, -0.6, 2.0, 1.0), (2, 2): (3, 3.6, 2.4, 2.0, 1.154701)}),
    ],
)
def test_chamber_table_matches_hand_computation(spark, mode, expected):
    archive = make_archive(spark, {1: log_text()}, [params_row(1, 2, 2, 4, 1, 1.0, 1.0, mode, 1)])
    rows = archive.visits.filter(F.col("gas") == "NO").collect()
    got = {(r.cycle, r.sample): r for r in rows}
    assert set(got) == set(expected)
    for key, (n, blank, mean, std, sem) in expected.items():
        r = got[key]
        assert r.rows == n
        assert math.isclose(r.flux_blank_avg / K, blank, rel_tol=1e-6)
        assert math.isclose(r.flux_corrected_avg / K, mean, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r.flux_corrected_std / K, std, rel_tol=1e-5)
        assert math.isclose(r.flux_corrected_sem / K, sem, rel_tol=1e-5)


def test_doubling_flow_doubles_every_flux(spark):
    base = make_archive(spark, {1: log_text()}, [params_row(1, 2, 2, 4, 1, 1.0, 1.0, "multiplexed", 1)])
    double = make_archive(spark, {1: log_text()}, [params_row(1, 2, 2, 4, 1, 2.0, 1.0, "multiplexed", 1)])
    a = {(r.cycle, r.sample): r.flux_corrected_avg for r in base.visits.collect()}
    b = {(r.cycle, r.sample): r.flux_corrected_avg for r in double.visits.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert math.isclose(b[k], 2 * a[k], rel_tol=1e-12)


def test_wide_results_and_summaries(spark):
    archive = make_archive(spark, {1: log_text()}, [params_row(1, 2, 2, 4, 1, 1.0, 1.0, "multiplexed", 1)])
    results = archive.results
    assert results.columns[:4] == ["file_id", "cycle", "sample", "datetime"]
    assert "NO_flux_corrected_sem" in results.columns
    assert results.count() == 6
    from chamberflux.operators.reshape import error_bar_summary, tidy_series

    tidy = tidy_series(results, archive.gases)
    assert {r.gas for r in tidy.collect()} == {"NO"}
    bars = {(r.sample, round(r.avg / K, 6)): r for r in error_bar_summary(tidy).collect()}
    assert bars[(2, 4.0)].x == 1.0 and bars[(2, 3.0)].x == 2.0


def test_plans_stay_in_the_jvm_and_never_pair_rows(spark):
    archive = make_archive(spark, {1: log_text()}, [params_row(1, 2, 2, 4, 1, 1.0, 1.0, "multiplexed", 1)])
    for df in (archive.results, archive.visits, archive.time_candidates):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        windows = [line for line in plan.splitlines() if "Window [" in line]
        assert all("file_id" in line for line in windows)
