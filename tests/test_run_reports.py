"""Coverage, timing and quality reports, with values worked out by hand for small made-up logs."""

import math
from datetime import date, datetime

import pytest

from chamberflux.functions.readings import MOLAR_VOLUME
from chamberflux.operators import gases as gs
from chamberflux.operators import layout as lo
from chamberflux.operators import timeaxis as ta
from chamberflux.operators.flux import FLUX_METRICS
from chamberflux.operators.reshape import error_bar_summary, pivot_results
from chamberflux.plans import reports as rp
from helpers import make_archive, params_row
from test_worked_example import K, log_text

# Two cycles of two chambers, four minutes each. Chamber 2 starts late and its lines are out of order; one line
# has no time, the run goes on after its schedule, and the clock finally steps back to before the start.
LINES = [
    ("2025-01-01 00:00:00", "1"),
    ("2025-01-01 00:01:00", " 2 "),
    ("2025-01-01 00:02:00", "3"),
    ("2025-01-01 00:06:00", "ERR"),
    ("2025-01-01 00:05:30", ""),
    ("2025-01-01 00:07:00", "4"),
    ("2025-01-01 00:07:00", "5"),
    ("", "6"),
    ("2025-01-01 00:06:30", "NaN"),
    ("2025-01-01 00:08:00", "inf"),
    ("2025-01-01 00:17:00", "1.5d"),
    ("2024-12-31 23:59:00", "7"),
]


def at(minute, second=0):
    return datetime(2025, 1, 1, 0, minute, second)


BEFORE = datetime(2024, 12, 31, 23, 59)


@pytest.fixture(scope="module")
def archive(spark):
    log = ["Date & Time, NO Conc,Flow,flow,", *(f"{time},{cell},0.5,ok," for time, cell in LINES)]
    return make_archive(spark, {1: log, 2: ["cut off"]}, [params_row(1, 2, 2, 4, 1, 1.0, 1.0, "multiplexed", 1)])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_visit_timing(archive):
    assert rows(rp.visit_timing(archive)) == [
        (1, 0, 2, datetime(2024, 12, 31, 23, 56), BEFORE, 180.0, 1, 0),
        (1, 1, 1, at(0), at(0), 0.0, 3, 2),
        (1, 1, 2, at(4), at(5, 30), 90.0, 5, 3),
        (1, 2, 1, at(8), at(8), 0.0, 2, 1),
    ]


def test_schedule_fit(archive):
    assert rows(rp.run_schedule_fit(archive)) == [(1, 16, 17, 11, 1, 1)]


def test_out_of_order_lines(archive):
    """A line without a time is passed over: line 9 is compared with line 7."""
    assert rows(rp.out_of_order_rows(archive)) == [
        (1, 12, BEFORE, at(17), 0),
        (1, 5, at(5, 30), at(6), 1),
        (1, 9, at(6, 30), at(7), 1),
    ]


def test_repeated_timestamps(archive):
    assert rows(rp.duplicate_timestamps(archive)) == [(1, at(7), 2, 6)]


def test_row_counts_by_stage(archive):
    assert rows(rp.run_row_counts(archive)) == [(1, 12, 11, 6, 3, 1, 2)]


def test_coverage_by_site_and_by_day(archive):
    assert rows(rp.archive_coverage(archive)) == [("test-site", "nox", "2025-01", 2, 1, 12)]
    assert rows(rp.analyser_daily_coverage(archive)) == [(1, date(2024, 12, 31), 1, 1, 1), (1, date(2025, 1, 1), 1, 10, 8)]


def test_arrival_after_the_last_reading(archive):
    assert rows(rp.arrival_lag(archive)) == [(1, at(17), datetime(2025, 1, 2), 85380.0)]


def test_cadence(archive):
    """The gaps are 60, 60, 240, -30, 90, 0, 90, 540 and -1080 seconds; those beside the missing time do not count."""
    assert rows(ta.cadence_profile(archive.format_stats)) == [(1, 3, 12, -1080.0, 540.0, 1620.0, True)]
    assert rows(rp.cadence_quantiles_approx(archive)) == [("nox", 9, 60.0, 540.0, 540.0)]


def test_cells_and_readings(archive):
    assert rows(gs.numeric_parse_failures(archive.cleaned)) == [(1, "NO", 12, 1, 2, 1, 1)]
    (row,) = gs.reading_summary(archive.standardized).collect()
    assert tuple(row)[:6] == (1, "NO", 12, 3, BEFORE, at(17))
    assert [round(x * 1e6 * MOLAR_VOLUME, 9) for x in tuple(row)[6:]] == [1, 7, 4]


def test_headers_keep_their_case(archive):
    found = lo.header_inventory(archive.header_names, archive.tables.gas_headers)
    assert rows(found) == [("Flow", 1, None), ("NO Conc", 1, "NO"), ("flow", 1, None)]


def test_blank_means(spark, archive):
    """Cycle 2 has one settled blank line, whose reading is no number."""
    got = {r.cycle: r for r in rp.sample_blank_means(archive).collect()}
    assert {cycle: r.blank_rows for cycle, r in got.items()} == {1: 2, 2: 1}
    assert math.isclose(got[1].flux_blank_avg / K, 2.5, rel_tol=1e-6) and got[2].flux_blank_avg is None
    single = make_archive(spark, {1: log_text()}, [params_row(1, 2, 2, 4, 1, 1.0, 1.0, "single", 1)])
    (row,) = rp.cycle_blank_means(single).collect()
    assert (row.gas, row.blank_rows) == ("NO", 6) and math.isclose(row.flux_blank_avg / K, 3.6, rel_tol=1e-6)


def padded(times, header="NO Conc"):
    return [f"Time,{header}" + "," * 60, *(f"{time},1" for time in times)]


def test_time_format_is_chosen_by_the_gaps(spark):
    logs = {
        1: padded(["01/02/2025 23:58", "01/02/2025 23:59", "02/02/2025 00:00"]),
        2: padded(["01/02/2025 23:58", "01/02/2025 23:59", "01/03/2025 00:00"]),
        3: padded(["01/02/2025 10:00", "01/02/2025 10:01", "01/02/2025 10:02"]),
        4: padded(["2025-01-01 00:00:00", "2025-01-01 00:01:00", "2025-01-01 01:01:59"]),
        5: padded(["2025-01-01 00:00:00", "2025-01-01 00:01:00", "2025-01-01 01:02:00"]),
    }
    got = ta.format_candidates(make_archive(spark, logs, []).format_stats).collect()
    assert len(got) == 25
    assert {(r.file_id, r.format_rank) for r in got if r.chosen} == {(1, 1), (2, 2), (3, 1), (4, 3)}
    assert {(r.file_id, r.format_rank): r.spread_s for r in got if r.parses_all and r.file_id > 2} == {
        (3, 1): 0.0, (3, 2): 0.0, (4, 3): 3599.0, (5, 3): 3600.0
    }


def test_two_columns_of_one_gas_reject_the_file(spark):
    log = padded(["2025-01-01 00:00:00", "2025-01-01 00:01:00"], "NO Conc,NO2 (ppb),Nitrogen Dioxide / ppm (cal)")
    archive = make_archive(spark, {1: log}, [params_row(1, 1, 1, 60, 0, 1.0, 1.0, "single", 1)])
    assert rows(archive.canonical_names.select("position", "name", "clash")) == [
        (1, "NO_ppm", False), (2, "NO2_ppb", True), (3, "NO2_ppm", True)
    ]
    assert rows(archive.rejections) == [(1, "duplicate_gas")]


def test_a_repeated_timestamp_keeps_its_first_line_even_if_null(spark):
    metrics = ", ".join(f"{m} double" for m in FLUX_METRICS)
    schema = f"file_id bigint, cycle bigint, sample bigint, datetime timestamp_ntz, gas string, line_no bigint, {metrics}"
    lines = [("NO", 5, 2.0), ("NO", 4, None), ("CO", 6, 3.0), ("CO", 7, 4.0)]
    stats = spark.createDataFrame([(1, 1, 2, at(7), gas, line, *[value] * len(FLUX_METRICS)) for gas, line, value in lines], schema)
    (row,) = pivot_results(stats, ["NO", "CO"]).collect()
    assert row.NO_flux is None and row.CO_flux == 3.0


def test_cycles_with_equal_means_share_an_error_bar(spark):
    schema = "file_id bigint, sample bigint, cycle bigint, gas string, raw double, avg double, sem double"
    series = [(1, 2, cycle, "NO", 0.0, mean, sem) for cycle, mean, sem in ((1, 4.0, 1.0), (3, 4.0, 3.0), (3, 4.0, 3.0), (3, 4.0, 1.0), (5, 6.0, 1.0), (6, None, 1.0))]
    assert rows(error_bar_summary(spark.createDataFrame(series, schema))) == [
        (1, 2, "NO", 4.0, 2.5, 4.0, 2.0), (1, 2, "NO", 6.0, 5.0, 6.0, 1.0)
    ]
