"""Reports and parameter rules on small hand-made runs."""

import gzip
import math
from datetime import datetime

from pyspark.sql import functions as F

from chamberflux.functions.timeformats import minutes_between, seconds_between
from chamberflux.operators.params import effective_params
from chamberflux.operators.reshape import result_columns, tidy_series
from chamberflux.operators.schedule import drop_settling
from chamberflux.plans import reports as rp
from helpers import PARAMS_SCHEMA, make_archive, params_row
from test_worked_example import log_text


def test_sensitivity_at_own_settling_time_equals_chamber_table(spark):
    archive = make_archive(spark, {1: log_text()}, [params_row(1, 2, 2, 4, 1, 1.0, 1.0, "multiplexed", 1)])
    sweep = rp.discard_sensitivity(archive)
    own = {(r.cycle, r.sample, r.gas): r for r in sweep.filter(F.col("discard_minutes") == 1).collect()}
    table = {(r.cycle, r.sample, r.gas): r for r in archive.visits.collect()}
    assert own.keys() == table.keys()
    for k, t in table.items():
        assert own[k].rows == t.rows
        assert math.isclose(own[k].flux_corrected_avg, t.flux_corrected_avg, rel_tol=1e-12)
    rows_by_d = {}
    for r in sweep.collect():
        rows_by_d.setdefault((r.cycle, r.sample, r.gas), {})[r.discard_minutes] = r.rows
    for per_d in rows_by_d.values():
        ds = sorted(per_d)
        assert all(per_d[a] >= per_d[b] for a, b in zip(ds, ds[1:]))


def test_blank_beyond_the_samples_gives_null_corrections(spark):
    archive = make_archive(spark, {1: log_text()}, [params_row(1, 2, 2, 4, 1, 1.0, 1.0, "multiplexed", 5)])
    corrected = archive.statistics.collect()
    assert corrected and all(r.flux_blank_avg is None and r.flux_corrected is None for r in corrected)
    from chamberflux.operators.flux import missing_blanks

    reasons = {(r.cycle, r.reason) for r in missing_blanks(archive.visits).collect()}
    assert reasons == {(1, "no_blank_rows"), (2, "no_blank_rows")}


def test_effective_params_latest_version_and_validation(spark):
    early, late = datetime(2025, 1, 1), datetime(2025, 2, 1)
    rows = [
        params_row(1, 2, 2, 4, 1, 1.0, 1.0, "multiplexed", 1, early),
        params_row(1, 2, 2, 4, 1, 2.0, 1.0, "multiplexed", 1, late),
        params_row(1, 2, 2, 4, 1, 2.0, 1.0, "multiplexed", 1, late),
        params_row(2, 2, 2, 4, 1, 1.0, 0.0, "single", 1),
        params_row(3, 2, 2, 4, 1, float("nan"), 1.0, "single", 1),
        params_row(4, 2, 2, 4, 1, 1.0, 1.0, "Multiplexed", 1),
        params_row(5, 2, 2, 4, 1, 1.0, 1.0, "single ", 1),
        params_row(6, 2, 2, 4, -1, 1.0, 1.0, "single", 1),
        params_row(7, 2, 2, 4, 1, None, 1.0, "single", 1),
        params_row(8, 2, 2, 4, 0, 1.0, 1.0, "single", 9),
    ]
    got = {r.file_id: r for r in effective_params(spark.createDataFrame(rows, PARAMS_SCHEMA)).collect()}
    assert (got[1].flow_rate, got[1].versions, got[1].status) == (2.0, 2, "valid")
    assert [got[i].status for i in range(2, 8)] == ["invalid"] * 6
    assert got[8].status == "valid"


def _several_runs(spark):
    logs = {fid: log_text() for fid in (1, 2, 3)}
    params = [
        params_row(1, 2, 2, 4, 1, 1.0, 1.0, "multiplexed", 1),
        params_row(2, 2, 2, 4, 1, 0.5, 2.0, "single", 1),
        params_row(3, 2, 2, 4, 0, 3.0, 1.0, "multiplexed", 2),
    ]
    return make_archive(spark, logs, params)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _result_rows(spark, rows):
    """Wide results for gas NO; every metric holds the same value."""
    schema = "file_id bigint, cycle bigint, sample bigint, datetime timestamp_ntz, value double"
    wide = spark.createDataFrame(rows, schema)
    return wide.select("file_id", "cycle", "sample", "datetime", *(F.col("value").alias(c) for c in result_columns(["NO"])))


def test_a_gas_with_blank_values_only_is_present(spark):
    rows = _result_rows(spark, [(1, 1, 1, datetime(2025, 5, 1), None)]).withColumn("NO_flux_blank_avg", F.lit(2.0))
    assert [r.gas for r in tidy_series(rows, ["NO"]).collect()] == ["NO"]
    assert tidy_series(rows.withColumn("NO_flux_blank_avg", F.lit(None).cast("double")), ["NO"]).count() == 0


def test_times_do_not_depend_on_the_session_zone(spark):
    """The clocks in London went forward on 30 March 2025 at 01:00; a log of wall-clock times does not know that."""
    row = spark.createDataFrame([(datetime(2025, 3, 30, 0, 0), datetime(2025, 3, 30, 2, 30, 0, 500000))], "a timestamp_ntz, b timestamp_ntz")
    try:
        for zone in ("UTC", "Europe/London"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = row.select(minutes_between(F.col("a"), F.col("b")), seconds_between(F.col("a"), F.col("b")).cast("double"), minutes_between(F.col("b"), F.col("a")))
            assert tuple(got.first()) == (150, 9000.5, -150)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_very_long_settling_time_drops_the_visit(spark):
    rows = spark.createDataFrame([(1, 1, 1, datetime(2025, 5, 1), 2**31)], "file_id bigint, cycle bigint, sample bigint, datetime timestamp_ntz, discard_minutes bigint")
    assert drop_settling(rows).count() == 0


def test_top_visits_match_a_full_sort(spark):
    archive = _several_runs(spark)
    got = [(r.gas, r.rank, r.file_id, r.cycle, r.sample) for r in rp.top_chamber_fluxes(archive, k=2).collect()]
    rows = [r for r in archive.visits.collect() if r.flux_corrected_avg is not None and not math.isnan(r.flux_corrected_avg)]
    want = []
    for gas in sorted({r.gas for r in rows}):
        ranked = sorted((r for r in rows if r.gas == gas), key=lambda r: (-r.flux_corrected_avg, r.file_id, r.cycle, r.sample))
        want += [(gas, i + 1, r.file_id, r.cycle, r.sample) for i, r in enumerate(ranked[:2])]
    assert sorted(got) == sorted(want)


def test_quantiles_are_within_one_percent_of_rank(spark):
    archive = _several_runs(spark)
    values = sorted(r.flux_corrected_avg for r in archive.visits.collect() if r.flux_corrected_avg is not None)
    row = rp.flux_quantiles_approx(archive).collect()[0]
    assert row.visits == len(values)
    for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
        ranks = [i for i, x in enumerate(values) if x == v]
        exact = q * len(values)
        assert ranks and min(abs(i - exact) for i in ranks) <= max(1, 0.01 * len(values)) + 1
