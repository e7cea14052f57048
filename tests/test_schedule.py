"""Cycle and sample labels, and settling-time removal."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from chamberflux.operators.schedule import drop_settling, label_cycles

START = datetime(2025, 1, 1, 12, 0, 0)


def runs(spark, cycles, samples, minutes, discard=0, origin=START):
    return spark.createDataFrame(
        [(1, origin, cycles, samples, minutes, discard)],
        "file_id bigint, origin timestamp_ntz, total_cycles bigint, samples_per_cycle bigint, "
        "minutes_per_sample bigint, discard_minutes bigint",
    )


def rows(spark, times):
    return spark.createDataFrame(
        [(1, i, t) for i, t in enumerate(times)], "file_id bigint, line_no bigint, datetime timestamp_ntz"
    )


def test_labels_every_30_seconds(spark):
    times = [START + timedelta(seconds=30 * i) for i in range(12)]
    out = label_cycles(rows(spark, times), runs(spark, 3, 2, 1)).orderBy("line_no").collect()
    assert [r.cycle for r in out] == [1, 1, 1, 1, 2, 2, 2, 2, 3, 3, 3, 3]
    assert [r.sample for r in out] == [1, 1, 2, 2] * 3


def test_early_overrun_and_null_rows(spark):
    times = [
        START - timedelta(seconds=90),  # 90 s before the origin: -1 minute, cycle 0
        START + timedelta(minutes=7),  # one full cycle past 3 cycles of 2 minutes... overruns
        None,
    ]
    out = label_cycles(rows(spark, times), runs(spark, 3, 2, 1)).orderBy("line_no").collect()
    assert (out[0].elapsed_minutes, out[0].cycle, out[0].sample) == (-1, 0, 2)
    assert (out[1].cycle, out[1].sample) == (3, 2)
    assert (out[2].cycle, out[2].sample) == (None, None)


def test_drop_settling_keeps_boundary_rows(spark):
    times = [START + timedelta(seconds=30 * i) for i in range(16)]
    labelled = label_cycles(rows(spark, times), runs(spark, 2, 2, 2, discard=1))
    kept = drop_settling(labelled).orderBy("line_no").select("line_no").collect()
    assert [r.line_no for r in kept] == [2, 3, 6, 7, 10, 11, 14, 15]


def test_late_visit_is_measured_from_first_observed_row(spark):
    times = [START + timedelta(minutes=1), START + timedelta(minutes=1, seconds=30), START + timedelta(minutes=2)]
    labelled = label_cycles(rows(spark, times), runs(spark, 1, 1, 10, discard=1))
    kept = [r.line_no for r in drop_settling(labelled).collect()]
    assert kept == [2]
    assert labelled.filter(F.col("cycle") == 1).count() == 3
