"""Sums and means that do not depend on the order of the rows."""

import math
import random
from dataclasses import replace
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from helpers import make_archive, params_row
from pyspark.sql import functions as F

from chamberflux.functions.sums import exact_mean
from chamberflux.operators.reshape import error_bar_summary, tidy_series
from chamberflux.plans.archive import FluxArchive
from chamberflux.plans.reports import analyser_agreement


def test_means_are_exact_in_any_order(spark):
    chance = random.Random(1)
    values = {key: [chance.uniform(-1, 1) * 10 ** chance.randint(-3, 6) for _ in range(3000)] for key in range(4)}
    rows = [(key, value) for key, own in values.items() for value in own]
    found = set()
    for parts in (1, 5, 13):
        chance.shuffle(rows)
        table = spark.createDataFrame(rows, "key int, value double").repartition(parts)
        found.add(tuple(sorted(map(tuple, table.groupBy("key").agg(exact_mean(F.col("value"))).collect()))))
    (means,) = found
    for key, mean in means:
        assert mean == pytest.approx(float(sum(map(Fraction, values[key])) / 3000), rel=1e-14)


def test_equal_values_have_equal_means(spark):
    rows = [(n, 0.1 + 0.2) for n in (1, 3, 59, 60, 61) for _ in range(n)]
    means = spark.createDataFrame(rows, "n int, value double").groupBy("n").agg(exact_mean(F.col("value")).alias("mean")).collect()
    assert {row["mean"] for row in means} == {0.1 + 0.2}


def test_values_that_no_decimal_holds(spark):
    rows = [(1, math.nan), (1, 1.0), (2, math.inf), (2, 1.0), (3, 1e300), (3, 2.0), (4, None), (5, None), (5, 4.0), (6, math.inf), (6, -math.inf)]
    means = dict(map(tuple, spark.createDataFrame(rows, "key int, value double").groupBy("key").agg(exact_mean(F.col("value"))).collect()))
    assert math.isnan(means[1]) and means[2] == math.inf and means[3] == 5e299 and means[4] is None and means[5] == 4.0 and math.isnan(means[6])


def log(values, step=60):
    """A comma-separated log of NO readings in ppm; the values are made up."""
    times = [datetime(2025, 3, 4, 5, 0) + timedelta(seconds=step * i) for i in range(len(values))]
    return ["Time,NO Conc,a,b,c", *(f"{t:%Y-%m-%d %H:%M:%S},{v},x,y,z" for t, v in zip(times, values, strict=True))]


def test_a_constant_analyser_correlates_with_nothing(spark):
    steady = log([5] * 179)  # hours of 60, 60 and 59 readings
    archive = make_archive(spark, {1: steady, 2: log([i % 7 for i in range(179)])}, [])
    files = spark.createDataFrame([(1, 1, "a", datetime(2025, 4, 1)), (2, 2, "b", datetime(2025, 4, 1))], archive.tables.log_files.schema)
    analysers = spark.createDataFrame([(i, "nox", f"N{i}", "field") for i in (1, 2)], archive.tables.analysers.schema)
    (row,) = analyser_agreement(FluxArchive(replace(archive.tables, log_files=files, analysers=analysers))).collect()
    assert (row.analyser_a, row.analyser_b, row.hours, row.correlation) == (1, 2, 3, None)


def test_visits_with_equal_readings_share_an_error_bar(spark):
    params = [params_row(1, 3, 2, 60, 0, 3.0, 0.7, "multiplexed", 1)]
    lines = log([0.1 if i // 60 % 2 == 0 else 0.7 for i in range(359)])  # the last visit is one reading short
    found = []
    for parts in (1, 4):
        tables = make_archive(spark, {1: lines}, params).tables
        archive = FluxArchive(replace(tables, log_lines=tables.log_lines.repartition(parts)))
        bars = error_bar_summary(tidy_series(archive.results, archive.gases)).collect()
        found.append([(r.sample, r.gas, r.avg, r.x) for r in bars])
    assert found[0] == found[1] and len(found[0]) == 1
    assert found[0][0][3] == pytest.approx((60 + 120 + 3 * 59) / 179)
