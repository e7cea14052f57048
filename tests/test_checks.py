"""Detection limits, drift, schedules, double uploads and published readings, on hand-made logs and against plain Python."""

import math
import random
from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from statistics import mean

import pytest
from chamberflux.plans import queries
from chamberflux.sources.readings import read_readings, write_readings

START = datetime(2025, 1, 1)


def log(values, start=START, header="Date & Time,NO Conc,Flow,Status"):
    """A log with one NO reading a minute."""
    return [header, *(f"{start + timedelta(minutes=i):%Y-%m-%d %H:%M:%S},{'' if v is None else v},0.5,ok" for i, v in enumerate(values))]


# The blank's readings about the mean that is subtracted: per cycle 1, 2, 3 and 2, 2, 2, 6 (overrun), or all of cycle 1.
SCATTER = {"multiplexed": [-1, 0, 1, -1, -1, -1, 3], "single": [v - 3.6 for v in (1, 2, 3, 5, 7)]}


def best_schedule(values, candidates, own):
    """The scores spelled out for one gas with a reading a minute."""
    scores = {}
    for samples, minutes in candidates:
        chambers = defaultdict(list)
        for m, v in enumerate(values):
            chambers[min(m % (samples * minutes) // minutes + 1, samples)].append(v)
        within = sum(sum((v - mean(c)) ** 2 for v in c) for c in chambers.values())
        share = max(within / sum((v - mean(values)) ** 2 for v in values), 1e-9)
        scores[samples, minutes] = len(values) * math.log(share) + len(chambers) * math.log(len(values))
    ties = [c for c, score in scores.items() if score <= min(scores.values()) + 0.001]
    return min(ties, key=lambda c: (c != own, c))


def test_published_readings_read_back_unchanged_and_are_replaced(spark, data_dir, tmp_path):
    readings = queries.standardize(spark, str(data_dir / "odd"))
    root = str(tmp_path / "readings")
    assert read_readings(spark, root).count() == 0
    published = write_readings(readings, root)
    back = published.drop("month")
    assert back.dtypes == readings.dtypes
    assert back.exceptAll(readings).count() == 0 and readings.exceptAll(back).count() == 0
    files = len(list((tmp_path / "readings").rglob("*.parquet")))
    assert files <= published.select("gas", "month").distinct().count() + readings.rdd.getNumPartitions() + 4

    values = [("NO", datetime(2025, 1, 31, 23, 59, 59, 999999), math.nan), ("NO", None, math.inf), ("NO2", None, None)]
    few = spark.createDataFrame([(1, i, at, gas, c) for i, (gas, at, c) in enumerate(values)], readings.schema)
    write_readings(few, root)
    rows = sorted(read_readings(spark, root).collect(), key=lambda r: r.line_no)
    assert [(r.gas, r.datetime, r.month) for r in rows] == [("NO", values[0][1], "2025-01"), ("NO", None, None), ("NO2", None, None)]
    assert math.isnan(rows[0].concentration) and rows[1].concentration == math.inf and rows[2].concentration is None
