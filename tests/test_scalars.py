"""Column functions: time formats, numeric cells and units."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chamberflux.functions.readings import MOLAR_VOLUME, detect_unit, molar_concentration, parse_reading
from chamberflux.functions.timeformats import with_time_candidates


def candidates(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    row = with_time_candidates(df, "t", "c").collect()[0]
    return [row[f"c{k}"] for k in range(1, 6)]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("04/03/2025 13:05", [datetime(2025, 3, 4, 13, 5), datetime(2025, 4, 3, 13, 5), None, None, None]),
        ("1/2/2025 9:05", [datetime(2025, 2, 1, 9, 5), datetime(2025, 1, 2, 9, 5), None, None, None]),
        ("25/12/2025 23:59", [datetime(2025, 12, 25, 23, 59), None, None, None, None]),
        ("2025-03-30 01:30:00", [None, None, datetime(2025, 3, 30, 1, 30), None, None]),
        ("2025/1/9 2:59:00", [None, None, None, datetime(2025, 1, 9, 2, 59), None]),
        ("03/17/2026 05:40:00 PM", [None, None, None, None, datetime(2026, 3, 17, 17, 40)]),
        ("03/17/2026 12:10:00 AM", [None, None, None, None, datetime(2026, 3, 17, 0, 10)]),
        ("03/17/2026 12:10:00 PM", [None, None, None, None, datetime(2026, 3, 17, 12, 10)]),
    ],
)
def test_each_format_parses_wall_clock_values(spark, text, expected):
    assert candidates(spark, text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "2025-03-05T19:22:00",  # a T between date and time is not one of the formats
        "1/2/2025 11:00AM",
        "30/02/2025 10:00",
        "2025-01-01 24:00:00",
        "2025-01-01 10:60:00",
        "2025-01-01 10:00:60",
        "13/13/2025 10:00",
        "03/17/2026 13:10:00 PM",
        "Date Time",
        "",
    ],
)
def test_rejects_anything_else(spark, text):
    assert candidates(spark, text) == [None] * 5


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("  0.00367 ", 0.00367),
        ("\t-1.5e3", -1500.0),
        ("+.5", 0.5),
        ("7.", 7.0),
        ("1.5d", None),
        ("0x1p3", None),
        ("ERR", None),
        ("", None),
        (None, None),
        ("1.2.3", None),
        ("inf", float("inf")),
        ("-Infinity", float("-inf")),
    ],
)
def test_parse_reading(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "r string").select(parse_reading(F.col("r")).alias("v")).collect()[0].v
    assert got == expected


def test_parse_reading_nan(spark):
    got = spark.createDataFrame([("NaN",), ("-nan",)], "r string").select(parse_reading(F.col("r")).alias("v")).collect()
    assert all(v.v != v.v for v in got)


@pytest.mark.parametrize(
    "header,unit",
    [("NO2 (ppb)", "ppb"), ("CO2 / ppm (cal)", "ppm"), ("NOY-NO Conc", "ppm"), ("SO2 (ppt)", None), ("no conc", None)],
)
def test_detect_unit(spark, header, unit):
    got = spark.createDataFrame([(header,)], "h string").select(detect_unit(F.col("h")).alias("u")).collect()[0].u
    assert got == unit


def test_one_ppm_in_mol_per_litre(spark):
    got = spark.range(1).select(molar_concentration(F.lit(1.0), F.lit("ppm")).alias("c")).collect()[0].c
    assert got == pytest.approx(4.087404452e-08, rel=1e-9)
    assert MOLAR_VOLUME == pytest.approx(24.4654, rel=1e-5)
