"""Strict parsing of the five instrument time formats.

Each log file uses one of these layouts for its first column, chosen per file
(never per row). In priority order:

1. ``day/month/year hour:minute``
2. ``month/day/year hour:minute``
3. ``year-month-day hour:minute:second``
4. ``year/month/day hour:minute:second``
5. ``month/day/year hour:minute:second AM|PM`` (12-hour clock)

Numbers other than the four-digit year take one or two digits and nothing else
may appear. Parsing builds the wall-clock value from its parts with
``try_make_timestamp_ntz``, which never consults the session time zone, so a
daylight-saving night keeps every reading as written.

Parsing is applied as a few stacked projections (shape test, numeric parts,
candidates) rather than one nested expression, so each regular expression runs
once per row and the generated code stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FORMAT_RANKS = (1, 2, 3, 4, 5)

# Shapes of the five formats; ranks 1 and 2 share a shape and differ in which
# number is the day.
SHAPE_DMY_HM = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$"
SHAPE_YMD_DASH_HMS = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"
SHAPE_YMD_SLASH_HMS = r"^\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"
SHAPE_MDY_HMS_12H = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]$"

_SHAPE_DMY, _SHAPE_DASH, _SHAPE_SLASH, _SHAPE_12H = 1, 3, 4, 5


def _shape_code(text: Column) -> Column:
    return (
        F.when(text.rlike(SHAPE_DMY_HM), F.lit(_SHAPE_DMY))
        .when(text.rlike(SHAPE_YMD_DASH_HMS), F.lit(_SHAPE_DASH))
        .when(text.rlike(SHAPE_YMD_SLASH_HMS), F.lit(_SHAPE_SLASH))
        .when(text.rlike(SHAPE_MDY_HMS_12H), F.lit(_SHAPE_12H))
        .otherwise(F.lit(0))
    )


def _build(year, month, day, hour, minute, second) -> Column:
    return F.when(
        (minute <= 59) & (second <= 59),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(16,6)")),
    )


def _with_parts(df: DataFrame, text: str, prefix: str) -> tuple[DataFrame, list[str], str]:
    shape, nums = f"_{prefix}_shape", f"_{prefix}_nums"
    parts = [f"_{prefix}_n{i}" for i in range(6)]
    d = df.withColumn(shape, _shape_code(F.col(text))).withColumn(
        nums, F.when(F.col(shape) > 0, F.split(F.col(text), r"[^0-9]+"))
    )
    d = d.select("*", *[F.get(F.col(nums), i).try_cast("int").alias(p) for i, p in enumerate(parts)]).drop(nums)
    return d, parts, shape


def _hour12(text: str, hour: Column) -> Column:
    pm = F.upper(F.substring(F.col(text), -2, 2)) == F.lit("PM")
    return F.when((hour >= 1) & (hour <= 12), F.when(pm, hour % 12 + 12).otherwise(hour % 12))


def with_time_candidates(df: DataFrame, text: str, prefix: str = "t") -> DataFrame:
    """Add ``{prefix}1`` … ``{prefix}5``: the trimmed text column ``text`` parsed under each format.

    A candidate is null when the text does not have that format's shape or
    names an impossible date or time.
    """
    d, parts, shape = _with_parts(df, text, prefix)
    a, b, c, dd, e, f = (F.col(p) for p in parts)
    s = F.col(shape)
    zero = F.lit(0)
    ymd = _build(a, b, c, dd, e, f)
    candidates = [
        F.when(s == _SHAPE_DMY, _build(c, b, a, dd, e, zero)),
        F.when(s == _SHAPE_DMY, _build(c, a, b, dd, e, zero)),
        F.when(s == _SHAPE_DASH, ymd),
        F.when(s == _SHAPE_SLASH, ymd),
        F.when(s == _SHAPE_12H, _build(c, a, b, _hour12(text, dd), e, f)),
    ]
    d = d.select("*", *[cand.alias(f"{prefix}{k}") for k, cand in zip(FORMAT_RANKS, candidates)])
    return d.drop(shape, *parts)


def with_timestamp_flag(df: DataFrame, text: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``text`` reads as a timestamp in any format."""
    prefix = f"_{flag}_t"
    d = with_time_candidates(df, text, prefix)
    cols = [f"{prefix}{k}" for k in FORMAT_RANKS]
    return d.withColumn(flag, F.coalesce(*[F.col(c) for c in cols]).isNotNull()).drop(*cols)


def minutes_between(earlier: Column, later: Column) -> Column:
    """Whole minutes between two wall-clock times, truncated toward zero.

    Subtracting gives an interval that no time zone's clock changes touch, unlike
    ``timestamp_diff``, which counts in the session's zone.
    """
    return _interval(earlier, later).cast("interval minute").cast("bigint")


def seconds_between(earlier: Column, later: Column) -> Column:
    """Seconds between two wall-clock times, to the microsecond."""
    return _interval(earlier, later).cast("interval second").cast("decimal(20,6)")


def _interval(earlier: Column, later: Column) -> Column:
    return later.cast("timestamp_ntz") - earlier.cast("timestamp_ntz")
