"""Sums and means of doubles that do not depend on the order of the rows.

Adding doubles rounds at every step, so the last digits of a sum change with the
partitioning of its rows, and equal readings get slightly different means when there are
59 of them instead of 60. Decimals with enough places add up exactly. What they cannot
hold, NaN, infinite and very large values, is summed beside them as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Places after the point for fluxes, which may be up to 10**9, and for concentrations in mol/L, up to 10.
FLUX_PLACES = 20
CONCENTRATION_PLACES = 28


def decimal_type(places: int = FLUX_PLACES) -> str:
    return f"decimal(38,{places})"


def _fits(value: Column, places: int) -> Column:
    # Nine of the digits before the point are left to the number of rows.
    return F.abs(value) < 10.0 ** (29 - places)


def exact_part(value: Column, places: int = FLUX_PLACES) -> Column:
    """The value as a decimal; null if decimals cannot hold it."""
    return F.when(_fits(value, places), value).cast(decimal_type(places))


def part_beyond(value: Column, places: int = FLUX_PLACES) -> Column:
    """The value if decimals cannot hold it."""
    return F.when(~_fits(value, places), value)


def exact_sum(value: Column, places: int = FLUX_PLACES) -> Column:
    """Aggregate: the sum of the values that decimals can hold; null if there are none."""
    return F.sum(exact_part(value, places))


def sum_beyond(value: Column, places: int = FLUX_PLACES) -> Column:
    """Aggregate: the sum of all other values; null if there are none."""
    return F.sum(part_beyond(value, places))


def mean_of_sums(total: Column, beyond: Column, count: Column) -> Column:
    """The mean of ``count`` values from both sums; null if there are no values."""
    exact = F.try_divide(total, count).cast("double")
    return F.when(count > 0, F.coalesce(exact, F.lit(0.0)) + F.coalesce(F.try_divide(beyond, count), F.lit(0.0)))


def exact_mean(value: Column, places: int = FLUX_PLACES) -> Column:
    """Aggregate: the mean of the non-null values."""
    return mean_of_sums(exact_sum(value, places), sum_beyond(value, places), F.count(value))
