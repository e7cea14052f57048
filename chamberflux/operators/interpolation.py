"""Straight lines through a few points in time, kept as one sorted array per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def points_around(points: Column, first: Column, last: Column) -> Column:
    """Those of ``points`` that a line needs between ``first`` and ``last``: all in between and the next on either side.

    ``points`` is an array of structs (at, level), sorted by ``at``. Before the first
    and after the last point there is no next one. No two points have the same time.

    The part to keep is found by counting, in one pass for each end. A condition on single
    points that names the next ones would look for these again at every point.
    """
    start = F.greatest(F.size(F.filter(points, lambda p: p["at"] <= first)), F.lit(1))
    end = F.least(F.size(F.filter(points, lambda p: p["at"] < last)) + 1, F.size(points))
    return F.slice(points, start, end - start + 1)


def level_at(points: Column, at: Column) -> Column:
    """The level at time ``at`` on the straight lines between ``points``; level before the first and after the last.

    Null without points.
    """
    left = F.try_element_at(F.filter(points, lambda p: p["at"] <= at), F.lit(-1))
    right = F.get(F.filter(points, lambda p: p["at"] >= at), 0)
    share = F.try_divide(at - left["at"], right["at"] - left["at"])
    between = left["level"] + (right["level"] - left["level"]) * F.coalesce(share, F.lit(0.0))
    return F.coalesce(between, left["level"], right["level"])
