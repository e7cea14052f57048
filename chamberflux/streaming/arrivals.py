"""Rows of numbered sequences that arrive for the first time in a stream.

Logs arrive as stretches of consecutive lines. So the state that tells new rows from
repeated ones holds ranges of numbers, not the numbers: a log that is complete takes one
range per ``STRETCH`` lines, however many it has, and every gap that is still open one more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Line numbers that share a state, so that one very long log spreads over many tasks.
STRETCH = 65_536
_STATE = "starts array<bigint>, ends array<bigint>"


def add_numbers(starts: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(places, starts, ends): where ``numbers`` has its new ones, first occurrences only, and the ranges with them.

    Ranges are sorted, disjoint and do not touch; ``ends`` are exclusive.
    """
    distinct, places = np.unique(numbers, return_index=True)
    before = np.searchsorted(starts, distinct, side="right")
    known = distinct < np.concatenate([[np.iinfo(np.int64).min], ends])[before]
    new = distinct[~known]
    if not len(new):
        return places[~known], starts, ends
    all_starts, all_ends = np.concatenate([starts, new]), np.concatenate([ends, new + 1])
    order = np.argsort(all_starts)
    all_starts, all_ends = all_starts[order], all_ends[order]
    apart = all_starts[1:] != all_ends[:-1]
    return places[~known], all_starts[np.append(True, apart)], all_ends[np.append(apart, True)]


def _first_arrivals(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(side, dtype=np.int64) for side in (state.get if state.exists else ((), ())))
    for frame in frames:
        places, starts, ends = add_numbers(starts, ends, frame["line_no"].to_numpy())
        yield frame[["file_id", "line_no", "line"]].iloc[np.sort(places)]
    state.update((starts.tolist(), ends.tolist()))


def first_arrivals(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no) of the streamed ``file_id, line_no, line``, whenever its copies arrive.

    Lines without a file or a number belong to no log and are left out.
    """
    stretch = F.col("line_no") - F.pmod("line_no", F.lit(STRETCH))
    placed = lines.filter("file_id is not null and line_no is not null")
    placed = placed.select("file_id", "line_no", "line", stretch.alias("stretch"))
    return placed.groupBy("file_id", "stretch").applyInPandasWithState(
        _first_arrivals, "file_id bigint, line_no bigint, line string", _STATE, "append", GroupStateTimeout.NoTimeout
    )
