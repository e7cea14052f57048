"""Ranges of line numbers as the memory of what has arrived."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from chamberflux.streaming.arrivals import add_numbers

NONE = np.array([], dtype=np.int64)


@given(st.lists(st.lists(st.integers(-20, 60), max_size=30), max_size=6))
def test_ranges_tell_new_numbers_from_known_ones(batches):
    starts, ends, seen = NONE, NONE, set()
    for batch in batches:
        places, starts, ends = add_numbers(starts, ends, np.array(batch, dtype=np.int64))
        assert sorted(batch[p] for p in places) == sorted(set(batch) - seen)
        assert all(batch.index(batch[p]) == p for p in places)
        seen |= set(batch)
        assert [n for a, b in zip(starts, ends) for n in range(a, b)] == sorted(seen)
        assert all(starts[1:] > ends[:-1])


def test_a_complete_log_takes_one_range_in_whatever_order_it_came():
    numbers = np.random.default_rng(5).permutation(10_000)
    starts, ends = NONE, NONE
    for part in np.array_split(numbers, 40):
        _, starts, ends = add_numbers(starts, ends, part)
    assert (starts.tolist(), ends.tolist()) == ([0], [10_000])
