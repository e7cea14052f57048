"""Chunked ordered helpers agree with a brute-force walk through each file."""

import random

from chamberflux.operators.ordered import previous_values, running_totals_before


def sample_rows(seed=3):
    rng = random.Random(seed)
    rows = []
    for fid in (1, 2, 3):
        line_no = -5
        for _ in range(rng.randint(1, 40)):
            line_no += rng.choice([1, 1, 2, 7, 50])
            value = None if rng.random() < 0.3 else rng.randint(-5, 5)
            rows.append((fid, line_no, value))
    return rows


def test_previous_values_and_running_totals(spark):
    rows = sample_rows()
    df = spark.createDataFrame(rows, "file_id bigint, line_no bigint, v bigint")
    for chunk in (1, 3, 16, 1 << 16):
        prev = {(r.file_id, r.line_no): r.prev_v for r in previous_values(df, ["file_id"], "line_no", ["v"], chunk_rows=chunk).collect()}
        skip = {
            (r.file_id, r.line_no): r.prev_v
            for r in previous_values(df, ["file_id"], "line_no", ["v"], skip_nulls_of="v", chunk_rows=chunk).collect()
        }
        counts = df.fillna(0)
        before = {
            (r.file_id, r.line_no): r.before_v
            for r in running_totals_before(counts, ["file_id"], "line_no", ["v"], chunk_rows=chunk).collect()
        }
        for fid in (1, 2, 3):
            mine = sorted(r for r in rows if r[0] == fid)
            last, last_nonnull, total = None, None, 0
            for i, (_, ln, v) in enumerate(mine):
                assert prev[(fid, ln)] == (mine[i - 1][2] if i else None)
                assert skip[(fid, ln)] == last_nonnull
                assert before[(fid, ln)] == total
                if v is not None:
                    last_nonnull = v
                total += v or 0
