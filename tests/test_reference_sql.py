"""Spark jobs against their reference SQL, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from chamberflux.plans import queries
from chamberflux.plans.oracles import oracle_queries

TABLES = ("log_lines", "log_files", "run_params", "analysers", "gas_headers", "gas_masses")


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    folder = data_dir / scale
    cols, expected = duck(folder, oracle_queries()[name])
    got_df = getattr(queries, name)(spark, str(folder))
    assert got_df.columns == cols
    got = [tuple(r) for r in got_df.collect()]
    def key(row):
        return tuple((x is None, str(x)) for x in row)

    got, expected = sorted(got, key=key), sorted(expected, key=key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(same(x, y) for x, y in zip(g, e)), (g, e)
