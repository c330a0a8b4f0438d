"""Spark queries compared with their reference SQL run by DuckDB on the same tables."""

import collections
import datetime as dt
import glob
import os

import duckdb
import pytest

from clinigrid.plans import queries
from clinigrid.plans.reference_sql import REFERENCE_SQL


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


def _folders(data_dir):
    return [p for p in (os.path.join(data_dir, "sf0.001"), os.path.join(data_dir, "odd")) if os.path.isdir(p)]


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_dir, name):
    for folder in _folders(data_dir):
        con = duckdb.connect()
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
        rel = con.sql(REFERENCE_SQL[name])
        expected = collections.Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
        df = getattr(queries, name)(spark, folder)
        assert df.columns == rel.columns
        got = collections.Counter(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())
        assert got == expected, (folder, list((got - expected).elements())[:3], list((expected - got).elements())[:3])
