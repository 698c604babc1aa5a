"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest

from regiostat.operators.reference_sql import ORACLES
from regiostat.plans import queries as q

TABLES = ("fetch_runs", "measure_rows", "place_feed", "region_feed", "api_payloads", "fact_store")
QUERY_FUNCTIONS = {name: getattr(q, name) for name in ORACLES if hasattr(q, name)}
QUERY_FUNCTIONS["read_fact_store"] = q.read_fact_store_query


def _missing(v) -> bool:
    if v is None or isinstance(v, str):
        return v is None
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _norm(v):
    if _missing(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "is_finite") and not isinstance(v, (int, float)):
        return round(float(v), 6)
    if type(v).__name__ == "Timestamp":
        return v.to_pydatetime()
    return v


def _rows(df, cols):
    out = [tuple(_norm(x) for x in r) for r in df[cols].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(QUERY_FUNCTIONS))
def test_query_matches_reference_sql(spark, duck, small_dir, name):
    got = QUERY_FUNCTIONS[name](spark, small_dir).toPandas()
    want = duck.execute(ORACLES[name]).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns)
    a, b = _rows(got, cols), _rows(want, cols)
    assert len(a) == len(b)
    for r, s in zip(a, b):
        for x, y in zip(r, s):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (name, r, s)
            else:
                assert x == y, (name, r, s)
