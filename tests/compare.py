"""Helpers that run reference SQL in DuckDB and compare it with Spark output."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["application_record", "credit_record", "scoring_requests", "score_log"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), x if x is not None else 0)
                 for x in row)


def normalise(rows, digits: int = 7):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same(spark_df, con, sql: str, digits: int = 7):
    cols, expected = duck_rows(con, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], \
        (spark_df.columns, cols)
    got = normalise(spark_rows(spark_df), digits)
    want = normalise(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
