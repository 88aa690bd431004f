"""Where the test tables lie, and comparing results with SQL over them."""

import math
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_ROOT, "sf0.001")
ODD = os.path.join(DATA_ROOT, "odd")
TABLES = ("web_sessions", "session_exports", "campaign_scenarios")


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(data_dir, sql):
    con = duck(data_dir)
    try:
        return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    finally:
        con.close()


def assert_matches_sql(df, data_dir, sql):
    got, want = rows_of(df), sql_rows(data_dir, sql)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
