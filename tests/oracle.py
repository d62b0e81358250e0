"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, ignoring row order."""

import datetime as dt
import glob
import math
import os

import duckdb


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def spark_rows(df, digits=9):
    cols = df.columns
    return sorted(
        (tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=repr
    ), cols


def duck_rows(con, sql, cols, digits=9):
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    assert not missing, f"oracle lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(row[i], digits) for i in idx) for row in rel.fetchall()), key=repr)


def assert_same(df, con, sql, digits=9):
    got, cols = spark_rows(df, digits)
    want = duck_rows(con, sql, cols, digits)
    assert len(got) == len(want), f"{len(got)} rows, oracle has {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"\nspark : {a}\noracle: {b}"
