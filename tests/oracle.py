"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.select(*columns).collect()), key=repr)


def reference_rows(base_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    names, rows = duck_rows(base_dir, sql)
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rows), key=repr)


def assert_matches_sql(df, base_dir: str, sql: str, columns: list[str] | None = None) -> None:
    columns = columns or df.columns
    expected = reference_rows(base_dir, sql, columns)
    got = spark_rows(df, columns)
    assert len(got) == len(expected), f"{len(got)} rows, reference has {len(expected)}"
    diff = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diff, f"{len(diff)} rows differ, first: {diff[0]}"
