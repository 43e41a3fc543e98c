"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["feed_pages", "feed_requests", "feed_cursors", "org_events", "event_archive", "actor_labels"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def _norm(v, digits=9):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows(values, digits=9):
    return Counter(tuple(_norm(v, digits) for v in r) for r in values)


def assert_same(df, data_dir: str, sql: str, digits: int = 9) -> None:
    names, expected = duck(data_dir, sql)
    assert df.columns == names
    got = rows([tuple(r) for r in df.collect()], digits)
    want = rows(expected, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
