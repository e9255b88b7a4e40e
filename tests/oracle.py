"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "order_feed",
    "case_clusters",
    "txn_records",
    "people",
    "club_rosters",
    "zipcode_lines",
    "text_lines",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches(df, data_dir: str, sql: str, *, skip: tuple[str, ...] = ()) -> None:
    """Assert the Spark DataFrame equals the DuckDB result as a multiset of rows.

    Columns are matched by name; ``skip`` names columns left out of the
    comparison (for example estimates, checked separately).
    """
    names, expected = duckdb_rows(data_dir, sql)
    cols = [c for c in df.columns if c not in skip]
    assert sorted(cols) == sorted(c for c in names if c not in skip), (cols, names)
    idx = [names.index(c) for c in cols]
    exp = normalized([tuple(r[i] for i in idx) for r in expected])
    got = normalized([tuple(r[c] for c in cols) for r in df.collect()])
    assert len(got) == len(exp), (len(got), len(exp))
    mismatched = [(g, e) for g, e in zip(got, exp) if g != e]
    if mismatched:
        g, e = mismatched[0]
        diff = {c: (str(a)[:80], str(b)[:80]) for c, a, b in zip(cols, g, e) if a != b}
        raise AssertionError(f"{len(mismatched)} rows differ; first (got, expected): {diff}")
