"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

from logwarden.sources.tables import table_path

LOG_TABLES = [
    "access_lines",
    "baseline_lines",
    "saved_forest_nodes",
    "saved_forest_meta",
    "saved_scaler",
    "saved_layers",
]


def duckdb_over(tables_dir: str, views: dict[str, str] | None = None) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``tables_dir`` as a view, plus extra SQL views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LOG_TABLES:
        path = table_path(tables_dir, name)
        if Path(path).exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, sql in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {sql}")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _close(a, b, rel=1e-9, abs_tol=1e-12) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    cur = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})")
    return [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def assert_same_rows(left, right, key_len=1, rel=1e-9):
    """Compare two row lists keyed by their first ``key_len`` values."""
    def keyed(rows):
        out = {}
        for r in rows:
            k = r[:key_len]
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out

    lk, rk = keyed(left), keyed(right)
    missing = set(rk) - set(lk)
    extra = set(lk) - set(rk)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = [(lk[k], rk[k]) for k in lk if not _close(lk[k], rk[k], rel=rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
