"""Helpers shared by the tests: table folders, DuckDB reference runs, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = ["registers", "register_lines", "subscriptions", "snapshots", "catalog_versions"]


def tables_dir(scale: str) -> str:
    """Folder of the tables at one scale, e.g. `sf0.01`, or `odd`."""
    root = os.environ["TEST_DATA_DIR"]
    return f"{root}/{scale}"


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL in DuckDB with the tables of `folder` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple(
        (v is None, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row
    )


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(actual, expected, tol: float = 1e-9) -> None:
    """Both (columns, rows); equal as multisets of rows, column names in order."""
    acols, arows = actual
    ecols, erows = expected
    assert list(acols) == list(ecols), (list(acols), list(ecols))
    a = sorted((tuple(_norm(v) for v in r) for r in arows), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in erows), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_) and all(_close(x, y, tol) for x, y in zip(ra, re_)), (
            f"rows differ:\n  {ra}\n  {re_}"
        )
