"""Comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["log_lines", "access_logs", "access_point_pages", "object_inventory", "ip_ranges", "billing_ledger",
          "events", "customer", "orders"]


def duck(folder: Path, sql: str):
    con = duckdb.connect()
    # A zone other than UTC, so the statements must not depend on the session zone.
    con.execute("SET TimeZone = 'America/New_York'")
    for t in TABLES:
        path = folder / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    if isinstance(v, list):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_bag(spark_rows, duck_rows, label=""):
    a = sorted(spark_rows, key=repr)
    b = sorted([tuple(_norm(x) for x in r) for r in duck_rows], key=repr)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from SQL"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u[0] == "f" and v[0] == "f" and u[1] is not None and v[1] is not None:
                assert math.isclose(u[1], v[1], rel_tol=1e-9, abs_tol=1e-6), f"{label}: {x} != {y}"
            else:
                assert u == v, f"{label}: {x} != {y}"
