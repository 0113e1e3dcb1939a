"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["weather_responses", "locations", "loaded_cities", "loaded_observations",
          "audit_entries", "task_runs", "table_files"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("z", "")
    return ("s", str(v))


def _key(row):
    return tuple((t, round(x, 6) if isinstance(x, float) else x) for t, x in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality with a relative tolerance on numbers."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    for x, y in zip(a, b):
        for (tx, vx), (ty, vy) in zip(x, y):
            if tx == "n" and ty == "n":
                if not math.isclose(vx, vy, rel_tol=rel, abs_tol=1e-9):
                    return False, f"{x} != {y}"
            elif (tx, vx) != (ty, vy):
                return False, f"{x} != {y}"
    return True, ""


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]
