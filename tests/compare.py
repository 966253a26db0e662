"""Comparing a Spark result with the rows of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("taxi_zones", "yellow_trips", "green_trips", "fhv_trips", "trip_messages",
          "test_messages", "product_docs", "landing_lines")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float))
                 else (1, f"{v:.6e}") for v in row)


def same_rows(spark_rows, oracle_rows, rel=1e-9, abs_=1e-6) -> str | None:
    """None when the two row multisets are equal (floats within tolerance);
    otherwise a description of the first difference."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in oracle_rows], key=_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return f"widths differ: {ra} vs {rb}"
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    if va is not vb:
                        return f"{ra} != {rb}"
                elif not math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_):
                    return f"{ra} != {rb}"
            elif va != vb:
                return f"{ra} != {rb}"
    return None
