"""Helpers for comparing a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

SHOP_TABLES = ("customers", "products", "shop_orders", "order_items", "line_arrivals")


def duckdb_rows(folder: str, sql: str, tables=SHOP_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in filter(lambda t: os.path.exists(f"{folder}/{t}.parquet"), tables):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_rows, ref_rows, limit: int = 5) -> list[str]:
    """Differences between two bags of rows, as readable lines (empty when equal)."""
    a, b = normalized(spark_rows), normalized(ref_rows)
    if a == b:
        return []
    sa, sb = set(a), set(b)
    out = [f"spark rows {len(a)}, DuckDB rows {len(b)}"]
    out += [f"only spark: {r}" for r in sorted(sa - sb, key=_key)[:limit]]
    out += [f"only DuckDB: {r}" for r in sorted(sb - sa, key=_key)[:limit]]
    if not (sa - sb) and not (sb - sa):
        out.append("same distinct rows, different multiplicities")
    return out
