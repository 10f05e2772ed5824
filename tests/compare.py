"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

PROJECT_TABLES = (
    "crawl_dump",
    "doc_urls",
    "url_dictionary",
    "link_edges",
    "rank_checkpoint",
    "hits_checkpoint",
    "graph_text",
)


def duckdb_rows(sql: str, tables: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(v):
    """Lists as tuples and timestamps as naive UTC, so rows compare by value."""
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(row: tuple) -> list:
    key = []
    for v in row:
        if isinstance(v, bool) or v is None:
            key.append((0, 0.0, repr(v)))
        elif isinstance(v, (int, float)):
            key.append((1, 0.0 if math.isnan(v) else float(v), ""))
        else:
            key.append((2, 0.0, repr(v)))
    return key


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-15)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_plain(v) for v in row) for row in rows), key=_sort_key)


def mismatch(spark_rows, duck_rows, rel: float = 1e-9, show: int = 5) -> str | None:
    """``None`` when the two row multisets agree (doubles to ``rel``), else a
    short description."""
    a, b = normalised(spark_rows), normalised(duck_rows)
    if len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b)):
        return None
    diff = [(x, y) for x, y in zip(a, b) if not _same(x, y, rel)][:show]
    return f"{len(a)} vs {len(b)} rows; first differences (spark, sql): {diff}"
