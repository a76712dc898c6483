"""Compare a Spark result with the library's reference SQL run in DuckDB.

The reference SQL files sit beside the operators; each is one DuckDB query
over the input tables registered as views under their own names.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb

PACKAGE = Path(__file__).resolve().parent.parent / "transitlens"
TABLES = ["pings", "routes", "trips", "stop_times", "stops", "shape_points", "feed_frames",
          "gtfs_archives"]


def reference_sql(name: str) -> str:
    """Text of the reference SQL named ``name`` (searched in the package)."""
    hits = list(PACKAGE.rglob(f"{name}.sql"))
    if len(hits) != 1:
        raise FileNotFoundError(name)
    return hits[0].read_text()


def run_duckdb(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "total_seconds"):
        return round(v.total_seconds(), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalise(rows, places=6, ordered=False):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def compare(spark_df, name: str, root: str, places: int = 6, ordered: bool = False):
    """Assert that a Spark DataFrame equals the reference SQL's result."""
    cols, expected = run_duckdb(reference_sql(name), root)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, b = normalise(got, places, ordered), normalise(expected, places, ordered)
    assert len(a) == len(b), f"{name}: {len(a)} rows vs {len(b)} expected"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{name}: {len(bad)} differing rows, first {bad[:2]}"
