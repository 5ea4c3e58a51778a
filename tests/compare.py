"""Run reference SQL in DuckDB and compare row multisets with Spark results."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import duckdb

TABLES = ["trip_data", "trip_fare", "zone_documents", "geo_features"]
REL_TOL = 1e-9
ABS_TOL = 1e-9


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _nested(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_nested(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _nested(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_nested(x) for x in v)
    return v


def _split(row) -> tuple[tuple, tuple]:
    """Exact part (everything but finite floats) and the finite floats of a row."""
    key, floats = [], []
    for v in row:
        if isinstance(v, float) and math.isfinite(v):
            key.append("<float>")
            floats.append(v)
        elif isinstance(v, float):
            key.append("NaN" if math.isnan(v) else v)
        else:
            key.append(_nested(v))
    return tuple(key), tuple(floats)


def _group(rows) -> dict:
    groups = defaultdict(list)
    for r in rows:
        k, f = _split(r)
        groups[k].append(f)
    return {k: sorted(v) for k, v in groups.items()}


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=REL_TOL, abs_tol=ABS_TOL) for x, y in zip(a, b))


def assert_same_rows(spark_df, sql: str, data_dir: str) -> int:
    """Assert a Spark DataFrame equals the DuckDB result of ``sql`` as a multiset.

    Non-float values must be equal; floats of matched rows agree to a
    relative tolerance, since the engines may sum in different orders.
    """
    names, expected = duck_rows(sql, data_dir)
    got = spark_df.select(*names).collect()
    a, b = _group(got), _group(expected)
    problems = []
    for k in set(a) | set(b):
        ra, rb = a.get(k, []), b.get(k, [])
        if len(ra) != len(rb):
            problems.append((k, len(ra), len(rb)))
        elif not all(_close(x, y) for x, y in zip(ra, rb)):
            bad = [(x, y) for x, y in zip(ra, rb) if not _close(x, y)][:2]
            problems.append((k, bad))
    if problems:
        raise AssertionError(f"{len(got)} spark rows vs {len(expected)} reference rows; first differences: {problems[:4]}")
    return len(got)
