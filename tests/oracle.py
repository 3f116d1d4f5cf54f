"""Run reference SQL on DuckDB over the same Parquet tables and compare rows with Spark."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("feed_actions", "message_actions", "metric_points", "alert_log", "monitor_settings", "incidents")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def diff(spark_df, data_dir: str, sql: str, places: int = 6, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and DuckDB rows, columns matched by name."""
    cols, drows = duck_rows(data_dir, sql)
    scols = spark_df.columns
    missing = [c for c in scols if c not in cols]
    if missing:
        return [f"reference lacks columns {missing}"]
    idx = [cols.index(c) for c in scols]
    srows = normalise([tuple(r) for r in spark_df.collect()], places)
    drows = normalise([tuple(r[i] for i in idx) for r in drows], places)
    problems = []
    if len(srows) != len(drows):
        problems.append(f"row count spark={len(srows)} reference={len(drows)}")
    sset, dset = {}, {}
    for r in srows:
        sset[r] = sset.get(r, 0) + 1
    for r in drows:
        dset[r] = dset.get(r, 0) + 1
    only_s = [r for r in sset if sset[r] != dset.get(r, 0)]
    only_d = [r for r in dset if dset[r] != sset.get(r, 0)]
    for r in only_s[:limit]:
        problems.append(f"spark only: {r}")
    for r in only_d[:limit]:
        problems.append(f"reference only: {r}")
    return problems
