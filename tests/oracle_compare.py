"""Compare a job's DataFrame with the rows of its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["crawl_runs", "store_feed", "product_feed", "tickets", "ticket_lines", "line_discounts"]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, root: str, sql: str) -> list[str]:
    """Differences between the job's rows and the SQL's rows (empty when equal)."""
    cols, expected = duck_rows(root, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: sql {cols} vs job {spark_df.columns}")
        return problems
    got = normalized(spark_df.collect())
    want = normalized(expected)
    if got != want:
        gs, ws = set(got), set(want)
        problems.append(f"rows differ: job {len(got)} sql {len(want)}; "
                        f"only in job {sorted(gs - ws, key=str)[:3]}; only in sql {sorted(ws - gs, key=str)[:3]}")
    return problems
