"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["base_panel", "case_reports", "policy_daily", "area_codes", "fx_quotes", "scenario_set"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-6, abs_tol: float = 1e-9, sort_on: list[str] | None = None) -> list[str]:
    """Differences between the Spark result and the SQL result, as messages (empty when equal)."""
    names, expected = duckdb_rows(sql, data_dir)
    cols = spark_df.columns
    problems = []
    if [n.lower() for n in names] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {cols} sql {names}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} sql {len(want)}")
    idx = [cols.index(c) for c in sort_on] if sort_on else list(range(len(cols)))
    key = lambda r: _key([r[i] for i in idx])
    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        if not all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)):
            problems.append(f"row differs: spark {g} sql {w}")
            if len(problems) > 5:
                break
    return problems
