"""Compare a Spark job's rows with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["retail_sales", "tracked_models", "brand_targets", "listing_pages", "product_returns", "forum_posts",
          "place_gazetteer", "news_sites", "property_sales", "experiment_runs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of_spark(df, digits: int):
    cols = df.columns
    return cols, [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()]


# DuckDB result types and the Spark type each must equal.
DUCK_TO_SPARK = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date",
                 "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean", "VARCHAR[]": "array<string>"}


def sql_types(con, sql: str) -> list[tuple[str, str]]:
    return [(r[0], DUCK_TO_SPARK.get(r[1], r[1].lower())) for r in con.execute(f"DESCRIBE {sql}").fetchall()]


def rows_of_sql(con, sql: str, cols, digits: int):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = res.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i], digits) for i in idx) for r in out], names


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _exact_key(row):
    return tuple("~float" if isinstance(v, float) else str(v) for v in row)


def _tolerant_leftovers(only_job, only_sql, rel: float):
    """Pairs leftover rows that agree on every non-float value and are close on the floats."""
    pool = list(only_sql)
    unmatched = []
    for row in sorted(only_job, key=str):
        for i, cand in enumerate(pool):
            if _exact_key(cand) == _exact_key(row) and _close(row, cand, rel):
                pool.pop(i)
                break
        else:
            unmatched.append(row)
    return unmatched, pool


def assert_matches(df, data_dir: str, sql: str, digits: int = 9, limit: int = 8, rel: float = 1e-9):
    """Same columns and the same multiset of rows; floats agree to a relative tolerance."""
    cols, got = rows_of_spark(df, digits)
    con = duck(data_dir)
    want, names = rows_of_sql(con, sql, cols, digits)
    assert sorted(names) == sorted(cols), f"columns differ: job {cols} sql {names}"
    job_types = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert job_types == sql_types(con, sql), f"types differ: job {job_types} sql {sql_types(con, sql)}"
    cg, cw = Counter(got), Counter(want)
    only_job = list((cg - cw).elements())
    only_sql = list((cw - cg).elements())
    if only_job or only_sql:
        only_job, only_sql = _tolerant_leftovers(only_job, only_sql, rel)
    assert not only_job and not only_sql, (
        f"{len(got)} job rows vs {len(want)} sql rows; only in job: {sorted(only_job, key=str)[:limit]}; "
        f"only in sql: {sorted(only_sql, key=str)[:limit]}"
    )
    return len(got)
