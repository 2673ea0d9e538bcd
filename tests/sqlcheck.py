"""Compare a Spark result with the same query stated in SQL and run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        ts = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        return ts.value // 1000
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, bytes):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    out = Counter()
    sub = pdf[columns]
    for rec in sub.itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if isinstance(v, (pd.Timestamp, datetime.date, datetime.datetime)):
                v = pd.Timestamp(v)
            elif isinstance(v, decimal.Decimal):
                v = float(v)
            vals.append(_norm(v))
        out[tuple(vals)] += 1
    return out


def _sort_key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, repr(round(v, 3))) if isinstance(v, float) else (1, repr(v))
                 for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_bags(a: Counter, b: Counter) -> bool:
    """Equal bags of rows, floats compared with a small tolerance."""
    if a == b:
        return True
    la = sorted(a.elements(), key=_sort_key)
    lb = sorted(b.elements(), key=_sort_key)
    return len(la) == len(lb) and all(_close(x, y) for x, y in zip(la, lb))


def assert_same(spark_df, folder: str, sql: str) -> int:
    """Assert the Spark DataFrame equals the DuckDB result as a bag of rows. Returns the row count."""
    got = spark_df.toPandas()
    exp = duckdb_result(folder, sql)
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(exp.columns), (cols, list(exp.columns))
    a, b = rows_of(got, cols), rows_of(exp, cols)
    if not same_bags(a, b):
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(exp)} rows; missing {missing}; extra {extra}")
    return len(got)
