"""Order-free comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def as_multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.sql(sql).fetchall()


def _close(x, y, tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol) or (math.isnan(x) and math.isnan(y))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def _sort_key(row):
    return tuple((v is None, str(round(v, 3)) if isinstance(v, float) else str(v)) for v in row)


def diff(spark_df, con, sql: str, tol: float = 1e-9) -> str | None:
    """None when the results are equal as multisets (floats within ``tol``), else a short report."""
    cols = con.sql(sql).columns
    if list(cols) != list(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    a = sorted((tuple(_norm(v, 15) for v in r) for r in spark_rows(spark_df)), key=_sort_key)
    b = sorted((tuple(_norm(v, 15) for v in r) for r in duck_rows(con, sql)), key=_sort_key)
    if len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b)):
        return None
    ma, mb = as_multiset(a, 6), as_multiset(b, 6)
    only_a = list((ma - mb).elements())[:5]
    only_b = list((mb - ma).elements())[:5]
    return (f"spark {len(a)} rows, sql {len(b)} rows; "
            f"only in spark {only_a}; only in sql {only_b}")


def duck_connection(landing_dir: str, tables):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landing_dir}/{t}.parquet')")
    return con
