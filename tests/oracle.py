"""Compare a Spark DataFrame with DuckDB running equivalent SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("pedidos", "pagamentos", "pedidos_csv", "pagamentos_json")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, int):
        return v
    return v


def norm_rows(rows, digits=10):
    return [tuple(_norm(x, digits) for x in r) for r in rows]


def duck_rows(data_dir: str, sql: str):
    return duck(data_dir).sql(sql).fetchall()


def assert_same_multiset(spark_df, data_dir: str, sql: str, digits: int = 10):
    got = Counter(norm_rows(spark_df.collect(), digits))
    want = Counter(norm_rows(duck_rows(data_dir, sql), digits))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
    return sum(got.values())


def assert_same_sequence(spark_df, data_dir: str, sql: str, digits: int = 10):
    got = norm_rows(spark_df.collect(), digits)
    want = norm_rows(duck_rows(data_dir, sql), digits)
    assert got == want
    return len(got)


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``df.explain(mode)`` prints it."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)
