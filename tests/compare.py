"""Order-insensitive comparison of a Spark result with a DuckDB expected-result query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = ["device_readings", "device_registry", "shop_orders", "order_batches", "amount_entries",
                 "category_daily", "run_requests", "config_docs"]


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if hasattr(value, "isoformat"):
        try:
            return pd.Timestamp(value).isoformat()
        except (TypeError, ValueError):
            return str(value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.astype(object).where(frame.notna(), None).itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
