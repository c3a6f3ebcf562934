"""Helpers to run reference SQL in DuckDB over the test tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("crm_customers", "crm_subscription_history", "erp_content_catalog", "erp_viewing_logs", "churn_examples")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_pandas(df: pd.DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None))


def rows_of_spark(df, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.select(*columns).collect())


def assert_same_rows(spark_df, duck_df: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or list(duck_df.columns)
    got, want = rows_of_spark(spark_df, columns), rows_of_pandas(duck_df, columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
