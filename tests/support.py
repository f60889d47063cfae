"""Helpers shared by the tests: DuckDB reference runs and multiset row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("trip_history", "riders", "product_catalog")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from ``TEST_DATA_DIR``)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(sql: str, folder: str) -> pd.DataFrame:
    """Run DuckDB ``sql`` with the landed tables of ``folder`` as views."""
    con = duckdb.connect()
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if v is pd.NaT:
        return None
    return v


def rows_of(frame, digits: int = 9) -> Counter:
    """Multiset of normalised row tuples from a Spark DataFrame or pandas frame."""
    if isinstance(frame, DataFrame):
        records = [tuple(r) for r in frame.collect()]
    else:
        clean = frame.astype(object).where(pd.notna(frame), None)
        records = [tuple(r) for r in clean.itertuples(index=False)]
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def assert_same_rows(spark_df: DataFrame, expected: pd.DataFrame, digits: int = 9) -> None:
    """Same columns (by name, in order) and same rows as a multiset."""
    assert spark_df.columns == list(expected.columns), (spark_df.columns, list(expected.columns))
    got, want = rows_of(spark_df, digits), rows_of(expected, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ\nunexpected: {extra}\nmissing: {missing}")
