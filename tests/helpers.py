"""Shared test helpers: DuckDB views over the tables and result comparison."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(tables: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every Parquet table of ``tables`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (int, float)) or type(v).__module__ == "numpy":
        try:
            f = float(v)
        except (TypeError, ValueError):
            return v
        if math.isnan(f):
            return None
        return round(f, digits)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if type(v) is datetime.date:
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame, digits: int = 6) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif not isinstance(v, (list, tuple, dict)) and not hasattr(v, "tolist") and pd.isna(v):
                v = None if not (isinstance(v, float) and math.isnan(v)) else v
            vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return rows_of(df.toPandas(), digits)


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    """The Spark result equals ``expected`` as a multiset, floats rounded."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, digits), rows_of(expected, digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if a != b:
        diff = [r for r in a if r not in set(b)][:5]
        missing = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"rows differ; extra={diff} missing={missing}")
