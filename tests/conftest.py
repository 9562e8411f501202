"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("access_lines", "text_lines", "reviews", "retail_txns", "shop_sales", "review_feed")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fourfold-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fourfold-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        text = v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
        return text[:10] if text.endswith(" 00:00:00") else text
    if getattr(v, "ndim", 0):
        return str(v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    cols = [[_norm_value(v) for v in df[c].astype(object).tolist()] for c in df.columns]
    return list(zip(*cols)) if cols else []


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 1e-9) -> None:
    """Compare a Spark result with an expected pandas frame, ignoring row order.

    Dates and midnight timestamps compare equal; floats compare with a
    relative and absolute tolerance.
    """
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))

    def key(r):
        return tuple(
            (True, 0, 0.0, "") if v is None
            else (False, 0, round(float(v), 6), "") if isinstance(v, (int, float)) and not isinstance(v, bool)
            else (False, 1, 0.0, str(v))
            for v in r
        )

    g = sorted(_rows(got), key=key)
    e = sorted(_rows(expected), key=key)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if x is None or y is None:
                assert x is None and y is None, (a, b)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=float_tol, abs_tol=float_tol), (a, b)
            elif isinstance(x, (int,)) or isinstance(y, (int,)):
                assert float(x) == float(y), (a, b)
            else:
                assert str(x) == str(y), (a, b)
