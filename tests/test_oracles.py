"""Every job that states its result in SQL matches DuckDB on the same tables.

Each plan module keeps, next to a job function ``name``, a constant
``NAME_SQL`` with the same result in DuckDB SQL over one view per table.
"""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root, duck
from fourfold.plans import logs, reviews, sales, streams, text

MODULES = (text, logs, reviews, sales, streams)
SLOW = {"word_count_stream", "log_stream_hourly_counts", "log_stream_url_windows", "review_stream_sentiment_counts",
        "sales_stream_category_revenue", "upsert_daily_category_revenue", "sales_load_partitioned"}


def pairs():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            name = attr[: -len("_SQL")].lower()
            fn = getattr(mod, name, None)
            if callable(fn):
                out.append(pytest.param(name, fn, getattr(mod, attr), id=name))
    return out


ALL = pairs()


def test_every_sql_has_a_job():
    assert len(ALL) >= 70


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name, fn, sql", ALL)
def test_matches_duckdb(spark, folder, name, fn, sql):
    if folder == "sf0.001" and name in SLOW:
        pytest.skip("streaming and partitioned writes are covered on the odd tables")
    tables = os.path.join(data_root(), folder)
    expected = duck(tables).execute(sql).df()
    assert_same_rows(fn(spark, tables), expected, 1e-9)
