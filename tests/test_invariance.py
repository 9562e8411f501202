"""Results do not depend on the session time zone or on partitioning."""

from __future__ import annotations

import pytest

from fourfold.operators import logs as ops
from fourfold.operators import sales as sales_ops
from fourfold.sources.tables import read_table

# log lines made up for the test: one in the spring-forward gap of New York
# and one in the repeated hour of its autumn change
EXTRA = [
    '9.9.9.9 - - [10/Mar/2024:02:30:10 +0000] "GET /gap HTTP/1.1" 200 1',
    '9.9.9.9 - - [10/Mar/2024:02:45:10 +0000] "GET /gap HTTP/1.1" 200 1',
    '9.9.9.9 - - [03/Nov/2024:01:30:00 -0500] "GET /back HTTP/1.1" 404 1',
]

LOG_QUERIES = [ops.hourly_traffic, ops.daily_traffic, ops.peak_minutes, ops.ip_sessions, ops.client_activity_span]


def _collect(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("fn", LOG_QUERIES, ids=lambda f: f.__name__)
def test_log_queries_ignore_session_zone(spark, sf0001, fn):
    lines = read_table(spark, sf0001, "access_lines").select("value").unionByName(
        spark.createDataFrame([(s,) for s in EXTRA], "value string"))
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(_collect(fn(ops.parse_strict(lines))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]


def test_peak_minute_keeps_a_time_in_a_dst_gap(spark):
    lines = spark.createDataFrame([(s,) for s in EXTRA], "value string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        minutes = {str(r["minute"]) for r in ops.peak_minutes(ops.parse_strict(lines)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert "2024-03-10 02:30:00" in minutes and "2024-03-10 02:45:00" in minutes


@pytest.mark.parametrize("fn", [sales_ops.monthly_revenue, sales_ops.daily_revenue_moving_avg,
                                sales_ops.customer_purchase_summary], ids=lambda f: f.__name__)
def test_sales_results_ignore_session_zone_and_partitioning(spark, sf0001, fn):
    sales = read_table(spark, sf0001, "shop_sales")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        a = _collect(fn(sales.repartition(7)))
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        b = _collect(fn(sales.coalesce(1)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert a == b
