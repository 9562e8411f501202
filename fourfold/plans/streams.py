"""Streaming jobs over the tables folder, run until every present row is read.

Each function streams one table of ``tables_dir`` through a restartable
query into a sink table and returns the sink's final contents, which equal
the batch result. ``state_dir`` holds the sink and the progress: a call with
the same folder resumes after the last one and reads only new files. Without
it, each call starts anew in a folder of its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fourfold.plans import logs as log_plans
from fourfold.plans import reviews as review_plans
from fourfold.plans import text as text_plans
from fourfold.sources.sinks import work_dir
from fourfold.streaming import counts, merge, visits
from fourfold.streaming.totals import table_files

WORD_COUNT_STREAM_SQL = text_plans.WORD_COUNT_SQL
LOG_STREAM_HOURLY_COUNTS_SQL = log_plans.HOURLY_TRAFFIC_SQL
LOG_STREAM_URL_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, t) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, t) + INTERVAL 10 MINUTE AS window_end,
       url, count(*)::BIGINT AS count
FROM ({log_plans.STRICT_LOGS_SQL}) WHERE t IS NOT NULL GROUP BY ALL
"""
LIVE_SESSIONS_SQL = f"""
SELECT ip, session_start AS visit_start, session_end AS visit_end, requests,
       max(session_end) OVER () - session_end > INTERVAL 30 MINUTE AS closed
FROM ({log_plans.IP_SESSIONS_SQL})
"""
REVIEW_STREAM_SENTIMENT_COUNTS_SQL = f"""
SELECT sentiment, count(*)::BIGINT AS count FROM ({review_plans.SCORED_REVIEWS_SQL}) GROUP BY sentiment
"""
SALES_STREAM_CATEGORY_REVENUE_SQL = """
SELECT category, coalesce(sum(quantity::DECIMAL(10,0) * price::DECIMAL(17,2)), 0)::DOUBLE AS revenue
FROM shop_sales WHERE category IS NOT NULL GROUP BY category
"""
UPSERT_DAILY_CATEGORY_REVENUE_SQL = """
SELECT sold_at::DATE AS day, category,
       coalesce(sum(quantity::DECIMAL(10,0) * price::DECIMAL(17,2)), 0)::DOUBLE AS revenue, count(*)::BIGINT AS lines
FROM shop_sales WHERE sold_at IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
"""


def _run(spark: SparkSession, kind: str, tables_dir: str, name: str, state_dir: str | None) -> DataFrame:
    base = state_dir or work_dir(spark, name)
    return counts.run_counts(
        spark, kind, table_files(tables_dir, counts.SPECS[kind].table), os.path.join(base, "sink"), os.path.join(base, "checkpoint")
    )


def word_count_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running alnum word count over text_lines read as a stream."""
    return _run(spark, "word_count", tables_dir, "word_count_stream", state_dir)


def log_stream_hourly_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running requests per written hour over access_lines read as a stream."""
    return _run(spark, "hourly", tables_dir, "log_stream_hourly_counts", state_dir)


def log_stream_url_windows(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running per-URL counts in 10-minute windows of the written time."""
    return _run(spark, "url_windows", tables_dir, "log_stream_url_windows", state_dir).select(
        "window_start", "window_end", "url", "count"
    )


def review_stream_sentiment_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running review counts per sentiment label over reviews read as a stream."""
    return _run(spark, "sentiment", tables_dir, "review_stream_sentiment_counts", state_dir)


def sales_stream_category_revenue(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running revenue per category over shop_sales read as a stream."""
    return _run(spark, "category_revenue", tables_dir, "sales_stream_category_revenue", state_dir)


def upsert_daily_category_revenue(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Revenue per (day, category) kept by merging each arriving batch of sales."""
    base = state_dir or work_dir(spark, "upsert_daily_category_revenue")
    return merge.merge_stream(
        spark, table_files(tables_dir, "shop_sales"), os.path.join(base, "target"), os.path.join(base, "checkpoint")
    )


def live_sessions(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Visits of each client over access_lines read as a stream, and whether they are closed."""
    base = state_dir or work_dir(spark, "live_sessions")
    return visits.run_visits(
        spark, table_files(tables_dir, "access_lines"), os.path.join(base, "sink"), os.path.join(base, "checkpoint")
    )
