"""Physical plans: no Python evaluation, pushed-down scans, no global sort under top-k."""

from __future__ import annotations

import pytest

from fourfold.plans import logs, reviews, sales, text


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [text.top_words, text.corpus_totals, logs.top_urls, logs.hourly_unique_ips, logs.ip_sessions,
     reviews.sentiment_by_product, reviews.top_words_by_sentiment, sales.sales_revenue_by_category,
     sales.revenue_cube, sales.daily_revenue_moving_avg, sales.category_revenue_job],
)
def test_no_python_in_plans(spark, sf0001, fn):
    plan = plan_text(fn(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, node


@pytest.mark.parametrize("fn", [text.top_words, logs.top_urls, logs.top_ips, logs.peak_minutes])
def test_global_top_k_is_take_ordered(spark, sf0001, fn):
    plan = plan_text(fn(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(sales.revenue_by_region(spark, sf0001))
    assert "ReadSchema: struct<quantity:int,price:double,region:string>" in plan
    assert "sold_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_group_limit_before_shuffle_for_per_label_top_k(spark, sf0001):
    plan = plan_text(reviews.top_words_by_sentiment(spark, sf0001))
    assert "WindowGroupLimit" in plan
