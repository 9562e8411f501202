"""Funnels against walking through each user's events in plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from fourfold.operators import events as ops
from fourfold.plans import events as plans
from fourfold.sources.tables import read_table


def plain(events: list[tuple]) -> set[tuple]:
    """Search forward for each next step, for every user."""
    times = collections.defaultdict(set)
    for user, at, kind in events:
        if user is not None and at is not None:
            times[user, kind].add(at)
    out = set()
    for user in {u for u, kind in times if kind == "view"}:
        last, attempt = None, 1
        while True:
            steps = []
            for kind in ops.STEPS:
                later = [t for t in times[user, kind] if last is None or t > last]
                if not later:
                    break
                last = min(later)
                steps.append(last)
            if steps:
                out.add((user, attempt, *steps, *[None] * (3 - len(steps))))
            if len(steps) < 3:
                break
            attempt += 1
    return out


def test_funnels_with_equal_times_and_repeats(spark):
    draw = random.Random(1)
    start = dt.datetime(2025, 3, 30, 1, 59)
    kinds = [*ops.STEPS, "signup", "View", None]
    rows = [(draw.choice([1, 2, 3, 4, None]), start + dt.timedelta(seconds=draw.randint(0, 150)), draw.choice(kinds), "x") for _ in range(700)]
    rows += [(5, start, "click", "x"), (6, start, "view", "x"), (7, None, "view", "x")]
    table = spark.createDataFrame(rows + rows[:50], "user_id bigint, ts timestamp_ntz, event_type string, attempt string").repartition(4)
    assert {tuple(r) for r in ops.funnels(table).collect()} == plain([r[:3] for r in rows])
    assert ops.funnels(table.limit(0)).count() == 0


def test_table_function_in_sql(spark):
    rows = [(1, dt.datetime(2025, 1, 1, 0, k), kind) for k, kind in enumerate(["view", "click", "purchase", "view"])]
    spark.createDataFrame(rows, "user_id bigint, ts timestamp_ntz, event_type string").createOrReplaceTempView("shop_events")
    spark.udtf.register("funnel_attempts", ops.FunnelAttempts)
    got = spark.sql("SELECT * FROM funnel_attempts(TABLE(shop_events) PARTITION BY user_id ORDER BY ts)")
    assert {tuple(r) for r in got.collect()} == plain(rows)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_job(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rows = read_table(spark, tables, "events").selectExpr("user_id", "cast(ts as timestamp_ntz)", "event_type").collect()
    got = [tuple(r) for r in plans.event_funnels(spark, tables).collect()]
    assert set(got) == plain([tuple(r) for r in rows]) and len(got) == len(set(got))
