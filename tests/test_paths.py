"""Frequent paths against a plain count of all runs of URLs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fourfold.operators.paths import frequent_paths, visit_steps

MINUTE_US = 60_000_000


def _plain(requests, gap_minutes, least):
    visits = []
    before = None
    for ip, us, url in sorted(set(requests)):
        if before is None or before[0] != ip or us - before[1] > gap_minutes * MINUTE_US:
            visits.append([url])
        elif url != before[2]:
            visits[-1].append(url)
        before = (ip, us, url)
    held = Counter()
    for urls in visits:
        held.update({tuple(urls[i:j]) for i in range(len(urls)) for j in range(i + 2, len(urls) + 1)})
    return sorted((" ".join(path), len(path), n) for path, n in held.items() if n >= least)


def _paths(spark, requests, busy_from=100_000, **options):
    visited = spark.createDataFrame(requests, "ip string, us bigint, url string").distinct()
    return sorted(map(tuple, frequent_paths(visit_steps(visited, busy_from=busy_from), **options).collect()))


@pytest.mark.parametrize("busy_from", [1, 35, 100_000])  # all clients cut into buckets, some, none
def test_paths_of_any_length_match_a_plain_count(spark, busy_from):
    rng = random.Random(5)
    requests = []
    for client in range(12):
        us = 0
        for _ in range(40):
            # many requests in one instant, some exactly at the longest gap
            us += rng.choice([0, 0, 1_000_000, 4 * MINUTE_US, 30 * MINUTE_US, 31 * MINUTE_US])
            requests.append((f"c{client}", us, rng.choice("aaabbc")))
    requests += requests[:50]
    expected = _plain(requests, 30, 2)
    assert max(length for _, length, _ in expected) >= 5
    per_client = Counter(ip for ip, _, _ in set(requests)).values()
    assert min(per_client) < 35 <= max(per_client)
    assert _paths(spark, requests, busy_from) == expected


def test_a_path_needs_its_share_of_visits(spark):
    requests = [(f"c{i}", t, url) for i in range(40) for t, url in enumerate(["x", "y"] if i < 4 else [f"p{i}", f"q{i}"])]
    assert _paths(spark, requests, one_in=10) == [("x y", 2, 4)]
    assert _paths(spark, requests, one_in=9) == []


def test_no_requests_give_no_paths(spark):
    assert _paths(spark, []) == []
    assert _paths(spark, [("c", 0, "/a")]) == []


def test_requests_without_a_client_make_no_visit(spark):
    requests = [(ip, t, url) for ip in ("c", "d", None) for t, url in enumerate(["x", "y", "z"])]
    assert _paths(spark, requests) == [("x y", 2, 2), ("x y z", 3, 2), ("y z", 2, 2)]


@pytest.fixture
def no_small_tables(spark):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_requests_are_shuffled_once(spark, no_small_tables, tmp_path):
    requests = [(f"c{i}", t * MINUTE_US, f"p{t}") for i in range(5) for t in range(20)]
    spark.createDataFrame(requests, "ip string, us bigint, url string").write.parquet(str(tmp_path / "visits"))
    steps = visit_steps(spark.read.parquet(str(tmp_path / "visits")))
    assert len(steps.collect()) == 100
    plan = steps._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    # the requests, read again for the summaries; the summaries to their client and back
    assert len(shuffles) == 4
    assert sum("ReusedExchange" in line for line in shuffles) == 1
