"""PageRank over client URL transitions, checked against a dense solve."""

from __future__ import annotations

import datetime as dt

import numpy as np

from fourfold.operators import graph
from fourfold.operators import logs as ops


def test_transition_edges_follow_each_client_across_hours(spark):
    line = '{ip} - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" 200 1'
    base = dt.datetime(2025, 10, 1, 9, 50)
    visits = [("a", 0, "/x"), ("a", 5, "/y"), ("a", 15, "/z"), ("a", 200, "/z"), ("a", 201, "/x"),
              ("b", 0, "/y"), ("b", 0, "/x"), ("c", 3, "/q")]
    rows = [(line.format(ip=ip, t=base + dt.timedelta(minutes=m), url=u),) for ip, m, u in visits]
    parsed = ops.parse_strict(spark.createDataFrame(rows, "value string"))
    got = sorted(tuple(r) for r in graph.transition_edges(graph.visits(parsed)).collect())
    # b's two requests share a time and are ordered by url: /x then /y
    assert got == [("/x", "/y", 2), ("/y", "/z", 1), ("/z", "/x", 1)]


def test_pagerank_matches_dense_power_iteration(spark):
    edges = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1), ("d", "a", 3)]
    nodes = ["a", "b", "c", "d", "e"]  # e has no edges at all
    e_df = spark.createDataFrame(edges, "src string, dst string, weight bigint")
    n_df = spark.createDataFrame([(u,) for u in nodes], "url string")
    got = {r["url"]: r["rank"] for r in graph.pagerank(e_df, n_df, tol=1e-10).collect()}
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = {}
    for s, _, w in edges:
        out[s] = out.get(s, 0) + w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    r = np.full(n, 1 / n)
    for _ in range(2000):
        dangling = sum(r[idx[u]] for u in nodes if u not in out)
        r = (1 - 0.85) / n + 0.85 * (m @ r + dangling / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for u in nodes:
        assert abs(got[u] - r[idx[u]]) < 1e-8


def test_ranks_settle_in_few_steps(spark):
    rng = np.random.default_rng(3)
    edges = [(f"/{a}", f"/{b}", 1) for a in range(60) for b in rng.choice(60, 8, replace=False).tolist() if a != b]
    nodes = spark.createDataFrame([(f"/{a}",) for a in range(60)], "url string")
    ranks = graph.pagerank(spark.createDataFrame(edges, "src string, dst string, weight bigint"), nodes, max_iter=60).collect()
    rank = {r["url"]: r["rank"] for r in ranks}
    out = {a: [d for s, d, _ in edges if s == a] for a in rank}
    for url in rank:
        assert abs(rank[url] - 0.15 / 60 - 0.85 * sum(rank[a] / len(out[a]) for a in rank if url in out[a])) < 1e-9
