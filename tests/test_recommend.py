"""Recommendations: right group, nothing bought already, all that is left."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from fourfold.operators import recommend
from fourfold.plans import sales


@pytest.fixture(scope="module")
def groups(spark):
    """Two groups of 500 customers, each with its own 50 products."""
    rng = random.Random(3)
    rows = [(f"{g}-{c}", f"{g}-{p}") for g in "ab" for c in range(500) for p in rng.sample(range(50), 10)]
    return spark.createDataFrame(rows, "customer_id string, product_id string")


def test_customers_are_offered_products_of_their_group(groups):
    offers = recommend.recommend(groups).collect()
    assert len(offers) == 10_000
    assert sum(r["customer_id"][0] == r["product_id"][0] for r in offers) >= 9_500


def test_hidden_purchases_are_found_more_often_than_by_sales_rank(groups):
    hits = recommend.held_out_hits(groups)
    assert hits["recommended"] > 1.5 * hits["most_bought"] > 0, hits


def test_a_catalogue_in_small_blocks_gives_whole_offers(groups, monkeypatch):
    some = groups.where("customer_id LIKE '%-1_'")
    customers = some.select("customer_id").distinct().count()
    monkeypatch.setattr(recommend, "CATALOGUE_BLOCK", 7)
    monkeypatch.setattr(recommend, "SCORES_AT_ONCE", 20)
    offers = defaultdict(list)
    for customer, rank, product in sorted(map(tuple, recommend.recommend(some).collect())):
        offers[customer].append((rank, product))
    bought = set(map(tuple, some.collect()))
    assert len(offers) == customers
    assert all([r for r, _ in row] == list(range(1, 11)) for row in offers.values())
    assert not any((c, p) in bought for c, row in offers.items() for _, p in row)
    near = [c[0] == p[0] for c, row in offers.items() for _, p in row]
    assert sum(near) >= 0.9 * len(near)


def test_heavy_buyers_get_all_that_is_left(spark):
    rows = [("all", f"p{i}", 1) for i in range(12)] + [("most", f"p{i}", 2) for i in range(9)] + [("one", "p0", 1)] * 3
    rows += [("one", "returned", -1), (None, "guest", 1), ("nobody", None, 1), ("unsure", "p1", None)]
    table = spark.createDataFrame(rows, "customer_id string, product_id string, quantity int")
    got = defaultdict(set)
    for customer, _, product in recommend.recommend(recommend.purchases(table)).collect():
        got[customer].add(product)
    assert got.keys() == {"most", "one"}
    assert got["most"] == {"p9", "p10", "p11"}
    assert len(got["one"]) == 10 and got["one"] <= {f"p{i}" for i in range(1, 12)}


def test_no_purchases_give_no_offers(spark):
    assert recommend.recommend(spark.createDataFrame([], "customer_id string, product_id string")).count() == 0


def test_every_customer_of_the_sales_table_gets_ten(spark, odd):
    bought = recommend.purchases(sales.read_table(spark, odd, "shop_sales"))
    offers = sales.product_recommendations(spark, odd)
    assert offers.count() == 10 * bought.select("customer_id").distinct().count()
    assert offers.join(bought, ["customer_id", "product_id"]).isEmpty()
