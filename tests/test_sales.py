"""Revenue analyses and transaction validation on tables built here."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fourfold.operators import keyed
from fourfold.operators import sales as ops
from fourfold.operators import transactions as tx
from fourfold.plans import sales as plans
from fourfold.sources.generate import generate_sales, generate_transactions

SALES_SCHEMA = (
    "transaction_id string, product_id string, product_name string, category string, quantity int, "
    "price double, seller_id string, region string, sold_at timestamp_ntz, customer_id string"
)


def sale(tid, name, cat, q, p, region="North", day=1, cust="c1", seller="S1"):
    t = None if day is None else dt.datetime(2025, 1, day, 12, 0)
    return (tid, "SKU", name, cat, q, p, seller, region, t, cust)


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        sale("T1", "A", "X", 3, 0.1, day=1),
        sale("T2", "A", "X", 1, 0.2, day=1),
        sale("T3", "B", "X", 2, 10.05, region="north", day=3),
        sale("T4", "C", "Y", None, 5.0, day=3),
        sale("T5", "C", None, 1, 7.5, region=None, day=10, cust=None),
        sale("T5", "C", None, 1, 7.5, region=None, day=10, cust=None),
        sale("T6", None, "Y", -1, 4.0, day=None),
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_revenue_is_exact_decimal(sales):
    got = {r["category"]: (r["revenue"], r["units"], r["lines"]) for r in ops.revenue_by(sales, "category").collect()}
    # 3 x 0.1 + 1 x 0.2 + 2 x 10.05 is exactly 20.6; a double sum gives 20.599999999999998
    assert got == {"X": (20.6, 6, 3), "Y": (-4.0, -1, 2)}


def test_regions_compare_exactly(sales):
    got = {r["region"] for r in ops.revenue_by(sales, "region").collect()}
    assert got == {"North", "north"}


def test_cube_levels(sales):
    got = {(r["level"], r["category"], r["region"]): r["revenue"] for r in ops.revenue_cube(sales).collect()}
    total = 0.3 + 0.2 + 20.1 + 15.0 - 4.0
    assert got[("all", None, None)] == pytest.approx(total)
    assert got[("detail", None, None)] == pytest.approx(15.0)  # null category and region are data values
    assert got[("category", None, None)] == pytest.approx(15.0)
    assert got[("region", None, "north")] == pytest.approx(20.1)


def test_moving_average_counts_missing_days_as_zero(sales):
    got = {r["day"]: (r["revenue"], r["avg_7d"]) for r in ops.daily_revenue_moving_avg(sales, 7).collect()}
    assert got[dt.date(2025, 1, 1)] == pytest.approx((0.5, 0.5 / 7))
    assert got[dt.date(2025, 1, 3)] == pytest.approx((20.1, 20.6 / 7))
    assert got[dt.date(2025, 1, 10)] == pytest.approx((15.0, 15.0 / 7))
    run = [r["cumulative_revenue"] for r in ops.daily_revenue_running_total(sales).collect()]
    assert run == pytest.approx([0.5, 20.6, 35.6])


def test_duplicates_and_dedup(sales):
    dup = [tuple(r) for r in ops.duplicate_transactions(sales).collect()]
    assert dup == [("T5", 2, 1)]
    assert ops.dedup_sales(sales).count() == 6


def test_duplicates_differ_in_any_column_and_in_nulls(spark, sales):
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sales.select(*ops.SALE_COLUMNS).schema)
    when = dt.datetime(2025, 1, 1, 0, 0, 0, 1)
    row = ("T", "P", "N", "C", 1, 0.0, "S", "R", when, "K")
    others = ["P2", "N2", "C2", 2, 0.5, "S2", "R2", when.replace(microsecond=2), "K2"]
    changed = [row[:i] + (v,) + row[i + 1:] for i, v in enumerate(others, 1)]
    nulls = [row[:i] + (None,) + row[i + 1:] for i in range(1, 10)]
    # the same text in the next column, equal zeros, equal not-a-numbers, no id
    moved = [("M", "x", None, *row[3:]), ("M", None, "x", *row[3:])]
    equal = [("Z", *row[1:5], v, *row[6:]) for v in (0.0, -0.0)] + [("Q", *row[1:5], float("nan"), *row[6:])] * 2
    rows = [row, row, *changed, *nulls, *moved, *equal, (None, *row[1:]), (None, *row[1:]), ("one", *row[1:])]
    found = ops.duplicate_transactions(spark.createDataFrame(rows, types))
    assert {r["transaction_id"]: (r["rows"], r["distinct_rows"]) for r in found.collect()} == {
        "T": (20, 19), "M": (2, 2), "Z": (2, 1), "Q": (2, 1), None: (2, 1)
    }
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert shuffles and not any("product_name" in line or "customer_id" in line for line in shuffles)


def test_ranks(sales):
    top = ops.top_products_per_category(sales, 3).collect()
    assert [(r["category"], r["rank"], r["product_name"]) for r in sorted(top, key=lambda r: (r["category"], r["rank"]))] == [
        ("X", 1, "B"), ("X", 2, "A"), ("Y", 1, "C")
    ]
    ranks = {(r["region"], r["seller_id"]): r["rank"] for r in ops.seller_rank_by_region(sales).collect()}
    assert ranks == {("North", "S1"): 1, ("north", "S1"): 1}


def test_keyed_sum_and_median(sales):
    sums = [tuple(r) for r in keyed.aggregate_by_key(sales, "seller_id", F.col("quantity").cast("bigint")).collect()]
    assert sums == [("S1", 7)]
    med = {r["key"]: r["value"] for r in keyed.reduce_by_key(
        ops.with_line_revenue(sales), "category", "line_revenue", lambda v: F.median(v).cast("double")).collect()}
    assert med == {"X": pytest.approx(0.3), "Y": pytest.approx(-4.0)}


def test_partitioned_load_replaces_only_its_days(spark, sales, tmp_path):
    path = str(tmp_path / "by_day")
    plans.load_partitioned(sales, path)
    one_day = sales.where(F.to_date("sold_at") == F.lit("2025-01-03").cast("date")).limit(1)
    stored = plans.load_partitioned(one_day, path)
    per_day = {r["day"]: r["count"] for r in stored.groupBy("day").count().collect()}
    assert per_day == {dt.date(2025, 1, 1): 2, dt.date(2025, 1, 3): 1, dt.date(2025, 1, 10): 2, None: 1}
    assert stored.schema["line_revenue"].dataType.simpleString() == "decimal(28,2)"


@pytest.mark.parametrize(
    "q, p, reason",
    [
        ("3", "189.90", None), (" 2 ", "10", None), ("2.5", "1.10", None), ("-1", "5", None),
        ("", "1", "bad_quantity"), ("dois", "1", "bad_quantity"), ("1O", "1", "bad_quantity"),
        ("1", "N/A", "bad_price"), ("1", "189,90", "bad_price"), ("abc", "", "bad_both"),
    ],
)
def test_transaction_validation(spark, q, p, reason):
    df = spark.createDataFrame([("T1", "Arroz", "Alimentos", q, p)], "transaction_id string, product string, "
                               "category string, quantity string, price string")
    assert tx.with_validation(df).first()["reason"] == reason


def test_category_revenue_rounds_half_up_and_keeps_case(spark, tmp_path):
    rows = [("T1", "a", "Casa", "1", "0.005"), ("T2", "a", "Casa", "1", "0.0"), ("T3", "b", "casa", "2", "1.10"),
            ("T4", "b", "Casa ", "1", "x")]
    df = spark.createDataFrame(rows, "transaction_id string, product string, category string, quantity string, "
                               "price string")
    got = {r["Categoria"]: r["Receita_Total"] for r in tx.category_revenue(df).collect()}
    assert got == {"Casa": Decimal("0.01"), "casa": Decimal("2.20")}
    out = str(tmp_path / "job")
    csv_path = str(tmp_path / "in.csv")
    df.coalesce(1).write.option("header", True).csv(csv_path)
    res = plans.category_revenue_from_csv(spark, csv_path, out)
    assert {r["Categoria"] for r in res.collect()} == {"Casa", "casa"}
    written = [f for f in os.listdir(os.path.join(out, "category_revenue")) if f.endswith(".csv")]
    text = open(os.path.join(out, "category_revenue", written[0]), encoding="utf-8").read().splitlines()
    assert text[0] == "Categoria,Receita_Total" and text[1] == "casa,2.20"
    assert {r["reason"] for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()} == {"bad_price"}


def test_top_products_from_csv_with_declared_schema(spark, sales, tmp_path):
    csv_path = str(tmp_path / "sales.csv")
    sales.coalesce(1).write.option("header", True).csv(csv_path)
    top = plans.top_products_from_csv(spark, csv_path, str(tmp_path / "out"), 2).collect()
    assert [(r["rank"], r["product_name"]) for r in top] == [(1, "B"), (2, "C")]


def test_generators_do_not_depend_on_partitioning(spark):
    a = sorted(tuple(r) for r in generate_transactions(spark, 500, seed=3, partitions=1).collect())
    b = sorted(tuple(r) for r in generate_transactions(spark, 500, seed=3, partitions=7).collect())
    assert a == b and a[0][0] == "T0001"
    assert {r[3] for r in a} <= {"1", "2", "3", "4", "5"}
    s = generate_sales(spark, 300, seed=1, partitions=4)
    stats = s.agg(F.min("quantity"), F.max("quantity"), F.min("price"), F.max("price"), F.countDistinct("region")).first()
    assert stats[0] >= 1 and stats[1] <= 10 and stats[2] >= 10 and stats[3] <= 500 and stats[4] <= 4
    assert s.where("transaction_id = 'T2'").first()["timestamp"] == dt.datetime(2025, 1, 1, 0, 2)


def test_reduce_by_key_accepts_a_grouped_pandas_reducer(spark, sales):
    @F.pandas_udf("double")
    def middle(v: pd.Series) -> float:
        return float(v.astype(float).median())

    got = {r["key"]: r["value"] for r in keyed.reduce_by_key(
        ops.with_line_revenue(sales), "category", "line_revenue", middle).collect()}
    assert got == {"X": pytest.approx(0.3), "Y": pytest.approx(-4.0)}


def test_category_revenue_matches_python_decimal_on_random_rows(spark):
    import random
    import re
    from decimal import ROUND_HALF_UP

    rnd = random.Random(3)
    qty = ["1", "2", " 3 ", "2.5", "-1", "", "dois", "1O", "0.125", "10"]
    price = ["189.90", "0.05", "9.99", "1", "N/A", "189,90", "", " 12.345 ", "-0.01", "1000.005"]
    cats = ["Casa", "casa", "Casa ", "Móveis"]
    # transaction rows made up for the test
    rows = [(f"T{i}", "p", rnd.choice(cats), rnd.choice(qty), rnd.choice(price)) for i in range(400)]
    df = spark.createDataFrame(rows, "transaction_id string, product string, category string, quantity string, "
                                     "price string")
    number = re.compile(r"-?[0-9]+(\.[0-9]+)?")
    want = {}
    for _, _, c, q, p in rows:
        q, p = q.strip(" "), p.strip(" ")
        if number.fullmatch(q) and number.fullmatch(p):
            want[c] = want.get(c, Decimal(0)) + Decimal(q) * Decimal(p)
    want = {c: v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for c, v in want.items()}
    got = {r["Categoria"]: r["Receita_Total"] for r in tx.category_revenue(df).collect()}
    assert got == want


def test_transaction_numbers_of_any_length(spark):
    """Totals equal Python's exact decimals, whatever the length of the numbers."""
    import random
    from decimal import ROUND_HALF_UP, Decimal, localcontext

    from fourfold.operators import transactions as txns

    draw = random.Random(3)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    number = lambda: draw.choice(["", "-"]) + digits(draw.randint(1, 17)) + draw.choice(["", "." + digits(draw.randint(1, 2)), "." + digits(draw.randint(1, 14))])
    rows = [
        ("a", "3", "0.1234567891"), ("a", "1234567890123456789", "189.90"), ("b", " -0.005 ", "1"), ("c", "1", "0.004999999999999999"),
        ("d", "0" * 60 + "7", "2.50" + "0" * 5), ("e", "-1", "0.5"), ("e", "1", "0.495"), ("f", "-10", "0.0005"), ("f", "0", "-0"),
        *[(f"r{k % 7}", number(), number()) for k in range(200)],
    ]
    bad = [("a", "2", "N/A"), ("a", "1\n", "3"), ("z", None, "1"), ("z", "1.", ".5")]
    table = spark.createDataFrame([("t", "p" + c, c, q, p) for c, q, p in rows + bad], "transaction_id string, product string, category string, quantity string, price string")
    with localcontext() as exact:
        exact.prec = 200
        revenue, units = {}, {}
        for c, q, p in rows:
            revenue[c] = revenue.get(c, 0) + Decimal(q.strip()) * Decimal(p.strip())
            units["p" + c] = units.get("p" + c, 0) + Decimal(q.strip())
        rounded = lambda totals, places: {k: v.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP) for k, v in totals.items()}
        revenue, units = rounded(revenue, 2), rounded(units, 3)
    assert {r["Categoria"]: r["Receita_Total"] for r in txns.category_revenue(table).collect()} == revenue
    assert {r["product"]: r["units"] for r in txns.revenue_by_product(table).collect()} == units
    assert txns.quarantine(table).count() == len(bad)


def test_transaction_totals_beyond_any_decimal(spark):
    """A total that no decimal can hold is null and leaves the others alone."""
    from decimal import Decimal

    from fourfold.operators import transactions as txns

    rows = [("big", "9" * 30, "9" * 30), ("big", "1", "1"), ("long", "1", "0." + "3" * 50), ("fine", "2", "2.25")]
    table = spark.createDataFrame([("t", "p", c, q, p) for c, q, p in rows], "transaction_id string, product string, category string, quantity string, price string")
    got = {r["Categoria"]: r["Receita_Total"] for r in txns.category_revenue(table).collect()}
    assert got == {"big": None, "long": Decimal("0.33"), "fine": Decimal("4.50")}


def test_unpriced_product_ranks_above_a_negative_one(spark, tmp_path):
    from fourfold.plans.sales import run_top_products_job

    rows = [("returned", -1, 5.0), ("unpriced", 1, None), ("sold", 1, 2.0)]
    sales = spark.createDataFrame(rows, "product_name string, quantity int, price double")
    assert [r["product_name"] for r in run_top_products_job(sales, str(tmp_path)).orderBy("rank").collect()] == ["sold", "unpriced", "returned"]


def test_approximate_sales_figures_within_bounds(spark, sf0001):
    from fourfold.plans import sales as plans

    table = plans._sales(spark, sf0001)
    exact = {r["region"]: r["n"] for r in table.groupBy("region").agg(F.countDistinct("customer_id").alias("n")).collect()}
    for row in plans.approx_distinct_customers(spark, sf0001).collect():
        assert abs(row["customers_est"] - exact[row["region"]]) <= max(2, 0.05 * exact[row["region"]])
    medians = plans.approx_median_line_value(spark, sf0001).collect()
    lines = table.selectExpr("category", "quantity * price AS v").where("v is not null")
    for row in medians:
        own = sorted(r["v"] for r in lines.where(F.col("category").eqNullSafe(row["category"])).collect())
        assert own[int(0.47 * len(own))] - 0.01 <= row["p50"] <= own[min(len(own) - 1, int(0.53 * len(own)) + 1)] + 0.01
