"""Revenue analyses of sale lines.

Input columns: transaction_id, product_id, product_name, category,
quantity (int), price (double), seller_id, region, sold_at (timestamp_ntz),
customer_id. Line revenue is quantity × price with the price as an exact
two-decimal amount; sums stay decimal until the result is reported, so the
totals do not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fourfold.functions.money import line_revenue, revenue_sum
from fourfold.operators.keyed import top_k, top_k_per_group

SALE_COLUMNS = (
    "transaction_id", "product_id", "product_name", "category", "quantity",
    "price", "seller_id", "region", "sold_at", "customer_id",
)


def with_line_revenue(sales: DataFrame, name: str = "line_revenue") -> DataFrame:
    """Add the exact decimal(28,2) line revenue (null if quantity or price is)."""
    return sales.withColumn(name, line_revenue("quantity", "price"))


def _measures() -> list[Column]:
    return [
        revenue_sum("line_revenue").alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    ]


def revenue_by(sales: DataFrame, key: str) -> DataFrame:
    """``(key, revenue, units, lines)`` per non-null key, revenue descending.

    Keys are compared exactly as stored (case and spaces matter).
    """
    return (
        with_line_revenue(sales)
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*_measures())
        .orderBy(F.desc("revenue"), F.asc(key))
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """``(month, revenue, units, lines)`` per calendar month, month ascending."""
    return (
        with_line_revenue(sales)
        .where(F.col("sold_at").isNotNull())
        .groupBy(F.trunc(F.to_date("sold_at"), "month").alias("month"))
        .agg(*_measures())
        .orderBy("month")
    )


def revenue_cube(sales: DataFrame) -> DataFrame:
    """Revenue by category and region with every subtotal and a grand total.

    ``level`` is 'detail', 'category' (all regions), 'region' (all
    categories) or 'all', which tells a subtotal from a null data value.
    """
    level = (
        F.when(F.grouping_id() == 0, "detail")
        .when(F.grouping_id() == 1, "category")
        .when(F.grouping_id() == 2, "region")
        .otherwise("all")
    )
    return (
        with_line_revenue(sales)
        .cube("category", "region")
        .agg(level.alias("level"), revenue_sum("line_revenue").alias("revenue"))
        .select("level", "category", "region", "revenue")
    )


def _revenue_per(sales: DataFrame, keys: list[str]) -> DataFrame:
    df = with_line_revenue(sales)
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(revenue_sum("line_revenue").alias("revenue"))


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, product_name, revenue)``: the ``k`` names with most revenue."""
    per_name = _revenue_per(sales, ["product_name"])
    return top_k(per_name, k, [F.desc("revenue"), F.asc("product_name")]).select("rank", "product_name", "revenue")


def top_products_per_category(sales: DataFrame, k: int = 3) -> DataFrame:
    """``(category, rank, product_name, revenue)``: top ``k`` names per category."""
    per = _revenue_per(sales, ["category", "product_name"])
    return top_k_per_group(per, ["category"], k, [F.desc("revenue"), F.asc("product_name")]).select(
        "category", "rank", "product_name", "revenue"
    )


def seller_rank_by_region(sales: DataFrame) -> DataFrame:
    """``(region, seller_id, revenue, rank)``: dense rank of revenue per region."""
    per = _revenue_per(sales, ["region", "seller_id"])
    w = Window.partitionBy("region").orderBy(F.desc("revenue"))
    return per.withColumn("rank", F.dense_rank().over(w).cast("int"))


def _daily(sales: DataFrame) -> DataFrame:
    return (
        with_line_revenue(sales)
        .where(F.col("sold_at").isNotNull())
        .groupBy(F.to_date("sold_at").alias("day"))
        .agg(F.coalesce(F.sum("line_revenue"), F.lit(0).cast("decimal(38,2)")).alias("rev"))
    )


def daily_revenue_running_total(sales: DataFrame) -> DataFrame:
    """``(day, revenue, cumulative_revenue)`` per day with sales, day ascending.

    The running sum is exact (decimal). Its window orders one row per
    calendar day, so it stays small however many sales there are.
    """
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        _daily(sales)
        .select(
            "day",
            F.col("rev").cast("double").alias("revenue"),
            F.sum("rev").over(w).cast("double").alias("cumulative_revenue"),
        )
        .orderBy("day")
    )


def daily_revenue_moving_avg(sales: DataFrame, days: int = 7) -> DataFrame:
    """``(day, revenue, avg_7d)``: revenue of the ``days`` calendar days ending
    on each day with sales, divided by ``days`` (days without sales count as
    zero). One row per calendar day enters the window."""
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_no).rangeBetween(-(days - 1), 0)
    return (
        _daily(sales)
        .select(
            "day",
            F.col("rev").cast("double").alias("revenue"),
            (F.sum("rev").over(w).cast("double") / days).alias("avg_7d"),
        )
        .orderBy("day")
    )


def revenue_share_by_category(sales: DataFrame) -> DataFrame:
    """``(category, revenue, share_pct)``; a null category is its own group."""
    per = with_line_revenue(sales).groupBy("category").agg(
        F.coalesce(F.sum("line_revenue"), F.lit(0).cast("decimal(38,2)")).alias("rev")
    )
    total = F.sum("rev").over(Window.partitionBy())  # one row per category
    return per.select(
        "category",
        F.col("rev").cast("double").alias("revenue"),
        (F.try_divide(F.col("rev").cast("double"), total.cast("double")) * 100.0).alias("share_pct"),
    )


def duplicate_transactions(sales: DataFrame) -> DataFrame:
    """``(transaction_id, rows, distinct_rows)`` for ids on two or more rows.

    Rows are first reduced to distinct rows (nulls equal) with their
    multiplicity, so the id-level count needs no distinct aggregation. A row is
    told from others of its id by 128 bits of hashes over all its columns, so
    the columns themselves are not shuffled.
    """
    # a hash passes over nulls, so which columns are null is hashed too
    row = [*SALE_COLUMNS, *(F.isnull(c) for c in SALE_COLUMNS)]
    hashes = [F.xxhash64(F.lit(seed), *row).alias(f"hash{seed}") for seed in (1, 2)]
    distinct_rows = sales.groupBy("transaction_id", *hashes).agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct_rows.groupBy("transaction_id")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
    )


def dedup_sales(sales: DataFrame) -> DataFrame:
    """Every distinct row once (all ten columns, nulls equal)."""
    return sales.select(*SALE_COLUMNS).dropDuplicates()


def customer_purchase_summary(sales: DataFrame) -> DataFrame:
    """Per non-null customer: lines, first and last purchase, revenue."""
    return (
        with_line_revenue(sales)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("sold_at").alias("first_purchase"),
            F.max("sold_at").alias("last_purchase"),
            revenue_sum("line_revenue").alias("revenue"),
        )
    )


def approx_median_line_value(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: lines and approximate p50 and p95 of line revenue.

    Each value is an actual line revenue whose rank is within ``1/accuracy``
    of the lines of the target rank.
    """
    q = F.percentile_approx(F.col("line_revenue"), [0.5, 0.95], accuracy)
    return (
        with_line_revenue(sales)
        .where(F.col("line_revenue").isNotNull() & F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select("category", "lines", F.col("q")[0].cast("double").alias("p50"),
                F.col("q")[1].cast("double").alias("p95"))
    )


def approx_distinct_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per region (null is a group): lines and estimated distinct customers."""
    return sales.groupBy("region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).alias("customers_est"),
    )


def partitioned_load(sales: DataFrame) -> DataFrame:
    """All ten columns plus ``day`` (date of sold_at) and ``line_revenue``."""
    return sales.select(
        *SALE_COLUMNS,
        F.to_date("sold_at").alias("day"),
        line_revenue("quantity", "price").alias("line_revenue"),
    )


def daily_category_revenue(sales: DataFrame) -> DataFrame:
    """``(day, category, revenue, lines)`` with exact decimal revenue.

    Rows with no sale time or no category are left out.
    """
    return (
        with_line_revenue(sales)
        .where(F.col("sold_at").isNotNull() & F.col("category").isNotNull())
        .groupBy(F.to_date("sold_at").alias("day"), "category")
        .agg(
            F.coalesce(F.sum("line_revenue"), F.lit(0).cast("decimal(38,2)")).alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def baskets(sales: DataFrame) -> DataFrame:
    """``(products, customers)``: each set of product names that some customers
    have bought over time, and how many customers bought exactly that set.

    Returns, guests and unknown quantities are no purchases. A set is at most
    as long as the catalogue, however much a customer buys.
    """
    bought = sales.where("customer_id IS NOT NULL AND product_name IS NOT NULL AND quantity > 0")
    sets = bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_name")).alias("products"))
    return sets.groupBy("products").agg(F.count(F.lit(1)).alias("customers"))


def products_bought_together(sets: DataFrame) -> DataFrame:
    """How many customers bought both products of each pair, and the pair's lift.

    ``sets`` is as ``baskets`` gives it. Pairs are formed once for each set of
    products, not for each customer. Returns ``(product_a, product_b,
    customers, customers_a, customers_b, lift)`` with ``product_a`` the lower name.
    """
    everyone = sets.agg(F.sum("customers")).scalar()
    buyers = sets.select(F.explode("products").alias("product"), "customers").groupBy("product").agg(
        F.sum("customers").alias("buyers")
    )
    first = sets.select("customers", "products", F.posexplode("products").alias("i", "product_a"))
    pairs = first.select(
        "customers", "product_a", F.explode(F.expr("slice(products, i + 2, size(products))")).alias("product_b")
    ).groupBy("product_a", "product_b").agg(F.sum("customers").alias("customers"))
    a = buyers.select(F.col("product").alias("product_a"), F.col("buyers").alias("customers_a"))
    b = buyers.select(F.col("product").alias("product_b"), F.col("buyers").alias("customers_b"))
    lift = F.col("customers") / F.col("customers_a") * (everyone / F.col("customers_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "customers", "customers_a", "customers_b", lift.alias("lift")
    )


def customer_retention(sales: DataFrame) -> DataFrame:
    """``(cohort, months_later, customers, cohort_size, retention)``: of the
    customers who first bought in a month, how many bought in each later one.

    Each customer is reduced to the set of months in which they bought; the
    rest works on one row per pair of months.
    """
    bought = sales.where("customer_id IS NOT NULL AND sold_at IS NOT NULL AND quantity > 0")
    month = F.year("sold_at") * 12 + F.month("sold_at") - 1
    active = bought.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    cohorts = active.select(F.array_min("months").alias("first"), F.explode("months").alias("month")).groupBy(
        "first", (F.col("month") - F.col("first")).alias("months_later")
    ).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return cohorts.withColumn("cohort_size", size).select(
        F.expr("make_date(first div 12, first % 12 + 1, 1)").alias("cohort"), "months_later", "customers",
        "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )
