"""Sales jobs over ``shop_sales`` (sale lines) and ``retail_txns`` (CSV text).

Each public function takes a SparkSession and the folder holding the tables
and returns a DataFrame. ``top_products_job``, ``category_revenue_job``,
``dedup_sales`` and ``sales_load_partitioned`` also write their outputs. The
``*_SQL`` constants state the same results in DuckDB SQL; tests compare the
two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fourfold.operators import keyed, learn, recommend
from fourfold.operators import sales as ops
from fourfold.operators import transactions as tx
from fourfold.sources.sinks import materialize, work_dir, write_csv, write_parquet, write_partitioned
from fourfold.sources.tables import read_csv_text, read_csv_typed, read_table

# ---------------------------------------------------------------- DuckDB SQL
_LR = "(quantity::DECIMAL(10,0) * price::DECIMAL(17,2))"
_REV = f"coalesce(sum({_LR}), 0)::DOUBLE"


def _by_key_sql(key: str) -> str:
    return f"""
SELECT {key}, {_REV} AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units, count(*)::BIGINT AS lines
FROM shop_sales WHERE {key} IS NOT NULL GROUP BY {key}
"""


SALES_REVENUE_BY_CATEGORY_SQL = _by_key_sql("category")
REVENUE_BY_CUSTOMER_SQL = _by_key_sql("customer_id")
REVENUE_BY_REGION_SQL = _by_key_sql("region")
REVENUE_BY_SELLER_SQL = _by_key_sql("seller_id")

MONTHLY_REVENUE_SQL = f"""
SELECT date_trunc('month', sold_at)::DATE AS month, {_REV} AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units, count(*)::BIGINT AS lines
FROM shop_sales WHERE sold_at IS NOT NULL GROUP BY 1
"""

REVENUE_CUBE_SQL = f"""
SELECT CASE grouping(category, region) WHEN 0 THEN 'detail' WHEN 1 THEN 'category'
            WHEN 2 THEN 'region' ELSE 'all' END AS level,
       category, region, {_REV} AS revenue
FROM shop_sales GROUP BY CUBE (category, region)
"""

TOP_PRODUCTS_JOB_SQL = f"""
SELECT row_number() OVER (ORDER BY coalesce(sum({_LR}), 0) DESC, product_name)::INTEGER AS rank,
       product_name, {_REV} AS revenue
FROM shop_sales WHERE product_name IS NOT NULL GROUP BY product_name QUALIFY rank <= 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, row_number() OVER (PARTITION BY category ORDER BY {_REV} DESC, product_name)::INTEGER AS rank,
       product_name, {_REV} AS revenue
FROM shop_sales WHERE category IS NOT NULL AND product_name IS NOT NULL
GROUP BY category, product_name QUALIFY rank <= 3
"""

SELLER_RANK_BY_REGION_SQL = f"""
SELECT region, seller_id, {_REV} AS revenue,
       dense_rank() OVER (PARTITION BY region ORDER BY coalesce(sum({_LR}), 0) DESC)::INTEGER AS rank
FROM shop_sales WHERE region IS NOT NULL AND seller_id IS NOT NULL GROUP BY region, seller_id
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""
SELECT day, rev::DOUBLE AS revenue, (sum(rev) OVER (ORDER BY day))::DOUBLE AS cumulative_revenue
FROM (SELECT sold_at::DATE AS day, coalesce(sum({_LR}), 0) AS rev
      FROM shop_sales WHERE sold_at IS NOT NULL GROUP BY 1)
"""

DAILY_REVENUE_MOVING_AVG_SQL = f"""
SELECT day, rev::DOUBLE AS revenue,
       (sum(rev) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7)::DOUBLE AS avg_7d
FROM (SELECT sold_at::DATE AS day, coalesce(sum({_LR}), 0) AS rev
      FROM shop_sales WHERE sold_at IS NOT NULL GROUP BY 1)
"""

REVENUE_SHARE_BY_CATEGORY_SQL = f"""
SELECT category, rev::DOUBLE AS revenue, rev::DOUBLE / (sum(rev) OVER ())::DOUBLE * 100 AS share_pct
FROM (SELECT category, coalesce(sum({_LR}), 0) AS rev FROM shop_sales GROUP BY category)
"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT transaction_id, count(*)::BIGINT AS rows,
       count(DISTINCT (transaction_id, product_id, product_name, category, quantity, price,
                       seller_id, region, sold_at, customer_id))::BIGINT AS distinct_rows
FROM shop_sales GROUP BY transaction_id HAVING count(*) >= 2
"""

DEDUP_SALES_SQL = "SELECT DISTINCT * FROM shop_sales"

CUSTOMER_PURCHASE_SUMMARY_SQL = f"""
SELECT customer_id, count(*)::BIGINT AS lines, min(sold_at) AS first_purchase, max(sold_at) AS last_purchase,
       {_REV} AS revenue
FROM shop_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

SALES_LOAD_PARTITIONED_SQL = f"""
SELECT *, sold_at::DATE AS day, {_LR}::DECIMAL(28,2) AS line_revenue FROM shop_sales
"""

AGGREGATE_BY_KEY_SQL = """
SELECT seller_id AS key, sum(quantity)::BIGINT AS value FROM shop_sales WHERE seller_id IS NOT NULL GROUP BY seller_id
"""

REDUCE_BY_KEY_SQL = f"""
SELECT category AS key, median({_LR}::DOUBLE) AS value
FROM shop_sales WHERE category IS NOT NULL AND {_LR} IS NOT NULL GROUP BY category
"""

_VALID_TXNS = r"""
(SELECT *, trim(quantity, ' ')::DECIMAL(18,6) AS q, trim(price, ' ')::DECIMAL(18,6) AS p
 FROM retail_txns
 WHERE regexp_full_match(trim(quantity, ' '), '-?[0-9]+(\.[0-9]+)?')
   AND regexp_full_match(trim(price, ' '), '-?[0-9]+(\.[0-9]+)?'))
"""

CATEGORY_REVENUE_JOB_SQL = f"""
SELECT category AS Categoria, round(sum(q * p), 2)::DECIMAL(38,2) AS Receita_Total
FROM {_VALID_TXNS} GROUP BY category
"""

REVENUE_BY_PRODUCT_TXN_SQL = f"""
SELECT product, round(sum(q), 3)::DECIMAL(38,3) AS units, round(sum(q * p), 2)::DECIMAL(38,2) AS revenue,
       count(*)::BIGINT AS lines
FROM {_VALID_TXNS} GROUP BY product
"""

TXN_QUARANTINE_SQL = r"""
SELECT transaction_id, product, category, quantity, price,
       CASE WHEN NOT qv AND NOT pv THEN 'bad_both' WHEN NOT qv THEN 'bad_quantity' ELSE 'bad_price' END AS reason
FROM (SELECT *, coalesce(regexp_full_match(trim(quantity, ' '), '-?[0-9]+(\.[0-9]+)?'), false) AS qv,
                coalesce(regexp_full_match(trim(price, ' '), '-?[0-9]+(\.[0-9]+)?'), false) AS pv
      FROM retail_txns)
WHERE NOT (qv AND pv)
"""


# ------------------------------------------------------------------ helpers
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT customer_id, product_name FROM shop_sales
           WHERE customer_id IS NOT NULL AND product_name IS NOT NULL AND quantity > 0),
n AS (SELECT product_name, count(*) AS n FROM p GROUP BY 1),
ab AS (SELECT a.product_name AS a, b.product_name AS b, count(*) AS n
       FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.product_name < b.product_name GROUP BY ALL)
SELECT a AS product_a, b AS product_b, ab.n::BIGINT AS customers, x.n::BIGINT AS customers_a, y.n::BIGINT AS customers_b,
       ab.n::DOUBLE * (SELECT count(DISTINCT customer_id) FROM p) / (x.n * y.n) AS lift
FROM ab JOIN n x ON x.product_name = a JOIN n y ON y.product_name = b
"""

CUSTOMER_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT customer_id, date_trunc('month', sold_at)::DATE AS m FROM shop_sales
           WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL AND quantity > 0),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cohort FROM p),
s AS (SELECT cohort, count(DISTINCT customer_id) AS size FROM c GROUP BY 1)
SELECT cohort, datediff('month', cohort, m)::INTEGER AS months_later, count(*)::BIGINT AS customers,
       any_value(size)::BIGINT AS cohort_size, count(*) / any_value(size) AS retention
FROM c JOIN s USING (cohort) GROUP BY cohort, m
"""


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_sales")


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_txns")


# ------------------------------------------------------------------ queries
def sales_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and sale lines per category, revenue descending."""
    return ops.revenue_by(_sales(spark, tables_dir), "category")


def revenue_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and sale lines per customer, revenue descending."""
    return ops.revenue_by(_sales(spark, tables_dir), "customer_id")


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and sale lines per region as stored."""
    return ops.revenue_by(_sales(spark, tables_dir), "region")


def revenue_by_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and sale lines per seller."""
    return ops.revenue_by(_sales(spark, tables_dir), "seller_id")


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and sale lines per calendar month of the sale time."""
    return ops.monthly_revenue(_sales(spark, tables_dir))


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by category and region with per-category, per-region and grand totals."""
    return ops.revenue_cube(_sales(spark, tables_dir))


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3 product names with the most revenue in each category."""
    return ops.top_products_per_category(_sales(spark, tables_dir), 3)


def seller_rank_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of every seller by revenue within each region."""
    return ops.seller_rank_by_region(_sales(spark, tables_dir))


def daily_revenue_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per sale date and its running total."""
    return ops.daily_revenue_running_total(_sales(spark, tables_dir))


def daily_revenue_moving_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per sale date and the trailing seven-day average."""
    return ops.daily_revenue_moving_avg(_sales(spark, tables_dir), 7)


def revenue_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's revenue and share of all revenue in percent."""
    return ops.revenue_share_by_category(_sales(spark, tables_dir))


def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids on two or more rows, with their rows and distinct rows."""
    return ops.duplicate_transactions(_sales(spark, tables_dir))


def customer_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: sale lines, first and last purchase, revenue."""
    return ops.customer_purchase_summary(_sales(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that the same customers buy, with their lift."""
    sets = materialize(ops.baskets(_sales(spark, tables_dir)), work_dir(spark, "baskets"))
    return ops.products_bought_together(sets)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By month of first purchase, how many customers buy again in each later month."""
    return ops.customer_retention(_sales(spark, tables_dir))


def approx_median_line_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: sale lines and approximate median and 95th percentile line revenue."""
    return ops.approx_median_line_value(_sales(spark, tables_dir))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: sale lines and a HyperLogLog++ estimate of distinct customers."""
    return ops.approx_distinct_customers(_sales(spark, tables_dir))


def aggregate_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instance of the generic keyed sum: units sold per seller."""
    return keyed.aggregate_by_key(_sales(spark, tables_dir), "seller_id", F.col("quantity").cast("bigint"))


def reduce_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instance of the generic keyed reduction: median line revenue per category."""
    sales = ops.with_line_revenue(_sales(spark, tables_dir))
    return keyed.reduce_by_key(sales, "category", "line_revenue", lambda v: F.median(v).cast("double"))


def dedup_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct sale rows, written as a table and read back."""
    out = out_dir or work_dir(spark, "dedup_sales")
    return materialize(ops.dedup_sales(_sales(spark, tables_dir)), out)


def load_partitioned(sales: DataFrame, path: str) -> DataFrame:
    """Write sales with ``day`` and ``line_revenue`` partitioned by day.

    Only the days present in ``sales`` are replaced, so loading one day again
    leaves the others untouched. Returns the whole table as stored.
    """
    write_partitioned(ops.partitioned_load(sales), path, "day")
    stored = sales.sparkSession.read.parquet(path)
    return stored.select(*ops.SALE_COLUMNS, "day", "line_revenue")


def sales_load_partitioned(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales with sale date and line revenue, written partitioned by date."""
    return load_partitioned(_sales(spark, tables_dir), out_dir or work_dir(spark, "sales_load_partitioned"))


TOP_PRODUCTS_SPARK_SQL = """
SELECT product_name, CAST(coalesce(sum(total_value), 0) AS DOUBLE) AS revenue
FROM sales
WHERE product_name IS NOT NULL
GROUP BY product_name
ORDER BY coalesce(sum(total_value), 0) DESC, product_name
LIMIT {k}
"""

# Declared schema of the sales CSV export.
SALES_CSV_SCHEMA = (
    "transaction_id string, product_id string, product_name string, category string, quantity int, "
    "price double, seller_id string, region string, sold_at timestamp_ntz, customer_id string"
)


def run_top_products_job(sales: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """Add ``total_value``, expose the sales as the SQL view ``sales``, take the
    ``k`` product names with most revenue and write them as Parquet
    (replacing old output). Returns ``(rank, product_name, revenue)``."""
    spark = sales.sparkSession
    ops.with_line_revenue(sales, "total_value").createOrReplaceTempView("sales")
    top = spark.sql(TOP_PRODUCTS_SPARK_SQL.format(k=int(k)))
    ranked = top.withColumn(  # numbers at most k rows
        "rank", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("product_name")))
    ).select(F.col("rank").cast("int"), "product_name", "revenue")
    return materialize(ranked, os.path.join(out_dir, "top_products"))


def top_products_from_csv(spark: SparkSession, csv_path: str, out_dir: str, k: int = 10) -> DataFrame:
    """The top-products job over a sales CSV with a header and a declared
    schema; a field that does not parse becomes null."""
    return run_top_products_job(read_csv_typed(spark, csv_path, SALES_CSV_SCHEMA), out_dir, k)


def top_products_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole top-products job: revenue view, SQL top 10 product names, Parquet output."""
    return run_top_products_job(_sales(spark, tables_dir), out_dir or work_dir(spark, "top_products_job"), 10)


# ------------------------------------------------------------- transactions
def run_category_revenue_job(txns: DataFrame, out_dir: str) -> DataFrame:
    """Validate transactions, set invalid rows aside with their reason
    (``quarantine``), and write revenue per category as UTF-8 CSV with the
    header ``Categoria,Receita_Total`` (``category_revenue``)."""
    write_parquet(tx.quarantine(txns), os.path.join(out_dir, "quarantine"))
    result = materialize(tx.category_revenue(txns), os.path.join(out_dir, "category_revenue_parquet"))
    order = [F.desc("Receita_Total"), F.asc("Categoria")]
    # one row per category: sorted inside a single partition, no range shuffle
    write_csv(result.coalesce(1).sortWithinPartitions(*order), os.path.join(out_dir, "category_revenue"))
    return result.orderBy(*order)


def category_revenue_from_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """The category-revenue job over a transactions CSV read as text."""
    return run_category_revenue_job(read_csv_text(spark, csv_path, list(tx.TXN_COLUMNS)), out_dir)


def category_revenue_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole transactions job: validate, set rejects aside, revenue per category as CSV."""
    return run_category_revenue_job(_txns(spark, tables_dir), out_dir or work_dir(spark, "category_revenue_job"))


def txn_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose quantity or price is not a number, with the reason."""
    return tx.quarantine(_txns(spark, tables_dir))


def revenue_by_product_txn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact units and revenue per product from valid transactions."""
    return tx.revenue_by_product(_txns(spark, tables_dir))


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers grouped into four segments by recency, frequency and spend."""
    return learn.customer_segments(_sales(spark, tables_dir), k=4)


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: fitted daily revenue and a 28-day forecast."""
    return learn.daily_revenue_forecast(_sales(spark, tables_dir), horizon=28)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every customer, the 10 products to offer next, best first."""
    return recommend.recommend(recommend.purchases(read_table(spark, tables_dir, "shop_sales")))
