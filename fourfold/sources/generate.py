"""Reproducible synthetic transactions and sales, generated by Spark.

Each row is a pure function of its id and a seed: every random field is a
hash of (id, seed, field number), so the same rows come out whatever the
partitioning, cluster size or retry history. ``spark.range`` spreads the ids
over partitions, so generating a billion rows is an ordinary parallel job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ten-item catalogue of the transaction generator: (product, category, unit
# price).
TRANSACTION_CATALOGUE = (
    ("Arroz", "Alimentos", "25.90"),
    ("Feijão", "Alimentos", "8.50"),
    ("Café", "Alimentos", "6.50"),
    ("Camiseta", "Vestuário", "49.90"),
    ("Calça", "Vestuário", "129.90"),
    ("Notebook", "Eletrônicos", "3500.00"),
    ("Smartphone", "Eletrônicos", "2200.00"),
    ("Mesa", "Móveis", "450.00"),
    ("Cadeira", "Móveis", "180.00"),
    ("Luminária", "Casa", "89.90"),
)

SALES_REGIONS = ("North", "South", "East", "West")


def _draw(seed: int, field: int, n: int) -> Column:
    """Uniform integer in [0, n) drawn from the row id."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(field)), F.lit(n))


def generate_transactions(spark: SparkSession, n: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``n`` transactions: a uniform catalogue pick and a quantity of 1-5.

    Columns are text, as a CSV export would carry them: ``transaction_id``
    (``T0001`` upward, zero-padded to four digits and longer when needed),
    ``product``, ``category``, ``quantity`` and ``price``.
    """
    catalogue = F.array(*[
        F.struct(F.lit(p).alias("product"), F.lit(c).alias("category"), F.lit(pr).alias("price"))
        for p, c, pr in TRANSACTION_CATALOGUE
    ])
    ids = spark.range(0, n, numPartitions=partitions)
    item = F.element_at(catalogue, (_draw(seed, 1, len(TRANSACTION_CATALOGUE)) + 1).cast("int"))
    return ids.select(
        F.format_string("T%04d", F.col("id") + 1).alias("transaction_id"),
        item["product"].alias("product"),
        item["category"].alias("category"),
        (_draw(seed, 2, 5) + 1).cast("string").alias("quantity"),
        item["price"].alias("price"),
    )


def generate_sales(spark: SparkSession, n: int, seed: int = 0, start: str = "2025-01-01 00:00:00",
                   partitions: int | None = None) -> DataFrame:
    """``n`` sale lines of independent uniform fields, one minute apart.

    ``product_id`` P1-P100, ``product_name`` Product A-T, ``category``
    Cat1-Cat5, ``quantity`` 1-10, ``price`` 10.00-500.00, ``seller_id``
    S1-S20, a region, and ``timestamp`` = start + id minutes.
    """
    ids = spark.range(0, n, numPartitions=partitions)
    regions = F.array(*[F.lit(r) for r in SALES_REGIONS])
    cents = _draw(seed, 6, 49001) + 1000  # 10.00 .. 500.00
    return ids.select(
        F.concat(F.lit("T"), F.col("id").cast("string")).alias("transaction_id"),
        F.concat(F.lit("P"), (_draw(seed, 1, 100) + 1).cast("string")).alias("product_id"),
        F.concat(F.lit("Product "), F.char(_draw(seed, 2, 20) + 65)).alias("product_name"),
        F.concat(F.lit("Cat"), (_draw(seed, 3, 5) + 1).cast("string")).alias("category"),
        (_draw(seed, 4, 10) + 1).cast("int").alias("quantity"),
        (cents.cast("decimal(12,0)") / 100).cast("decimal(12,2)").alias("price"),
        F.concat(F.lit("S"), (_draw(seed, 5, 20) + 1).cast("string")).alias("seller_id"),
        F.element_at(regions, (_draw(seed, 7, len(SALES_REGIONS)) + 1).cast("int")).alias("region"),
        F.timestamp_add("MINUTE", F.col("id"), F.lit(start).cast("timestamp_ntz")).alias("timestamp"),
    )
