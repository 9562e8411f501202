"""Validation and revenue of point-of-sale transactions read as CSV text.

Input columns (all text): transaction_id, product, category, quantity,
price. A number is valid when, trimmed of spaces, it is digits with an
optional leading '-' and an optional '.' fraction; ``''``, ``N/A``,
``189,90`` and ``dois`` are not. Numbers may have any length; revenue is
computed and summed without rounding until it is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourfold.functions.money import exact_product, exact_sum, is_number_text

TXN_COLUMNS = ("transaction_id", "product", "category", "quantity", "price")


def with_validation(txns: DataFrame) -> DataFrame:
    """Add ``reason``.

    ``reason`` is null for a valid row, else 'bad_quantity', 'bad_price' or
    'bad_both'.
    """
    q_ok = is_number_text("quantity")
    p_ok = is_number_text("price")
    reason = (
        F.when(q_ok & p_ok, F.lit(None).cast("string"))
        .when(~q_ok & ~p_ok, "bad_both")
        .when(~q_ok, "bad_quantity")
        .otherwise("bad_price")
    )
    return txns.select(*TXN_COLUMNS, reason.alias("reason"))


def quarantine(txns: DataFrame) -> DataFrame:
    """Invalid rows, all five columns unchanged, with their ``reason``."""
    return with_validation(txns).where(F.col("reason").isNotNull()).select(*TXN_COLUMNS, "reason")


def valid(txns: DataFrame) -> DataFrame:
    """Valid rows with exact ``units`` and ``revenue`` = quantity × price.

    Both are structs for ``exact_sum``.
    """
    quantity, price = F.trim("quantity"), F.trim("price")
    return (
        with_validation(txns)
        .where(F.col("reason").isNull())
        .withColumns({"units": exact_product(quantity, F.lit("1")), "revenue": exact_product(quantity, price)})
    )


def category_revenue(txns: DataFrame) -> DataFrame:
    """``(Categoria, Receita_Total)``: exact revenue per category as stored,
    rounded half-up to two places, revenue descending then category. A total
    of more than 36 digits before the point is null."""
    return (
        valid(txns)
        .groupBy(F.col("category").alias("Categoria"))
        .agg(exact_sum("revenue", 2).alias("Receita_Total"))
        .orderBy(F.desc("Receita_Total"), F.asc("Categoria"))
    )


def revenue_by_product(txns: DataFrame) -> DataFrame:
    """``(product, units, revenue, lines)`` of valid rows; null product is a group."""
    return (
        valid(txns)
        .groupBy("product")
        .agg(
            exact_sum("units", 3).alias("units"),
            exact_sum("revenue", 2).alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
        .orderBy(F.desc("revenue"), F.asc_nulls_first("product"))
    )
