"""Generic keyed aggregation, top-k and share-of-total helpers.

``aggregate_by_key`` and ``reduce_by_key`` are the user-level form of a
MapReduce job: the caller names a key and a value per row (as Columns) and a
reduction. Spark performs the map, the map-side combine, the shuffle and the
reduce; the caller writes no runtime code.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``, numbered 1..k.

    ``order`` must make rows unique (end it with a key) so the result is
    deterministic. Spark plans ``orderBy().limit()`` as a per-partition top-k
    and one merge of at most ``k`` rows per partition, so no global sort of
    the input happens; the numbering then runs over those ``k`` rows only.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank", dense: bool = False) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, numbered from 1.

    Spark inserts a per-partition group limit before the shuffle, so a
    group holding a third of all rows still sends only ``k`` rows per
    partition across the network.
    """
    fn = F.dense_rank() if dense else F.row_number()
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= k)


def drop_null_group(aggregated: DataFrame, measure: str) -> DataFrame:
    """Remove the group whose key is null from an aggregated table.

    ``measure`` counts the key's values (``count(key)``), so it is 0 for the
    null group only, and the filter can't move below the aggregation. A plain ``key IS NOT NULL`` would be
    pushed down to the scan, where an expensive key (a parsed time, say)
    would be computed a second time for every input row.
    """
    return aggregated.where(F.col(measure) > 0)


def share_of_total(df: DataFrame, value: str, pct_col: str = "pct", group: Sequence[str] = ()) -> DataFrame:
    """Add ``value / sum(value) * 100`` over the whole table or per ``group``.

    Intended for small aggregated tables (a few rows per group).
    """
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    total = F.sum(F.col(value)).over(w)
    return df.withColumn(pct_col, F.try_divide(F.col(value).cast("double"), total.cast("double")) * 100.0)


def aggregate_by_key(df: DataFrame, key: Column | str, value: Column | str) -> DataFrame:
    """``(key, value)``: the sum of the caller's value per caller's key.

    Rows with a null key are dropped; the sum ignores null values and is null
    when all are null. An integer result is ordered by value descending,
    then key ascending. Spark combines partial sums before the shuffle, so a
    hot key costs one partial row per task.
    """
    keyed = df.select(_col(key).alias("key"), _col(value).alias("value")).where(F.col("key").isNotNull())
    out = keyed.groupBy("key").agg(F.sum("value").alias("value"))
    if isinstance(out.schema["value"].dataType, (LongType, IntegerType, ShortType, ByteType)):
        out = out.orderBy(F.desc_nulls_last("value"), F.asc("key"))
    return out


def reduce_by_key(df: DataFrame, key: Column | str, value: Column | str,
                  reducer: Callable[[Column], Column]) -> DataFrame:
    """``(key, value)``: the caller's reduction over every value of a key.

    ``reducer`` maps the value column to an aggregate Column, for example
    ``F.median``, ``F.max`` or ``lambda v: F.percentile(v, 0.9)``; a grouped
    ``pandas_udf`` also works, but then every value of one key must fit in one
    task's memory. Rows with a null key or value are dropped.
    """
    keyed = (
        df.select(_col(key).alias("key"), _col(value).alias("value"))
        .where(F.col("key").isNotNull() & F.col("value").isNotNull())
    )
    return keyed.groupBy("key").agg(reducer(F.col("value")).alias("value"))
