"""Merging batches of sales into a table of revenue per day and category.

The target table is stored in versions (``version=N`` folders) next to a
small log of merged batch keys. Merging a batch adds its totals to the
matching keys of the newest version and inserts new keys, writes the result
as the next version, and then records the batch key with that version. A
batch whose key is already in the log is skipped, so re-running a merge
changes nothing, and a crash between the two writes leaves an unreferenced
folder that the next merge of that batch overwrites.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.operators.sales import daily_category_revenue
from fourfold.sources.tables import SCHEMAS, read_if_written
from fourfold.streaming.totals import file_stream

KEYS = ("day", "category")
_LOG = "_merged_batches"
_TARGET_SCHEMA = "day date, category string, revenue decimal(38,2), lines bigint"


def _log(spark: SparkSession, target_dir: str) -> DataFrame | None:
    return read_if_written(spark, os.path.join(target_dir, _LOG))


def _latest_version(log: DataFrame | None) -> int | None:
    if log is None:
        return None
    row = log.agg(F.max("version").alias("v")).first()  # one scalar
    return None if row is None or row["v"] is None else int(row["v"])


def read_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """The newest version of the target table, revenue reported as double."""
    version = _latest_version(_log(spark, target_dir))
    if version is None:
        stored = spark.createDataFrame([], _TARGET_SCHEMA)
    else:
        stored = spark.read.parquet(os.path.join(target_dir, f"version={version}"))
    return stored.select("day", "category", F.col("revenue").cast("double").alias("revenue"), "lines")


def merge_batch(sales_batch: DataFrame, target_dir: str, batch_key: str) -> bool:
    """Merge one batch of sale rows into the target; False if already merged."""
    spark = sales_batch.sparkSession
    log = _log(spark, target_dir)
    if log is not None and log.where(F.col("batch_key") == batch_key).limit(1).count() > 0:
        return False
    version = _latest_version(log)
    totals = daily_category_revenue(sales_batch)
    if version is None:
        merged = totals
    else:
        current = spark.read.parquet(os.path.join(target_dir, f"version={version}"))
        joined = current.alias("c").join(totals.alias("b"), list(KEYS), "full_outer")
        merged = joined.select(
            *KEYS,
            (F.coalesce(F.col("c.revenue"), F.lit(0)) + F.coalesce(F.col("b.revenue"), F.lit(0)))
            .cast("decimal(38,2)")
            .alias("revenue"),
            (F.coalesce(F.col("c.lines"), F.lit(0)) + F.coalesce(F.col("b.lines"), F.lit(0))).alias("lines"),
        )
    next_version = 0 if version is None else version + 1
    merged.select(*KEYS, F.col("revenue").cast("decimal(38,2)"), F.col("lines").cast("bigint")).write.mode(
        "overwrite"
    ).parquet(os.path.join(target_dir, f"version={next_version}"))
    spark.createDataFrame([(batch_key, next_version)], "batch_key string, version bigint").write.mode(
        "append"
    ).parquet(os.path.join(target_dir, _LOG))
    return True


def merge_stream(spark: SparkSession, source: str, target_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every micro-batch of sales arriving in ``source``.

    Each micro-batch is one merge keyed by its source, checkpoint and batch
    id, so a batch that Spark replays after a failure is recognised and
    skipped, and several sources can feed one target. Returns the target.
    """
    stream = file_stream(spark, source, SCHEMAS["shop_sales"], max_files_per_trigger)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: merge_batch(df, target_dir, f"{source} {checkpoint_dir} {batch_id}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_target(spark, target_dir)
