"""Visits of each client, followed while log lines arrive.

Every micro-batch is collapsed to one row per client and half hour and stored
under its batch id, so a batch that Spark replays counts once. A visit is
never split inside a half hour, so these rows are all that is needed to put
visits together, however late a line comes: it may extend a closed visit or
join two into one.

After each batch the visits of the clients that it changed are reported: those
with new requests, and those whose visit closed because the log moved on. In
the reports, a client's newest batch replaces all that was said before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.functions.timecols import from_wall_micros
from fourfold.operators.logs import SESSION_GAP_MINUTES, number_visits, parse_strict, request_buckets
from fourfold.sources.tables import SCHEMAS, read_if_written
from fourfold.streaming.totals import file_stream

GAP_US = SESSION_GAP_MINUTES * 60 * 1_000_000
VISIT_SCHEMA = "ip string, visit_start timestamp_ntz, visit_end timestamp_ntz, requests bigint, closed boolean"


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch").parquet(path)


def visits(requests: DataFrame, latest: int | None) -> DataFrame:
    """Put stored requests together to visits; ``latest`` is the log's last time in microseconds."""
    merged = requests.groupBy("ip", "bucket").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    whole = number_visits(merged).groupBy("ip", "visit").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("requests"))
    return whole.select(
        "ip", from_wall_micros("first").alias("visit_start"), from_wall_micros("last").alias("visit_end"), "requests",
        (F.lit(latest).cast("bigint") - F.col("last") > GAP_US).alias("closed"),
    )


def add_lines(lines: DataFrame, sink_dir: str, batch_id: int) -> None:
    """Store the requests of one micro-batch and report the visits that it changed."""
    spark = lines.sparkSession
    stored, reports = os.path.join(sink_dir, "requests"), os.path.join(sink_dir, "reports")
    _write_batch(request_buckets(parse_strict(lines.select("value"))).drop("errors"), stored, batch_id)
    requests = read_if_written(spark, stored)
    if requests is None:
        return
    requests = requests.where(F.col("batch") <= batch_id)
    times = requests.agg(F.max(F.when(F.col("batch") < batch_id, F.col("last"))).alias("before"), F.max("last").alias("now")).first()
    moved_on = F.col("last").between((times["before"] or 0) - GAP_US, (times["now"] or 0) - GAP_US)
    changed = requests.where((F.col("batch") == batch_id) | moved_on).select("ip").distinct()
    _write_batch(visits(requests.join(changed, "ip", "left_semi"), times["now"]), reports, batch_id)


def read_reports(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Open and closed visits as last reported; may be read while the stream runs."""
    reports = read_if_written(spark, os.path.join(sink_dir, "reports"))
    if reports is None:
        return spark.createDataFrame([], VISIT_SCHEMA)
    newest = reports.groupBy("ip").agg(F.max("batch").alias("batch"))
    return reports.join(newest, ["ip", "batch"], "left_semi").drop("batch")


def run_visits(spark: SparkSession, source: str, sink_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the log files in ``source`` until all present ones are read.

    Calling it again with the same folders reads only files that arrived
    since. Returns every visit, with ``closed`` for those that ended more than
    30 minutes before the log's latest request.
    """
    query = (
        file_stream(spark, source, SCHEMAS["access_lines"], max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda rows, batch_id: add_lines(rows, sink_dir, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    requests = read_if_written(spark, os.path.join(sink_dir, "requests"))
    if requests is None:
        return spark.createDataFrame([], VISIT_SCHEMA)
    return visits(requests, requests.agg(F.max("last")).first()[0])
