"""Running counts kept current as rows arrive, restartable from a checkpoint.

Each ``*_totals`` function counts the raw rows of one micro-batch;
``run_counts`` stores these in ``BatchTotals``, which adds them up. The
aggregations are the batch operators' own expressions, so a stream that has
read every row ends with exactly the batch result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.functions.logparse import written_instant
from fourfold.functions.timecols import event_time_to_wall
from fourfold.functions.tokenize import alnum_tokens
from fourfold.operators import logs as log_ops
from fourfold.operators import reviews as review_ops
from fourfold.operators import sales as sales_ops
from fourfold.sources.tables import SCHEMAS
from fourfold.streaming.totals import BatchTotals, file_stream


def word_count_totals(lines: DataFrame) -> DataFrame:
    """Alnum word counts of text lines."""
    return (
        lines.select(F.explode(alnum_tokens(F.col("value"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def hourly_count_totals(lines: DataFrame) -> DataFrame:
    """Request counts per written hour of strictly parsed log lines."""
    parsed = log_ops.parse_strict(lines.select("value"))
    return parsed.where(F.col("hour").isNotNull()).groupBy("hour").agg(F.count(F.lit(1)).alias("count"))


def url_window_totals(lines: DataFrame, minutes: int = 10) -> DataFrame:
    """Per-URL counts in tumbling windows of the written time.

    Windows are ``minutes`` long and aligned to the hour.
    """
    parsed = log_ops.parse_strict(lines.select("value"))
    timed = parsed.select("url", written_instant(F.col("ts_raw")).alias("ev")).where(F.col("ev").isNotNull())
    return (
        timed.groupBy(F.window("ev", f"{int(minutes)} minutes").alias("w"), "url")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            event_time_to_wall(F.col("w.start")).alias("window_start"),
            event_time_to_wall(F.col("w.end")).alias("window_end"),
            "url",
            "count",
        )
    )


def sentiment_count_totals(reviews: DataFrame) -> DataFrame:
    """Review counts per sentiment label."""
    scored = review_ops.score_reviews(reviews, keep_tokens=False)
    return scored.groupBy("sentiment").agg(F.count(F.lit(1)).alias("count"))


def category_revenue_totals(sales: DataFrame) -> DataFrame:
    """Exact revenue per (non-null) category, as a decimal."""
    return (
        sales_ops.with_line_revenue(sales)
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.coalesce(F.sum("line_revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    )


@dataclass(frozen=True)
class StreamSpec:
    """What a running count reads and how it is keyed."""

    table: str
    keys: tuple[str, ...]
    result_schema: str


SPECS = {
    "word_count": StreamSpec("text_lines", ("word",), "word string, count bigint"),
    "hourly": StreamSpec("access_lines", ("hour",), "hour int, count bigint"),
    "url_windows": StreamSpec(
        "access_lines",
        ("window_start", "window_end", "url"),
        "window_start timestamp_ntz, url string, window_end timestamp_ntz, count bigint",
    ),
    "sentiment": StreamSpec("reviews", ("sentiment",), "sentiment string, count bigint"),
    "category_revenue": StreamSpec("shop_sales", ("category",), "category string, revenue double"),
}

_TOTALS = {
    "word_count": word_count_totals,
    "hourly": hourly_count_totals,
    "url_windows": url_window_totals,
    "sentiment": sentiment_count_totals,
    "category_revenue": category_revenue_totals,
}


def run_counts(spark: SparkSession, kind: str, source: str, sink_dir: str, checkpoint_dir: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in ``source`` into the sink, then stop.

    Calling it again with the same ``sink_dir`` and ``checkpoint_dir`` picks
    up only files that arrived since, so stopping and restarting never loses
    or double counts a row. Returns the current totals.
    """
    spec = SPECS[kind]
    sink = BatchTotals(sink_dir, spec.keys)
    stream = file_stream(spark, source, SCHEMAS[spec.table], max_files_per_trigger)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda rows, batch_id: sink.write_batch(_TOTALS[kind](rows), batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_counts(spark, kind, sink_dir)


def read_counts(spark: SparkSession, kind: str, sink_dir: str) -> DataFrame:
    """The current values of a running count."""
    spec = SPECS[kind]
    return BatchTotals(sink_dir, spec.keys).read(spark, spec.result_schema)
