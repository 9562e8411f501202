"""Paths that many visits take: URLs requested one after the other.

A path can only be frequent if it is so without its first and without its last
URL. So paths grow by one URL at a time, from two frequent ones that overlap,
and what is not frequent is dropped before the next step. Each step joins on a
client's position in the log, so no client's requests have to fit in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fourfold.operators.logs import SESSION_GAP_MINUTES
from fourfold.sources.sinks import materialize, work_dir


def visit_steps(visited: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES, bucket_seconds: int = 10,
                busy_from: int = 100_000) -> DataFrame:
    """``(ip, visit, pos, before, url)``: the URLs of each visit in order, without
    those that only repeat the one before. ``before`` is null where a visit starts.

    ``visited`` is ``(ip, us, url)`` without repeats, as ``graph.visits`` gives
    it, and is read several times. ``pos`` counts through all visits of a client.

    Most clients' requests are ordered in one piece. Those of a client with
    ``busy_from`` requests or more are cut into buckets of a few seconds, which
    are then put in line through one summary row each; so a busy client is
    spread over many tasks.
    """
    in_bucket = Window.partitionBy("ip", "bucket").orderBy("us", "url")
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = Window.partitionBy("ip").orderBy("bucket")
    earlier = buckets.rowsBetween(Window.unboundedPreceding, -1)
    here = F.struct("us", "url")
    # taken apart, so that no second copy of a request goes along to be ordered
    before = F.struct(F.lag("us").over(in_bucket).alias("us"), F.lag("url").over(in_bucket).alias("url"))

    def starts(request: Column, last: Column) -> Column:
        return last.isNull() | (request["us"] - last["us"] > gap_minutes * 60 * 1_000_000)

    def moves(request: Column, last: Column) -> Column:
        return starts(request, last) | (request["url"] != last["url"])

    # a short list at any size: clients beyond it have less than one in 10,000 requests each
    busy = visited.groupBy("ip").count().where(F.col("count") >= busy_from).orderBy(F.desc("count"), "ip").limit(10_000)
    bucket = F.when(F.col("count").isNotNull(), F.floor(F.col("us") / (bucket_seconds * 1_000_000)))
    first, last, carried = F.col("first"), F.col("last"), F.col("carried")
    # steps and visits leave out a bucket's first request: what it is depends on the bucket before
    ordered = (
        visited.join(F.broadcast(busy), "ip", "left")
        .select("ip", F.coalesce(bucket, F.lit(0)).alias("bucket"), "us", "url")
        .withColumn("last", F.when(before["us"].isNotNull(), before))
        .withColumn("steps", F.count_if(last.isNotNull() & moves(here, last)).over(so_far))
        .withColumn("visits", F.count_if(last.isNotNull() & starts(here, last)).over(so_far))
    )
    summaries = ordered.groupBy("ip", "bucket").agg(
        F.min(here).alias("first"), F.max(here).alias("end"), F.max("steps").alias("steps"), F.max("visits").alias("visits")
    ).withColumn("carried", F.lag("end").over(buckets))

    def up_to_first(inside: str, at_first: Column) -> Column:
        one = F.when(at_first, 1).otherwise(0)
        return F.coalesce(F.sum(F.col(inside) + one).over(earlier), F.lit(0)) + one

    offsets = summaries.select(
        "ip", "bucket", "carried", up_to_first("steps", moves(first, carried)).alias("steps_before"),
        up_to_first("visits", starts(first, carried)).alias("visits_before"),
    )
    linked = ordered.join(offsets, ["ip", "bucket"]).withColumn("last", F.coalesce(last, carried))
    return linked.where(moves(here, last)).select(
        "ip", (F.col("visits_before") + F.col("visits")).alias("visit"), (F.col("steps_before") + F.col("steps")).alias("pos"),
        F.when(~starts(here, last), last["url"]).alias("before"), "url",
    )


def frequent_paths(steps: DataFrame, at_least: int = 2, one_in: int = 1000) -> DataFrame:
    """``(path, length, visits)``: runs of two or more URLs, however long, found
    in ``at_least`` visits and in one of ``one_in`` visits with more than one URL.

    ``steps`` is as ``visit_steps`` gives it, and is read several times. A
    visit counts once for a path. URLs are separated by one space.
    """
    spark = steps.sparkSession
    folder = work_dir(spark, "frequent_paths")
    moves = steps.where("before IS NOT NULL")
    with_paths = moves.select("ip", "visit").distinct().count()
    least = max(at_least, -(-with_paths // one_in))

    def store(paths: DataFrame, length: int) -> DataFrame:
        numbered = paths.withColumn("length", F.lit(length)).withColumn("id", F.monotonically_increasing_id())
        return materialize(numbered, os.path.join(folder, f"length={length}", "paths"))

    def store_runs(runs: DataFrame, length: int) -> DataFrame:
        return materialize(runs, os.path.join(folder, f"length={length}", "runs"))

    # a URL requested less often than this can't be in enough visits; the pairs are counted by visit
    urls = steps.groupBy("url").agg(F.count(F.lit(1)).alias("requests")).where(F.col("requests") >= least)
    paths = store(urls.select("url", F.col("url").alias("path")), 1)
    runs = store_runs(
        moves.join(paths.select("url", F.col("id").alias("next")), "url")
        .join(paths.select(F.col("url").alias("before"), "id"), "before").select(
            "ip", "visit", (F.col("pos") - 1).alias("pos"), "id", "next"
        ),
        2,
    )
    result = None
    length = 2
    while True:
        once = runs.groupBy("id", "next", "ip", "visit").agg(F.lit(1).alias("one"))
        frequent = once.groupBy("id", "next").agg(F.count("one").alias("visits")).where(F.col("visits") >= least)
        first = paths.select("id", "path")
        last = paths.select(F.col("id").alias("next"), "url")
        paths = store(
            frequent.join(first, "id").join(last, "next").select(
                F.col("id").alias("first"), "next", "url", F.concat_ws(" ", "path", "url").alias("path"), "visits"
            ),
            length,
        )
        longest = paths.select("path", "length", "visits")
        result = longest if result is None else result.unionByName(longest)
        if paths.isEmpty():
            return result
        ids = paths.select(F.col("first").alias("id"), "next", F.col("id").alias("longer"))
        found = runs.join(ids, ["id", "next"]).select("ip", "visit", "pos", F.col("longer").alias("id"))
        following = found.select("ip", "visit", (F.col("pos") - 1).alias("pos"), F.col("id").alias("next"))
        length += 1
        runs = store_runs(found.join(following, ["ip", "visit", "pos"]), length)
