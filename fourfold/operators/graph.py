"""PageRank of URLs over the graph of consecutive requests of each client.

Edges come from each client's visits in (time, url) order. Ordering all visits
of a client in one window would put a client that makes a third of the traffic
into one task. So repeats within an instant are merged first, visits are
ordered within (client, few seconds) buckets, and each bucket's first visit is
linked to the bucket before through per-bucket summaries.

Ranks are iterated over integer node ids; URLs come back in only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fourfold.functions import logparse as lp
from fourfold.sources.sinks import materialize, work_dir


def visits(parsed: DataFrame) -> DataFrame:
    """``(ip, us, url)``: the distinct visits of each client with a valid written time.

    A request repeated in the same instant adds no transition, so one row is enough.
    """
    us = F.unix_micros(lp.written_instant(F.col("ts_raw")))
    merged = parsed.select("ip", us.alias("us"), "url").groupBy("ip", "us", "url").agg(F.count("us").alias("n"))
    return merged.where(F.col("n") > 0).select("ip", "us", "url")


def transition_edges(visited: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """``(src, dst, weight)``: how often a client went from ``src`` to ``dst``.

    ``visited`` is ``(ip, us, url)`` without repeats, as ``visits`` gives it.
    Consecutive visits to the same URL add no edge.
    """
    bucketed = visited.withColumn("bucket", F.floor(F.col("us") / (bucket_seconds * 1_000_000)))
    inner_w = Window.partitionBy("ip", "bucket").orderBy("us", "url")
    inner = bucketed.select(
        F.lag("url").over(inner_w).alias("src"), F.col("url").alias("dst")
    ).where(F.col("src").isNotNull())
    ends = bucketed.groupBy("ip", "bucket").agg(
        F.min(F.struct("us", "url")).alias("first"), F.max(F.struct("us", "url")).alias("last")
    )
    across = ends.select(
        F.lag("last").over(Window.partitionBy("ip").orderBy("bucket")).getField("url").alias("src"),
        F.col("first").getField("url").alias("dst"),
    ).where(F.col("src").isNotNull())
    pairs = inner.unionByName(across).where(F.col("src") != F.col("dst"))
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             max_iter: int = 300, check_every: int = 5) -> DataFrame:
    """``(url, rank)``: the PageRank fixed point, ranks summing to 1.

    ``edges`` is ``(src, dst, weight)`` and ``nodes`` is ``(url)``. A node
    passes ``damping`` of its rank along its out-edges in proportion to their
    weight; nodes without out-edges spread theirs evenly over all nodes; the
    rest is a uniform teleport.

    Teleport and spread rank give every node the same amount, so the ranks are
    a multiple of the solution of ``x = 1 + damping * inflow(x)``. That is what
    gets iterated: a step is one join and one aggregation, with no sum over all
    nodes, and nodes without in-edges (``x = 1``) take no rows. Steps are
    chained and saved every ``check_every``, until what is left to change is
    below ``tol`` of the total; not getting there in ``max_iter`` steps is an error.

    Plain steps mostly repeat one slow change, the growth of all ranks together.
    So the next steps start from the mix of the last two results whose changes
    cancel out best (Anderson's method), if that leaves less to change.
    """
    spark = edges.sparkSession

    def saved(df: DataFrame) -> DataFrame:
        return materialize(df, work_dir(spark, "pagerank"))

    ids = saved(nodes.select("url").distinct().withColumn("id", F.monotonically_increasing_id()))
    n = ids.count()
    named = saved(
        edges.join(ids.select(F.col("url").alias("src"), F.col("id").alias("s")), "src")
        .join(ids.select(F.col("url").alias("dst"), F.col("id").alias("d")), "dst")
        .select("s", "d", "weight")
    )
    out = named.groupBy("s").agg(F.sum("weight").alias("out"))
    moves = saved(named.join(out, "s").select("s", "d", (F.col("weight") / F.col("out")).alias("p")))

    def step(x: DataFrame) -> DataFrame:
        inflow = F.sum(F.col("p") * F.coalesce("x", F.lit(1.0)))
        return moves.join(x, moves["s"] == x["id"], "left").groupBy(F.col("d").alias("id")).agg(
            (1.0 + damping * inflow).alias("x")
        )

    # x is what the last steps led to, moved their change; x_old and moved_old are of the steps before
    state = spark.createDataFrame([], "id bigint, x double, moved double, x_old double, moved_old double")
    start = F.col("x")
    shrink = damping**check_every
    for _ in range(0, max_iter, check_every):
        before = state.select("id", start.alias("start"), F.col("x").alias("x_old"), F.col("moved").alias("moved_old"))
        x = before.select("id", F.col("start").alias("x"))
        for _ in range(check_every):
            x = step(x)
        state = saved(x.join(before, "id", "left").select(
            "id", "x", (F.col("x") - F.coalesce("start", F.lit(1.0))).alias("moved"),
            F.coalesce("x_old", "x").alias("x_old"), F.coalesce("moved_old", F.lit(0.0)).alias("moved_old"),
        ))
        turn = F.col("moved") - F.col("moved_old")
        sums = state.agg(
            F.coalesce(F.sum(F.abs("moved")), F.lit(0.0)).alias("change"),
            F.coalesce(F.sum(F.col("x") - 1.0), F.lit(0.0)).alias("above_one"),
            F.sum(F.col("moved") * turn).alias("along"), F.sum(turn * turn).alias("length"),
        ).first()
        total = n + sums["above_one"]
        if sums["change"] * shrink / (1 - shrink) <= tol * total:
            break
        back = sums["along"] / sums["length"] if sums["length"] else 0.0
        left = state.agg(F.sum(F.abs(F.col("moved") - back * turn))).first()[0]
        start = F.col("x") - back * (F.col("x") - F.col("x_old")) if left < sums["change"] else F.col("x")
    else:
        raise RuntimeError(f"ranks did not settle within {max_iter} steps")
    return ids.join(state, "id", "left").select("url", (F.coalesce("x", F.lit(1.0)) / F.lit(float(total))).alias("rank"))
