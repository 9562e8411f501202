"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourfold.sources.sinks import materialize, work_dir

MOST_ROUNDS = 60


def components(links: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (its smallest id) for every linked id.

    ``links`` has two ids, ``a`` and ``b``. Each round hangs every node's
    larger neighbours, then its smaller ones, on the smallest id near it,
    until only stars are left; the number of rounds grows with the logarithm
    of the longest path. Each round is saved, so a lost executor costs no
    earlier round. Null ids, links to itself and repeated links change
    nothing.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = materialize(edges, work_dir(spark, "links"))
    before = None
    for _ in range(MOST_ROUNDS):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(near.union(least.select("a", F.col("m").alias("b"))).distinct(), work_dir(spark, "links"))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.toDF("id", "component").union(roots.select("id", F.col("id").alias("component")))
