"""Ranked search over text lines: the lines that answer a query best (BM25)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fourfold.functions.tokenize import alnum_tokens

#: How much repeats of a word count, and how much long lines are marked down.
REPEATS = 1.2
LENGTH = 0.75


def search_lines(lines: DataFrame, queries: Sequence[str], k: int = 10, value: str = "value", ties: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """The ``k`` lines with the highest score for each query, best first.

    Lines and queries are cut into alnum words. A line scores for every
    distinct query word that it holds: more for words in few lines, for more
    occurrences and for shorter lines. Lines without any are never returned.
    Returns ``query``, ``rank``, the columns ``ties`` (which order lines of
    equal score), ``value`` and ``score``, rounded to six places.

    One pass counts all lines and those that hold each word, all in one row;
    a second one scores the lines. Only the ``k`` best lines of each task are
    shuffled. Queries are few, so their words are part of the plan.
    """
    spark = lines.sparkSession
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    wanted = [(r["query"], sorted(set(r["words"]))) for r in asked.select("query", alnum_tokens("query").alias("words")).collect()]
    words = sorted({w for _, own in wanted for w in own})
    cut = lines.select(*ties, F.col(value).alias("value"), F.coalesce(alnum_tokens(F.col(value)), F.array().cast("array<string>")).alias("words"))
    length = F.size("words")
    times = {w: length - F.size(F.array_remove("words", w)) for w in words}
    totals = cut.agg(F.count_if(length > 0), F.avg(F.when(length > 0, length)), *[F.count_if(F.array_contains("words", w)) for w in words]).first()
    count, mean = totals[0], totals[1] or 1.0
    rare = {w: math.log(1 + (count - n + 0.5) / (n + 0.5)) for w, n in zip(words, totals[2:])}

    def score(own: list[str]):
        added = [F.lit(rare[w] * (REPEATS + 1)) * times[w] / (times[w] + F.lit(REPEATS * (1 - LENGTH)) + F.lit(REPEATS * LENGTH / mean) * length) for w in own]
        return F.round(sum(added[1:], added[0]), 6)

    scored = [F.struct(F.lit(q).alias("query"), score(own).alias("score")) for q, own in wanted if own]
    if not scored:
        return spark.createDataFrame([], lines.select(F.lit("").alias("query"), F.lit(1).alias("rank"), *ties, F.col(value).alias("value"), F.lit(0.0).alias("score")).schema)
    hits = cut.where(F.arrays_overlap("words", F.array(*[F.lit(w) for w in words])))
    best = hits.select(*ties, "value", F.inline(F.array(*scored))).where("score > 0")
    order = Window.partitionBy("query").orderBy(F.desc("score"), *ties)
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", *ties, "value", "score")
