"""Mix the texts of several sources so that each gives a wanted number of words.

Entropy balancing: among all rates at which texts may be taken, and that give
every source its words, find those nearest to taking each text once. They
are an exponential of the text's size, tilted by one number for each source
and held at the most that a text may be taken. Newton's method finds the
tilts on a table of how many texts of each source have each size, so a step
reads no text again. The rates are then rounded to whole copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fourfold.llm import blocks
from fourfold.sources.sinks import materialize, work_dir

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
#: How near the expected words of a source come to its target, and the most steps to get there.
NEAR = 1e-6
STEPS = 60
#: Texts that are rounded together.
GROUP_TEXTS = 1000


def targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Add ``target``, the words wanted from each source, to rows of ``source`` and ``words``.

    Sources in order, null last, have the weights in turn and share ``share``
    times all words by weight. None gives more than ``most`` times its own
    words; what it can't give is shared by the others in the same way. So
    there is a level below which every source gives its weight times the
    level. What is left for the others rises while sources that reach their
    limit are taken out, and falls with the first that does not: the level is
    the highest of these values.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int") + 1)
    weighed = totals.withColumn("weight", weight).withColumn("limit", F.lit(float(most)) * F.col("words"))
    words, weight = weighed.agg(F.sum("words"), F.sum("weight")).first()
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0.0))
    filled = weighed.withColumn("level", (share * (words or 0) - before("limit")) / ((weight or 0) - before("weight")))
    level = filled.agg(F.max("level")).first()[0] or 0.0
    return weighed.withColumn("target", F.least("limit", F.col("weight") * F.lit(level))).drop("weight", "limit")


def rate(tilt: Column, size: Column, mean: Column, most: float) -> Column:
    """How often a text is taken: once with no tilt, never more than ``most``."""
    return F.when(size > 0, F.least(F.lit(float(most)), F.exp(tilt * size / mean))).otherwise(1.0)


def tilts(sizes: DataFrame, wanted: DataFrame, most: float = MOST) -> DataFrame:
    """Find each source's ``tilt`` by Newton's method on the logarithm of its expected words.

    ``sizes`` has the number of texts (``texts``) by ``source`` and ``size``,
    ``wanted`` the ``words``, ``texts`` and ``target`` of each source. Every
    step is one join and one aggregation, and is saved. A step that leaves
    the interval known to hold the tilt is replaced by the middle of it.
    """
    full = (F.col("target") >= most * F.col("words") * (1 - 1e-12)) | (F.col("words") == 0)
    mean = F.greatest(F.col("words") / F.col("texts"), F.lit(1e-9))
    state = wanted.withColumns({
        "mean": mean,
        "tilt": F.when(full, float("inf")).otherwise(0.0),
        "low": F.when(full, 0.0).otherwise(F.least(F.lit(0.0), F.ln(F.when(full, 1.0).otherwise(F.col("target") / F.col("words")))) * mean),
        "high": F.lit(float(np.log(most))) * mean,
        "off": F.when(full, 0.0).otherwise(1.0),
    })
    state = materialize(state, work_dir(sizes.sparkSession, "mix"))
    held = [c for c in state.columns if c not in ("source", "tilt", "low", "high", "off")]
    for _ in range(STEPS):
        if not (state.agg(F.max("off")).first()[0] or 0) > NEAR:
            return state
        open_ = state.where(F.col("off") > NEAR)
        own = sizes.withColumnsRenamed({"source": "of", "texts": "same"}).join(open_, F.col("of").eqNullSafe(F.col("source")))
        given = F.col("same") * F.col("size") * rate(F.col("tilt"), F.col("size"), F.col("mean"), most)
        free = F.exp(F.col("tilt") * F.col("size") / F.col("mean")) < most
        sums = own.groupBy("source", "tilt", "low", "high", *held).agg(
            F.sum(given).alias("given"), F.sum(F.when(free, given * F.col("size") / F.col("mean")).otherwise(0.0)).alias("slope")
        )
        low = F.when(F.col("given") <= F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("given") >= F.col("target"), F.col("tilt")).otherwise(F.col("high"))
        off = F.abs(F.col("given") / F.col("target") - 1)
        newton = F.col("tilt") - F.try_divide(F.col("given") * F.ln(F.col("given") / F.col("target")), F.col("slope"))
        moved = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        step = sums.select("source", *held, F.when(off > NEAR, moved).otherwise(F.col("tilt")).alias("tilt"), low.alias("low"), high.alias("high"), off.alias("off"))
        done = state.where(F.col("off") <= NEAR).select(step.columns)
        state = materialize(done.unionByName(step), work_dir(sizes.sparkSession, "mix"))
    raise RuntimeError(f"rates did not settle in {STEPS} steps")


def copies(table: pa.Table) -> pa.Table:
    """Round the rates of a group of texts to copies, from the largest text to the smallest.

    The words owed by rounding down are carried on until they make up half a
    text, so the group as a whole is off by less than its smallest texts.
    """
    ids, size, rates = (table.column(c).to_numpy() for c in ("id", "size", "rate"))
    made = np.floor(rates).astype(np.int64)
    owed = 0.0
    for k in np.lexsort((ids, blocks.mix(ids.astype(np.uint64)), -size)).tolist():
        part = rates[k] - made[k]
        owed += part * size[k]
        if part and 2 * owed >= size[k]:
            made[k] += 1
            owed -= size[k]
    return table.append_column("copies", pa.array(made))


def mix(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """Return how many ``copies`` of each text the mix takes; see ``targets`` for the words wanted.

    Columns: ``id_col`` (long), ``source_col``, ``size`` (words of the
    text), ``source_size``, ``target`` (both of its source), ``rate`` and
    ``copies``. Where a source has more words than wanted, its long texts
    are taken more rarely than its short ones; where it has fewer, more
    often. Null, empty and blank texts have size 0 and one copy. Texts
    without a source form one, which comes last. Texts need distinct integer
    ids; rows without one are left out. The same rows always give the same
    copies. Other columns are ignored.
    """
    spark = texts.sparkSession
    size = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"), size.alias("size")).where("id is not null")
    rows = materialize(rows, work_dir(spark, "mix"))
    sizes = materialize(rows.groupBy("source", "size").agg(F.count("*").alias("texts")), work_dir(spark, "mix"))
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("texts")).alias("words"), F.sum("texts").alias("texts"))
    state = tilts(sizes, targets(totals, weights, share, most), most).withColumnRenamed("source", "of")
    rated = rows.join(state, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", F.col("words").alias("source_size"), "target",
        rate(F.col("tilt"), F.col("size"), F.col("mean"), most).alias("rate"),
        F.pmod(F.xxhash64("id"), F.ceil(F.col("texts") / GROUP_TEXTS)).alias("part"),
    )
    rounded = rated.groupBy("source", "part").applyInArrow(copies, rated.schema.simpleString()[7:-1].replace(":", " ") + ", copies long")
    return rounded.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "rate", "copies")
