"""Bounded, repeatable samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 30


def labelled_sample(labels: DataFrame, texts: DataFrame, per_label: int) -> list[tuple[str, str]]:
    """About ``per_label`` (text, label) pairs of every label, in a fixed order.

    ``labels`` has id and label, ``texts`` has id and text; rows without a
    label or text are left out. One pass counts the rows of each label, then
    ids stay whose hash falls below the label's share, so no label's rows
    ever meet in one task. Only these few ids are sent to the texts. All rows
    of a label stay while it has no more than ``per_label``. Labels must be
    few, as their counts reach the driver.
    """
    usable = labels.select("id", F.col("label").cast("string").alias("label")).where(F.col("label").isNotNull())
    counts = {r["label"]: r["n"] for r in usable.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return []
    place = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(STEPS))
    below = F.lit(False)
    for label, n in counts.items():
        below = below | ((F.col("label") == F.lit(label)) & (place < int(STEPS * min(1.0, per_label / n))))
    chosen = usable.where(below).withColumn("place", place)
    kept = texts.select("id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "id").collect()
    return [(r["text"], r["label"]) for r in sorted(kept, key=lambda r: (r["place"], r["text"], r["label"]))]
