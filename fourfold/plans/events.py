"""Jobs over user events: each takes (spark, folder holding the tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fourfold.operators import events as ops
from fourfold.sources.tables import read_table


def event_funnels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's attempts from viewing to clicking to buying, with the time of every step."""
    return ops.funnels(read_table(spark, tables_dir, "events"))
