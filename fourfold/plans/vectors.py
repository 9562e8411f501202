"""Jobs over stored vectors: each takes (spark, folder holding the tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fourfold.operators import vectors as ops
from fourfold.sources.tables import read_table


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most similar others of every stored vector."""
    return ops.nearest_vectors(read_table(spark, tables_dir, "embeddings"))
