"""Running totals of a stream, kept as one small table per micro-batch.

Each micro-batch's own totals are stored under its batch id, and reading
adds them up. A late row counts whenever it comes, and no state grows in
memory. Writing a batch replaces only its own folder, so a batch that Spark
replays after a failure counts once. Every so many batches, one folder takes
up the totals so far, so reading never has to add up more than those and the
few batches since.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.sources.tables import read_if_written

SUMMED_EVERY = 50


class BatchTotals:
    """Additive measures by key, written batch by batch under ``path``."""

    def __init__(self, path: str, keys: Sequence[str], summed_every: int = SUMMED_EVERY):
        self.batches, self.summed = os.path.join(path, "batches"), os.path.join(path, "summed")
        self.keys, self.summed_every = list(keys), summed_every

    def write_batch(self, totals: DataFrame, batch_id: int) -> None:
        """Store the totals of one micro-batch; writing it again changes nothing."""
        if (batch_id + 1) % self.summed_every:
            self._write(totals, self.batches, batch_id)
            return
        earlier = self._rows(totals.sparkSession, batch_id)
        self._write(self._add(totals if earlier is None else earlier.unionByName(totals)), self.summed, batch_id)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Each key's totals over all batches, in the columns of ``schema``."""
        rows = self._rows(spark)
        empty = spark.createDataFrame([], schema)
        if rows is None:
            return empty
        return self._add(rows).select(*[F.col(f.name).cast(f.dataType) for f in empty.schema])

    def _write(self, rows: DataFrame, path: str, batch_id: int) -> None:
        rows.withColumn("upto", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("upto").parquet(path)

    def _rows(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        summed, batches = (read_if_written(spark, path) for path in (self.summed, self.batches))
        if before is not None:
            summed, batches = (t if t is None else t.where(F.col("upto") < before) for t in (summed, batches))
        last = None if summed is None else summed.agg(F.max("upto")).first()[0]  # one scalar
        if last is not None:
            summed = summed.where(F.col("upto") == last)
            batches = None if batches is None else batches.where(F.col("upto") > last)
        found = [t.drop("upto") for t in (summed if last is not None else None, batches) if t is not None]
        return found[0].unionByName(found[1]) if len(found) == 2 else found[0] if found else None

    def _add(self, rows: DataFrame) -> DataFrame:
        measures = [f for f in rows.schema if f.name not in self.keys]
        return rows.groupBy(*self.keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in measures])


def file_stream(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files appended to ``source``.

    ``source`` is a folder or a pattern of paths; ``max_files_per_trigger``
    caps the files read per micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def table_files(tables_dir: str, name: str) -> str:
    """A pattern for the files of one table, be it a single file or a folder.

    A stream can only read folders; a pattern lets it read a file as well.
    """
    return f"{tables_dir}/{name}.parque[t]"
