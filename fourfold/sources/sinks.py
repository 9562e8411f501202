"""Writing results: Parquet, CSV, text reports and date-partitioned tables.

Writers take a path and a save mode. ``work_dir`` names the shared folder
where jobs keep intermediate tables and streaming progress.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a local master with neither configured, a new temporary folder is
    made and registered as the context's checkpoint folder; on a cluster the
    setting is required, because a machine-local folder would not survive
    the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        base = tempfile.mkdtemp(prefix="fourfold-")
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under ``checkpoint_base`` for one run of a job.

    Jobs put streaming checkpoints, sink tables and intermediate results
    there.
    """
    return os.path.join(checkpoint_base(spark), "fourfold", *parts, uuid.uuid4().hex)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as a Parquet folder, replacing old output by default."""
    df.write.mode(mode).parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write UTF-8 CSV with a header; quotes are doubled as Python's csv does,
    and spaces around a value stay."""
    df.write.mode(mode).option("header", True).option("escape", '"').option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a one-column table of strings as a text folder, one line per row.

    Row order inside each part file follows the DataFrame's sort order; for
    a globally sorted result, sort before writing (range partitions keep the
    part files in order).
    """
    lines.write.mode(mode).text(path)
    return path


def key_count_lines(df: DataFrame, key: str | Column, count: str | Column) -> DataFrame:
    """Format rows as ``key: count`` text lines (column ``value``)."""
    k = F.col(key) if isinstance(key, str) else key
    c = F.col(count) if isinstance(count, str) else count
    return df.select(F.concat(F.coalesce(k.cast("string"), F.lit("None")), F.lit(": "), c.cast("string")).alias("value"))


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> str:
    """Write ``df`` partitioned by ``partition_col``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite).

    A rebalance on the partition column first gathers each partition value's
    rows into few tasks, so a day gets a few files instead of one per input
    task; adaptive execution still splits a value that is too large for one
    task.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return path


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame reading it back.

    Cuts the lineage of a result that is both written and returned, so the
    work is done once and a lost executor re-reads files instead of
    recomputing the whole plan.
    """
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)
