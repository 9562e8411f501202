"""Reading the input tables and text, CSV and Parquet files.

Every reader declares its schema, so no job pays for schema inference and a
bad number becomes null instead of failing the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Schemas of the raw input tables.
SCHEMAS = {
    "access_lines": "host string, received_at timestamp_ntz, value string",
    "text_lines": "file_name string, line_no bigint, value string",
    "reviews": "product_id string, rating int, text string",
    "review_feed": "feed_no bigint, review_id string, product_id string, rating int, text string",
    "retail_txns": "transaction_id string, product string, category string, quantity string, price string",
    "shop_sales": (
        "transaction_id string, product_id string, product_name string, category string, "
        "quantity int, price double, seller_id string, region string, "
        "sold_at timestamp_ntz, customer_id string"
    ),
}

def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from ``tables_dir``, projecting its columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in SCHEMAS:
        df = df.select(*[f.strip().split(" ")[0] for f in SCHEMAS[name].split(",")])
    return df


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet folder at ``path``, or None where nothing was written yet.

    Only a missing path or a folder without files counts as nothing; a damaged
    table is an error.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_lines(spark: SparkSession, path: str, with_file: bool = False, line_end: str | None = None) -> DataFrame:
    """One row per line of a text file or folder (``value``).

    With ``with_file`` the source path is added as ``file_name``. Lines end at
    LF, CR or CRLF, or only at ``line_end`` if given.
    """
    df = spark.read.text(path, lineSep=line_end)
    if with_file:
        df = df.select(F.col("_metadata.file_path").alias("file_name"), "value")
    return df


def lines_from_strings(spark: SparkSession, lines: list[str]) -> DataFrame:
    """A small table of lines built from Python strings (for tests and demos)."""
    return spark.createDataFrame([(s,) for s in lines], "value string")


def read_csv_text(spark: SparkSession, path: str, columns: list[str], multiline: bool = False) -> DataFrame:
    """Read a CSV file with a header, every column as text, bound by name.

    The dialect is that of Python's csv module: embedded quotes are doubled
    and fields may hold commas. ``multiline`` allows line breaks inside
    quoted fields; it stops Spark from splitting a file, so use it only
    where texts can hold line breaks. Without a schema and without inference
    Spark reads every column as a string named by the header, so columns are
    found by name, not by position; a missing column is an error.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .csv(path)
    )
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV {path} lacks columns {missing}; it has {raw.columns}")
    return raw.select(*[F.col(f"`{c}`") for c in columns])


def read_csv_typed(spark: SparkSession, path: str, schema: str, multiline: bool = False) -> DataFrame:
    """Read a CSV with a header into a declared schema, matching by name.

    Fields are read as text and converted with ``try_cast``, so a field that
    does not parse becomes null instead of failing the job.
    """
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    raw = read_csv_text(spark, path, [n for n, _ in fields], multiline=multiline)
    return raw.select(*[F.col(f"`{n}`").try_cast(t).alias(n) for n, t in fields])
