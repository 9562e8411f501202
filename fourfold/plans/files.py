"""One run over raw files: log reports, review reports and word counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.plans.logs import run_log_report
from fourfold.plans.reviews import run_review_job
from fourfold.plans.text import run_alpha_word_count
from fourfold.sources.tables import SCHEMAS, read_csv_typed, read_lines


def run_reports(spark: SparkSession, log_path: str, reviews_path: str, text_path: str, out_dir: str) -> DataFrame:
    """Report on access logs, a reviews CSV and text files, each a file or a folder.

    Writes the strict log report (``logs``), the scored reviews with their
    reports (``reviews``) and the alpha word counts (``words``) under
    ``out_dir``, replacing old output. Lines end at LF alone. Returns control
    totals ``(report, items, total)``:

    * ``urls``: distinct URLs and parsed log lines;
    * ``products``: distinct products and review records;
    * ``words``: distinct words and all words.
    """
    log_dir = os.path.join(out_dir, "logs")
    run_log_report(read_lines(spark, log_path, line_end="\n"), log_dir)
    reviews = read_csv_typed(spark, reviews_path, SCHEMAS["reviews"], multiline=True)
    scored = run_review_job(reviews, os.path.join(out_dir, "reviews"))
    words = run_alpha_word_count(read_lines(spark, text_path, line_end="\n"), os.path.join(out_dir, "words"))

    urls = spark.read.parquet(os.path.join(log_dir, "counts")).where("report = 'top_urls'")
    products = scored.groupBy("product_id").agg(F.count(F.lit(1)).alias("count"))

    def totals(report: str, counts: DataFrame) -> DataFrame:
        total = F.coalesce(F.sum("count"), F.lit(0)).cast("bigint")
        return counts.agg(F.count(F.lit(1)).alias("items"), total.alias("total")).select(
            F.lit(report).alias("report"), "items", "total"
        )

    return totals("urls", urls).unionByName(totals("products", products)).unionByName(totals("words", words))
