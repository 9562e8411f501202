"""From raw documents to token ids: filter, deduplicate, decontaminate, mask and encode.

Each stage takes (spark, docs, folder of tables) and works on what the one
before it kept. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.llm import bpe, jaccard, language, leaks, personal
from fourfold.llm.jobs import limit_batches, table, token_ranks
from fourfold.sources.sinks import materialize, work_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in the languages that the labelled ones are written in.

    Null and empty texts, and those without a letter, are in no language and go.
    """
    limit_batches(spark)
    labels = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    return language.keep_known(docs, language.train(labels, docs.select(F.col("doc_id").alias("id"), "text")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Null and empty texts are like no other and stay.
    """
    limit_batches(spark)
    copies = jaccard.similar_texts(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts hold none."""
    limit_batches(spark)
    return leaks.without_leaks(docs, table(spark, tables_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put placeholders where documents hold personal data; null stays null."""
    limit_batches(spark)
    masked = personal.mask(docs, personal.fit(personal.labelled_examples()))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode documents; ``text`` is what the ids decode to, empty for null."""
    limit_batches(spark)
    kept = ("lang", "source")
    encoded = bpe.encode(docs, token_ranks(), keep=kept, decoded=True)
    count = (F.length("token_ids") / 4).cast("long").alias("n_tokens")
    return encoded.select("doc_id", F.col("decoded").cast("string").alias("text"), *kept, count, "token_ids")


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is saved and read again."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), work_dir(spark, "corpus"))
    return docs
