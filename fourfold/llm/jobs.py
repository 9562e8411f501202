"""Corpus jobs over a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.llm import bpe, codes, jaccard, language, leaks, mixing, pages, passages, personal, quality, ranking, rules, warc
from fourfold.sources.sinks import work_dir


#: Texts can be long, so batches sent to Python hold fewer rows than Spark's default.
ROWS_PER_BATCH = 2000


def limit_batches(spark: SparkSession) -> None:
    """Bound the memory that a batch of texts takes in an executor and its Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_ranks(folder: str | None = None) -> bytes:
    """The byte-level BPE ranks in ``folder`` (default: TOKENIZER_DIR)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return counts and digests."""
    ids = bpe.encode(table(spark, tables_dir, "documents"), token_ranks(), decoded=True)
    return ids.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fold(parts: int) -> Column:
    """A repeatable fold number from 0 to ``parts`` - 1 for each document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def identified(texts: DataFrame) -> DataFrame:
    return texts.select(F.col("doc_id").alias("id"), "text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of the labelled ones."""
    documents = table(spark, tables_dir, "documents")
    labels = documents.where(fold(3) != 1).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    model = language.train(labels, identified(documents))
    return language.identify(documents, model).select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality, learning from four fifths of the labelled ones."""
    documents = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(fold(5) != 0).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    scored = quality.rate(documents, quality.train(labels, identified(documents)))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count what the quality rules look at in every document, and decide which to keep."""
    documents = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return rules.judge(documents, rules.train(labels, identified(documents)))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document: counts by kind, and spans as text and digest."""
    model = personal.fit(personal.labelled_examples())
    of_kind = lambda kind: lambda s: s["kind"] == kind
    found = personal.find(table(spark, tables_dir, "documents"), model)
    usual = F.filter("spans", lambda s: s["usual"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[F.size(F.filter(usual, of_kind(k))).cast("long").alias(f"n_{k}") for k in personal.KINDS],
        F.sha2(written(usual), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share most of their five-word shingles."""
    return jaccard.similar_texts(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and similarity of each."""
    return leaks.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page in WARC files and list what the files hold."""
    folder = work_dir(spark, "warc")
    files = warc.write_archives(table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(files, folder).drop("url")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return pages.page_text(table(spark, tables_dir, "pages"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur again out of every document."""
    cut = passages.remove_repeats(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress every embedding to 16 bytes, with its error and that of all embeddings with its label."""
    coded, books = codes.compress(table(spark, tables_dir, "embeddings"), keep=("label",))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.flatten().tolist()).encode()).hexdigest()
    return codes.group_errors(coded, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        F.col("group_error").alias("label_error"),
        F.lit(digest).alias("codebooks_sha256"),
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.best_texts(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mixed = mixing.mix(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
