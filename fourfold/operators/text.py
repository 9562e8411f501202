"""Word-frequency analyses over a table of text lines.

Inputs are DataFrames with a text column (``value`` by default) and, for the
per-file analyses, a ``file_name`` column. Every count is an ordinary hash
aggregate: tokens are exploded inside the scan stage, partially counted per
task, shuffled by word and merged, so a billion lines cost one shuffle of
(word, partial count) pairs, never of raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourfold.functions.tokenize import alnum_tokens, is_blank, strip_whitespace, tokens
from fourfold.operators.keyed import top_k, top_k_per_group


def words(lines: DataFrame, mode: str = "alnum", text_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence (column ``word``), keeping ``keep`` columns."""
    return lines.select(*keep, F.explode(tokens(F.col(text_col), mode)).alias("word"))


def word_count(lines: DataFrame, mode: str = "alnum", text_col: str = "value", ordered: bool = True) -> DataFrame:
    """``(word, count)`` over all lines, count descending then word ascending.

    ``mode`` picks the tokeniser (``alnum``, ``light``, ``alpha`` or
    ``unicode``). ``ordered=False`` skips the final sort, for results that are
    written or aggregated further.
    """
    counts = words(lines, mode, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("word")) if ordered else counts


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of a word count with their ``rank``.

    Ties are broken by word ascending, so the result is unique. Planned as a
    per-partition top-k followed by one merge of ``k`` rows per partition.
    """
    return top_k(counts, k, [F.desc("count"), F.asc("word")]).select("word", "count", "rank")


def corpus_totals(lines: DataFrame, mode: str = "alnum", text_col: str = "value") -> DataFrame:
    """Exactly one row: ``unique_words`` and ``total_words`` (zeros when empty)."""
    counts = words(lines, mode, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.agg(
        F.count(F.lit(1)).alias("unique_words"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_words"),
    )


def word_count_by_file(lines: DataFrame, mode: str = "alnum") -> DataFrame:
    """``(file_name, word, count)``: occurrences of each word within each file."""
    return (
        words(lines, mode, keep=("file_name",))
        .groupBy("file_name", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def document_frequency(lines: DataFrame, mode: str = "alnum") -> DataFrame:
    """``(word, files, occurrences)``: files containing a word and its total count.

    Counts per (file, word) first, so the distinct-file count needs no second
    distinct aggregation and the shuffle carries one row per (file, word).
    """
    per_file = word_count_by_file(lines, mode)
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("count").cast("bigint").alias("occurrences"),
    )


def tfidf_top_terms(lines: DataFrame, k: int = 10, mode: str = "alnum") -> DataFrame:
    """The ``k`` words of each file with the highest tf-idf.

    tf = occurrences in the file / tokens in the file; idf = ln(N / df) with N
    the number of distinct files in the input (including files with no
    tokens) and df the number of files holding the word. Ranked per file by
    tf_idf descending, then word ascending.
    """
    per_file = word_count_by_file(lines, mode)
    # N as a scalar subquery: evaluated once, then inlined as a literal.
    n_files = lines.agg(F.count_distinct("file_name")).scalar()
    # Joined back, not taken in windows: a word that every file holds would be
    # one window in one task, while a join splits it.
    files = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    lengths = per_file.groupBy("file_name").agg(F.sum("count").alias("length"))
    scored = per_file.join(files, "word").join(lengths, "file_name").select(
        "file_name", "word", ((F.col("count") / F.col("length")) * F.log(n_files / F.col("df"))).alias("tf_idf")
    )
    best = top_k_per_group(scored, ["file_name"], k, [F.desc("tf_idf"), F.asc("word")])
    return best.select("file_name", "rank", "word", "tf_idf")


def word_index(lines: DataFrame, mode: str = "alnum") -> DataFrame:
    """``(word, file_name, line_nos)``: where each word occurs.

    ``line_nos`` are the numbers of the lines that hold the word, ascending,
    each once. A row lists the lines of one file only.
    """
    found = lines.select("file_name", "line_no", F.explode(F.array_distinct(tokens("value", mode))).alias("word"))
    return found.groupBy("word", "file_name").agg(F.sort_array(F.collect_set("line_no")).alias("line_nos"))


def bigram_count(lines: DataFrame, mode: str = "alnum", text_col: str = "value") -> DataFrame:
    """``(first_word, second_word, count)`` for adjacent tokens within a line."""
    toks = lines.select(tokens(F.col(text_col), mode).alias("t"))
    pairs = toks.select(
        F.explode(
            F.arrays_zip(
                F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0))).alias("first_word"),
                F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0))).alias("second_word"),
            )
        ).alias("p")
    )
    return (
        pairs.groupBy(F.col("p.first_word").alias("first_word"), F.col("p.second_word").alias("second_word"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def duplicate_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Lines (stripped of outer whitespace) that occur in two or more rows.

    ``occurrences`` counts rows, ``files`` distinct file names. Blank lines
    are ignored; case and inner spacing are kept.
    """
    norm = lines.select("file_name", strip_whitespace(F.col(text_col)).alias("line")).where(F.col("line") != "")
    per_file = norm.groupBy("line", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("line")
        .agg(F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("files"))
        .where(F.col("occurrences") >= 2)
    )


def line_stats_by_file(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Per file: lines, blank lines, alnum words, characters and longest line.

    Lengths are in Unicode code points.
    """
    v = F.col(text_col)
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank(v)).alias("blank_lines"),
        F.coalesce(F.sum(F.size(alnum_tokens(v))), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum(F.char_length(v)), F.lit(0)).cast("bigint").alias("chars"),
        F.max(F.char_length(v)).cast("int").alias("max_line_chars"),
    )


def approx_distinct_words_by_file(lines: DataFrame, mode: str = "alnum", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct words per file from a HyperLogLog++ sketch.

    Memory per file is a fixed-size sketch whatever the file's vocabulary;
    ``rsd`` is the relative standard deviation (1% keeps nearly every
    estimate within 5%).
    """
    return (
        words(lines, mode, keep=("file_name",))
        .groupBy("file_name")
        .agg(F.approx_count_distinct("word", rsd).alias("distinct_words_est"))
    )
