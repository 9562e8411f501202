"""Text jobs over the ``text_lines`` table (file_name, line_no, value).

Each public function takes a SparkSession and the folder holding the tables
and returns a DataFrame; the ``*_job`` functions also write their outputs,
as the batch jobs they stand for do. The ``*_SQL`` constants state the same
results in DuckDB SQL over a view per table; tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.operators import text as ops
from fourfold.operators.search import search_lines as find_lines
from fourfold.sources.sinks import key_count_lines, materialize, work_dir, write_lines, write_parquet
from fourfold.sources.tables import read_table

# alnum tokens of text_lines.value in DuckDB: delete all but ASCII letters,
# digits and (Python) whitespace, lower-case, take runs of a-z0-9.
_ALNUM_TOKENS_SQL = (
    r"regexp_extract_all(lower(regexp_replace(value, "
    r"'[^a-zA-Z0-9\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g')), '[a-z0-9]+')"
)

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_ALNUM_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word
"""

LIGHT_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(replace(replace(lower(value), '.', ''), ',', ''),
                                       '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+')) AS word
      FROM text_lines)
GROUP BY word
"""

ALPHA_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(regexp_replace(lower(value), '[^a-z \r\n]', '', 'g'), '[a-z]+')) AS word
      FROM text_lines)
GROUP BY word
"""

# The whole word-count jobs return their full count tables.
WORD_COUNT_JOB_SQL = WORD_COUNT_SQL
WORD_COUNT_LIGHT_JOB_SQL = LIGHT_WORD_COUNT_SQL
WORD_COUNT_ALPHA_JOB_SQL = ALPHA_WORD_COUNT_SQL

WORD_INDEX_SQL = f"""
SELECT word, file_name, list(DISTINCT line_no ORDER BY line_no) AS line_nos
FROM (SELECT file_name, line_no, unnest({_ALNUM_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word, file_name
"""

SEARCHES = ("Big Data analytics", "the future of technology")

SEARCH_LINES_SQL = f"""
WITH l AS (SELECT file_name, line_no, value, {_ALNUM_TOKENS_SQL} AS words FROM text_lines),
q AS (SELECT query, unnest(string_split(lower(query), ' ')) AS word FROM (VALUES {", ".join(f"('{q}')" for q in SEARCHES)}) v(query)),
t AS (SELECT file_name, line_no, value, len(words) AS d, unnest(words) AS word FROM l),
f AS (SELECT file_name, line_no, value, d, word, count(*) AS f FROM t WHERE word IN (SELECT word FROM q) GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM f GROUP BY 1),
c AS (SELECT count(*) AS n, avg(len(words)) AS l FROM l WHERE len(words) > 0),
s AS (SELECT query, file_name, line_no, value,
             round(sum(ln(1 + (c.n - n.n + 0.5) / (n.n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * d / c.l)), 6) AS score
      FROM f JOIN q USING (word) JOIN n USING (word), c GROUP BY ALL)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, file_name, line_no)::INTEGER AS rank,
       file_name, line_no, value, score
FROM s QUALIFY rank <= 10
"""

TOP_WORDS_SQL = f"""
SELECT word, count, row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank
FROM ({WORD_COUNT_SQL})
QUALIFY rank <= 20
"""

CORPUS_TOTALS_SQL = f"""
SELECT count(*)::BIGINT AS unique_words, coalesce(sum(count), 0)::BIGINT AS total_words
FROM ({WORD_COUNT_SQL})
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT file_name, word, count(*)::BIGINT AS count
FROM (SELECT file_name, unnest({_ALNUM_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY file_name, word
"""

DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS occurrences
FROM (SELECT file_name, unnest({_ALNUM_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word
"""

TFIDF_TOP_TERMS_SQL = f"""
WITH per_file AS ({WORD_COUNT_BY_FILE_SQL}),
n AS (SELECT count(DISTINCT file_name) AS n FROM text_lines),
ft AS (SELECT file_name, sum(count) AS toks FROM per_file GROUP BY file_name),
df AS (SELECT word, count(*) AS df FROM per_file GROUP BY word),
scored AS (
  SELECT p.file_name, p.word, (p.count / ft.toks) * ln((SELECT n FROM n) / df.df) AS tf_idf
  FROM per_file p JOIN ft USING (file_name) JOIN df USING (word))
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY tf_idf DESC, word)::INTEGER AS rank,
       word, tf_idf
FROM scored
QUALIFY rank <= 10
"""

BIGRAM_COUNT_SQL = f"""
WITH t AS (SELECT {_ALNUM_TOKENS_SQL} AS toks FROM text_lines),
p AS (SELECT toks[i] AS first_word, toks[i + 1] AS second_word
      FROM t, range(1, len(toks)) r(i))
SELECT first_word, second_word, count(*)::BIGINT AS count FROM p GROUP BY ALL
"""

DUPLICATE_LINES_SQL = r"""
WITH n AS (
  SELECT file_name,
         regexp_replace(value, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS line
  FROM text_lines)
SELECT line, count(*)::BIGINT AS occurrences, count(DISTINCT file_name)::BIGINT AS files
FROM n WHERE line <> '' GROUP BY line HAVING count(*) >= 2
"""

LINE_STATS_BY_FILE_SQL = rf"""
SELECT file_name,
       count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE regexp_full_match(value, '[\t-\r\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}]*'))::BIGINT AS blank_lines,
       coalesce(sum(len({_ALNUM_TOKENS_SQL})), 0)::BIGINT AS words,
       coalesce(sum(length(value)), 0)::BIGINT AS chars,
       max(length(value))::INTEGER AS max_line_chars
FROM text_lines GROUP BY file_name
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent alnum words of the corpus, ranked from 1."""
    return ops.top_words(ops.word_count(_lines(spark, tables_dir), "alnum"), k)


def corpus_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and total alnum words of the corpus (one row)."""
    return ops.corpus_totals(_lines(spark, tables_dir), "alnum")


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alnum word counts per file."""
    return ops.word_count_by_file(_lines(spark, tables_dir), "alnum")


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files containing each alnum word and its total count."""
    return ops.document_frequency(_lines(spark, tables_dir), "alnum")


def tfidf_top_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most characteristic alnum words of each file by tf-idf."""
    return ops.tfidf_top_terms(_lines(spark, tables_dir), k, "alnum")


def bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of adjacent alnum word pairs within lines."""
    return ops.bigram_count(_lines(spark, tables_dir), "alnum")


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped lines found in two or more rows, with their rows and files."""
    return ops.duplicate_lines(_lines(spark, tables_dir))


def line_stats_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file size profile: lines, blank lines, words, characters, longest line."""
    return ops.line_stats_by_file(_lines(spark, tables_dir))


def approx_distinct_words_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct alnum words per file (HyperLogLog++)."""
    return ops.approx_distinct_words_by_file(_lines(spark, tables_dir), "alnum")


def run_word_count_job(lines: DataFrame, out_dir: str, mode: str = "alnum", top: int = 15,
                       text_output: bool = True, parquet_output: bool = True) -> dict[str, DataFrame]:
    """A whole word-count job over a table of lines.

    Counts words under ``mode``, writes the counts as ``word: count`` text
    lines (count descending) and/or as Parquet under ``out_dir``, replacing
    older output, writes the ``top`` most frequent words (``top``) and the
    corpus totals (``totals``) as text, and returns the counts (read back
    from Parquet), the top words and the totals.
    """
    counts = ops.word_count(lines, mode, ordered=False)
    parquet_path = os.path.join(out_dir, "counts")
    saved = materialize(counts, parquet_path) if parquet_output else counts
    ordered = saved.orderBy(F.desc("count"), F.asc("word"))
    if text_output:
        write_lines(key_count_lines(ordered, "word", "count"), os.path.join(out_dir, "text"))
    totals = saved.agg(
        F.count(F.lit(1)).alias("unique_words"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_words"),
    )
    top_words = ops.top_words(saved, top)
    # small reports: the top words (at most ``top`` lines) and one totals line
    write_lines(key_count_lines(top_words.orderBy("rank"), "word", "count").coalesce(1), os.path.join(out_dir, "top"))
    write_lines(
        totals.select(F.format_string("unique_words: %d, total_words: %d", "unique_words", "total_words")
                      .alias("value")).coalesce(1),
        os.path.join(out_dir, "totals"),
    )
    return {"counts": ordered, "top": top_words, "totals": totals}


def word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole alnum word-count job: counts as text and Parquet, top 15, totals.

    Returns the full ``(word, count)`` table, count descending.
    """
    out = out_dir or work_dir(spark, "word_count_job")
    return run_word_count_job(_lines(spark, tables_dir), out, "alnum", 15)["counts"]


def word_count_light_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole light-rule word count: text output, top 20; returns all counts."""
    out = out_dir or work_dir(spark, "word_count_light_job")
    return run_word_count_job(_lines(spark, tables_dir), out, "light", 20)["counts"]


ALPHA_WORD_COUNT_SPARK_SQL = """
SELECT word, count(*) AS count
FROM (SELECT explode(regexp_extract_all(regexp_replace(lower(value), '[^a-z \\r\\n]', ''), '[a-z]+', 0)) AS word
      FROM {view})
GROUP BY word
"""


def alpha_word_count_sql(lines: DataFrame, view: str = "documents") -> DataFrame:
    """The alpha word count through the SQL interface, over a temp view."""
    lines.createOrReplaceTempView(view)
    return lines.sparkSession.sql(ALPHA_WORD_COUNT_SPARK_SQL.format(view=view))


def run_alpha_word_count(lines: DataFrame, out_dir: str) -> DataFrame:
    """Alpha-rule word count through the DataFrame and SQL interfaces.

    Both forms are written as Parquet (``dataframe`` and ``sql`` folders) and
    the 20 most frequent words as text (``top``), replacing old output.
    Returns ``(word, count)`` as stored.
    """
    counts = materialize(ops.word_count(lines, "alpha", ordered=False), os.path.join(out_dir, "dataframe"))
    write_parquet(alpha_word_count_sql(lines), os.path.join(out_dir, "sql"))
    top = ops.top_words(counts, 20).orderBy("rank")
    write_lines(key_count_lines(top, "word", "count").coalesce(1), os.path.join(out_dir, "top"))
    return counts


def word_count_alpha_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole alpha-rule word count; returns all counts, count descending."""
    out = out_dir or work_dir(spark, "word_count_alpha_job")
    return run_alpha_word_count(_lines(spark, tables_dir), out).orderBy(F.desc("count"), F.asc("word"))


def word_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every word, the files and line numbers where it occurs, written as a table."""
    return materialize(ops.word_index(_lines(spark, tables_dir)), out_dir or work_dir(spark, "word_index"))


def search_lines(spark: SparkSession, tables_dir: str, queries: tuple[str, ...] = SEARCHES) -> DataFrame:
    """The 10 lines that answer each query best, most relevant first."""
    return find_lines(_lines(spark, tables_dir), queries)
