"""Review-sentiment jobs over the ``reviews`` table (product_id, rating, text).

Each public function takes a SparkSession and the folder holding the tables
and returns a DataFrame. ``review_sentiment_job`` is the whole batch job that
also writes the scored reviews and its four reports. The ``*_SQL`` constants
state the same results in DuckDB SQL; tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.functions import sentiment as sx
from fourfold.functions.tokenize import unicode_tokens
from fourfold.operators import learn
from fourfold.operators import reviews as ops
from fourfold.sources.sinks import materialize, work_dir, write_csv, write_lines
from fourfold.sources.tables import read_table


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


# Scored reviews in DuckDB: tokens, score and label per row.
SCORED_REVIEWS_SQL = rf"""
WITH r AS (
  SELECT product_id, rating, text,
         coalesce(regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}_]+'), []::VARCHAR[]) AS toks
  FROM reviews),
s AS (
  SELECT *, CASE WHEN len(toks) = 0 THEN 0.0 ELSE
           (len(list_filter(toks, lambda w: list_contains({_sql_list(sx.POSITIVE_WORDS)}, w)))
            - len(list_filter(toks, lambda w: list_contains({_sql_list(sx.NEGATIVE_WORDS)}, w))))::DOUBLE
           / len(toks) END AS score
  FROM r)
SELECT *, CASE WHEN score > 0.1 THEN 'positivo' WHEN score < -0.1 THEN 'negativo' ELSE 'neutro' END AS sentiment
FROM s
"""
_S = f"({SCORED_REVIEWS_SQL})"

RECENT_RATINGS_SQL = """
WITH v AS (
  SELECT product_id, rating, feed_no FROM review_feed
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY feed_no DESC) = 1),
r AS (
  SELECT product_id, rating, row_number() OVER (PARTITION BY product_id ORDER BY feed_no DESC) <= 20 AS recent
  FROM v WHERE rating IS NOT NULL)
SELECT product_id, count(*) FILTER (NOT recent) AS earlier_reviews,
       avg(rating) FILTER (NOT recent) AS earlier_mean, avg(rating) FILTER (recent) AS recent_mean
FROM r GROUP BY product_id HAVING earlier_reviews > 0
"""

RATING_WORDS_SQL = r"""
WITH r AS (
  SELECT rating >= 4 AS good, list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS words
  FROM reviews WHERE rating >= 4 OR rating <= 2),
n AS (SELECT count(*) FILTER (good) AS f, count(*) FILTER (NOT good) AS u FROM r),
w AS (
  SELECT word, count(*) FILTER (good) AS favourable, count(*) FILTER (NOT good) AS unfavourable
  FROM (SELECT good, unnest(words) AS word FROM r) GROUP BY word)
SELECT word, favourable, unfavourable,
       round(ln((favourable + 0.5) / (f + 1)) - ln((unfavourable + 0.5) / (u + 1)), 6) AS weight
FROM w, n
"""

REVIEW_SENTIMENT_JOB_SQL = f"SELECT product_id, rating, text, score, sentiment FROM {_S}"

SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT sentiment, count(*)::BIGINT AS count, count(*) / (SELECT count(*) FROM reviews) * 100 AS pct
FROM {_S} GROUP BY sentiment
"""

SENTIMENT_BY_PRODUCT_SQL = f"""
SELECT product_id, sentiment, count(*)::BIGINT AS count,
       (sum(count(*)) OVER (PARTITION BY product_id))::BIGINT AS total_reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY product_id) * 100 AS pct
FROM {_S} GROUP BY product_id, sentiment
"""

WORDS_BY_SENTIMENT_SQL = f"""
SELECT sentiment, word, count(*)::BIGINT AS count
FROM (SELECT sentiment, unnest(toks) AS word FROM {_S}) GROUP BY sentiment, word
"""

TOP_WORDS_BY_SENTIMENT_SQL = f"""
SELECT sentiment, row_number() OVER (PARTITION BY sentiment ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM ({WORDS_BY_SENTIMENT_SQL}) QUALIFY rank <= 5
"""

RATING_AGREEMENT_SQL = f"""
SELECT CASE WHEN (rating >= 4 AND sentiment = 'positivo') OR (rating <= 2 AND sentiment = 'negativo')
            THEN 'match' ELSE 'mismatch' END AS agreement, count(*)::BIGINT AS count
FROM {_S} GROUP BY 1
"""

RATING_SENTIMENT_CROSSTAB_SQL = f"""
SELECT rating, sentiment, count(*)::BIGINT AS count FROM {_S} GROUP BY rating, sentiment
"""

PRODUCT_RATING_SUMMARY_SQL = f"""
SELECT product_id, count(*)::BIGINT AS reviews, count(rating)::BIGINT AS rated,
       avg(rating)::DOUBLE AS avg_rating, avg(score)::DOUBLE AS avg_score
FROM {_S} GROUP BY product_id
"""

LEXICON_WORD_HITS_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, toks FROM {_S}),
w AS (SELECT rid, unnest(toks) AS word FROM t)
SELECT word,
       CASE WHEN list_contains({_sql_list(sx.POSITIVE_WORDS)}, word) THEN 'positive' ELSE 'negative' END AS polarity,
       count(*)::BIGINT AS occurrences, count(DISTINCT rid)::BIGINT AS reviews
FROM w
WHERE list_contains({_sql_list(sx.POSITIVE_WORDS + sx.NEGATIVE_WORDS)}, word)
GROUP BY word
"""

REVIEW_FEED_LOAD_SQL = """
WITH v AS (SELECT *, count(*) OVER (PARTITION BY review_id) AS copies,
                  min(feed_no) OVER (PARTITION BY review_id) AS first_no
           FROM review_feed QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY feed_no DESC) = 1),
o AS (SELECT *, first_value(review_id) OVER (PARTITION BY product_id, text ORDER BY first_no) AS original FROM v)
SELECT review_id, product_id, rating, text, copies::BIGINT AS copies,
       CASE WHEN trim(text, ' ') <> '' AND original <> review_id THEN original END AS repost_of
FROM o
"""

TOP_WORDS_BY_SENTIMENT_FIRST_SEEN_SQL = f"""
WITH s AS ({SCORED_REVIEWS_SQL.replace("SELECT product_id", "SELECT feed_no, product_id").replace("FROM reviews", "FROM review_feed")}),
t AS (SELECT sentiment, feed_no, unnest(toks) AS word, generate_subscripts(toks, 1) AS pos FROM s),
w AS (SELECT sentiment, word, count(*)::BIGINT AS count, min((feed_no, pos)) AS seen FROM t GROUP BY ALL)
SELECT sentiment, row_number() OVER (PARTITION BY sentiment ORDER BY count DESC, seen)::INTEGER AS rank, word, count
FROM w QUALIFY rank <= 5
"""

DUPLICATE_REVIEWS_SQL = """
SELECT product_id, rating, text, count(*)::BIGINT AS copies FROM reviews GROUP BY ALL HAVING count(*) >= 2
"""


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.score_reviews(_reviews(spark, tables_dir))


def sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and their percentage per sentiment label."""
    return ops.sentiment_distribution(_scored(spark, tables_dir))


def sentiment_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: reviews and share of each sentiment label present."""
    return ops.sentiment_by_product(_scored(spark, tables_dir))


def words_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts within each sentiment label."""
    return ops.words_by_sentiment(_scored(spark, tables_dir))


def top_words_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent tokens of each sentiment label."""
    return ops.top_words_by_sentiment(_scored(spark, tables_dir), 5)


def rating_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the lexicon label agrees with the star rating."""
    return ops.rating_agreement(_scored(spark, tables_dir))


def rating_sentiment_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per (star rating, sentiment label) pair."""
    return ops.rating_sentiment_crosstab(_scored(spark, tables_dir))


def product_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: reviews, rated reviews, mean rating and mean score."""
    return ops.product_rating_summary(_scored(spark, tables_dir))


def lexicon_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lexicon word: its polarity, occurrences and reviews holding it."""
    return ops.lexicon_word_hits(_reviews(spark, tables_dir))


def duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review records found more than once, with their number of copies."""
    return ops.duplicate_reviews(read_table(spark, tables_dir, "reviews"))


def top_words_text(top: DataFrame, heading: str = "Sentimento %s:") -> DataFrame:
    """The most frequent words of each label as text lines: for each label in
    turn its heading, then 'word: count' by rank."""
    labels = F.array(*[F.lit(x) for x in (sx.POSITIVE_LABEL, sx.NEGATIVE_LABEL, sx.NEUTRAL_LABEL)])
    heads = top.sparkSession.range(1).select(F.explode(labels).alias("sentiment")).select(
        "sentiment", F.lit(0).alias("rank"), F.format_string(heading, "sentiment").alias("value")
    )
    lines = top.select("sentiment", "rank", F.format_string("%s: %d", "word", "count").alias("value"))
    # a few lines: sorted inside one partition
    return lines.unionByName(heads).coalesce(1).sortWithinPartitions(
        F.array_position(labels, F.col("sentiment")), "rank"
    ).select("value")


def run_review_job(reviews: DataFrame, out_dir: str, positive=sx.POSITIVE_WORDS,
                   negative=sx.NEGATIVE_WORDS, k: int = 5) -> DataFrame:
    """The whole review job over a reviews table; writes under ``out_dir``.

    * ``scored``: every review with score and label, as UTF-8 CSV with a
      header (quotes doubled, line breaks kept inside quoted fields), and as
      Parquet for the reports;
    * ``sentiment_distribution.txt``: ``label: count (p.p%)``;
    * ``sentiment_by_product.txt``: ``product: {"label": "n (p.p%)", ...}``;
    * ``top_words.txt``: a heading per label, then ``word: count``;
    * ``rating_agreement.txt``: ``match: n`` and ``mismatch: n``.

    The scored table is written once and the reports read it back; only the
    word report splits the texts again. Returns the scored reviews.
    """
    scored = materialize(score_for_job(reviews, positive, negative), os.path.join(out_dir, "scored_parquet"))
    write_csv(scored, os.path.join(out_dir, "scored_csv"))

    dist = ops.sentiment_distribution(scored)
    # the three small reports are sorted inside one partition: no range shuffle
    write_lines(
        dist.coalesce(1)
        .sortWithinPartitions("sentiment")
        .select(F.format_string("%s: %d (%s%%)", "sentiment", "count", F.format_number("pct", 1)).alias("value")),
        os.path.join(out_dir, "sentiment_distribution.txt"),
    )
    profiles = ops.product_profiles(ops.sentiment_by_product(scored))
    write_lines(
        profiles.orderBy("product_id").select(
            F.concat(F.col("product_id"), F.lit(": "), F.to_json("profile")).alias("value")
        ),
        os.path.join(out_dir, "sentiment_by_product.txt"),
    )
    tokenised = scored.withColumn("tokens", unicode_tokens("text"))
    write_lines(top_words_text(ops.top_words_by_sentiment(tokenised, k)), os.path.join(out_dir, "top_words.txt"))
    agreement = ops.rating_agreement(scored)
    write_lines(
        agreement.coalesce(1)
        .sortWithinPartitions("agreement")
        .select(F.format_string("%s: %d", "agreement", "count").alias("value")),
        os.path.join(out_dir, "rating_agreement.txt"),
    )
    return scored


def score_for_job(reviews: DataFrame, positive=sx.POSITIVE_WORDS, negative=sx.NEGATIVE_WORDS) -> DataFrame:
    """The three review columns with score and label added."""
    return ops.score_reviews(reviews.select("product_id", "rating", "text"), positive, negative, keep_tokens=False)


def review_sentiment_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole review job on the reviews table; returns the scored reviews."""
    out = out_dir or work_dir(spark, "review_sentiment_job")
    return run_review_job(_reviews(spark, tables_dir), out).select(
        "product_id", "rating", "text", "score", "sentiment"
    )


def review_label_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review labelled 'positive' or 'negative' by a text classifier
    trained on the reviews' star ratings (4-5 favourable, 1-2 not)."""
    reviews = _reviews(spark, tables_dir)
    return learn.review_classifier(reviews).select("product_id", "rating", "text", "predicted")


def review_feed_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest version of every review of the feed, with re-posts marked, written as a table."""
    latest = materialize(
        ops.latest_versions(read_table(spark, tables_dir, "review_feed")), work_dir(spark, "latest_reviews")
    )
    loaded = ops.mark_reposts(latest).drop("first_no")
    return materialize(loaded, out_dir or work_dir(spark, "review_feed_load"))


def top_words_by_sentiment_first_seen(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five most frequent words per label of the review feed; of equally
    frequent words the one seen first comes first. Also written as a text report."""
    out = out_dir or work_dir(spark, "top_words_by_sentiment_first_seen")
    scored = ops.score_reviews(read_table(spark, tables_dir, "review_feed"))
    top = materialize(ops.top_words_by_sentiment(scored, 5, "feed_no"), os.path.join(out, "rows"))
    write_lines(top_words_text(top), os.path.join(out, "report"))
    return top


def recent_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean of each product's 20 latest ratings against the mean of all before them."""
    return ops.recent_ratings(read_table(spark, tables_dir, "review_feed"))


def rating_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each word marks well-rated or badly rated reviews."""
    return ops.rating_words(_reviews(spark, tables_dir))


def review_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most likely words of each of five topics that reviews are about."""
    return learn.review_topics(_reviews(spark, tables_dir))
