"""Lexicon sentiment of product reviews (product_id, rating, text).

``score_reviews`` adds ``tokens``, ``score`` and ``sentiment`` without a
shuffle; the summaries aggregate the scored table. Reports that filter on
the label aggregate first, so the tokeniser is not copied into every
pushed-down predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fourfold.functions import sentiment as sx
from fourfold.functions.tokenize import unicode_tokens
from fourfold.operators.keyed import share_of_total, top_k_per_group


def score_reviews(reviews: DataFrame, positive=sx.POSITIVE_WORDS, negative=sx.NEGATIVE_WORDS,
                  text_col: str = "text", keep_tokens: bool = True) -> DataFrame:
    """Add ``tokens`` (optional), ``score`` and ``sentiment`` to every review.

    Null or empty text has no tokens and scores 0.0 (neutral).
    """
    # the token array is needed for the word reports anyway; scoring it with
    # one pass of a higher-order aggregate measured faster than re-scanning
    # the text with lexicon regular expressions
    with_tokens = reviews.withColumn("tokens", unicode_tokens(F.col(text_col)))
    score = sx.score("tokens", positive, negative)
    scored = with_tokens.withColumn("score", score).withColumn("sentiment", sx.label("score"))
    return scored if keep_tokens else scored.drop("tokens")


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """``(sentiment, count, pct)`` per label present, label ascending."""
    counts = scored.groupBy("sentiment").agg(F.count(F.lit(1)).alias("count"))
    # at most three rows, so a global window costs nothing
    return share_of_total(counts, "count", "pct").orderBy("sentiment")


def sentiment_by_product(scored: DataFrame) -> DataFrame:
    """``(product_id, sentiment, count, total_reviews, pct)`` per label present."""
    counts = scored.groupBy("product_id", "sentiment").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("product_id")  # at most three rows per product
    return counts.select(
        "product_id",
        "sentiment",
        "count",
        F.sum("count").over(w).cast("bigint").alias("total_reviews"),
    ).withColumn("pct", F.col("count") / F.col("total_reviews") * 100.0)


def product_profiles(by_product: DataFrame) -> DataFrame:
    """One row per product with a ``label -> 'n (p.p%)'`` map, for reports."""
    entry = F.struct(
        F.col("sentiment"),
        F.format_string("%d (%s%%)", F.col("count"), F.format_number(F.col("pct"), 1)),
    )
    return by_product.groupBy("product_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("profile")
    )


def words_by_sentiment(scored: DataFrame) -> DataFrame:
    """``(sentiment, word, count)``: every token counted under its review's label."""
    return (
        scored.select("sentiment", F.explode("tokens").alias("word"))
        .groupBy("sentiment", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_words_by_sentiment(scored: DataFrame, k: int = 5, order_col: str | None = None) -> DataFrame:
    """``(sentiment, rank, word, count)``: exactly ``k`` words per label
    (fewer if the label has fewer), count descending.

    Ties break by word ascending, or, with ``order_col`` (a column giving the
    reviews' input order), by first appearance: the review's order, then the
    token's position in it. The first-appearance minimum is an extra
    aggregate per (label, word), computed in the same hash aggregation.
    """
    if order_col is None:
        counts = words_by_sentiment(scored)
        order = [F.desc("count"), F.asc("word")]
    else:
        tokens = scored.select("sentiment", order_col, F.posexplode("tokens").alias("pos", "word"))
        counts = tokens.groupBy("sentiment", "word").agg(
            F.count(F.lit(1)).alias("count"), F.min(F.struct(order_col, "pos")).alias("first_seen")
        )
        order = [F.desc("count"), F.asc("first_seen")]
    return top_k_per_group(counts, ["sentiment"], k, order).select("sentiment", "rank", "word", "count")


def rating_agreement(scored: DataFrame) -> DataFrame:
    """``(agreement, count)``: 'match' or 'mismatch' of label and star rating."""
    return (
        scored.select(sx.agreement("rating", "sentiment").alias("agreement"))
        .groupBy("agreement")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def rating_sentiment_crosstab(scored: DataFrame) -> DataFrame:
    """``(rating, sentiment, count)``; a null rating is its own group."""
    return scored.groupBy("rating", "sentiment").agg(F.count(F.lit(1)).alias("count"))


def product_rating_summary(scored: DataFrame) -> DataFrame:
    """Per product: reviews, rated reviews, mean rating and mean score."""
    return scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"),
        F.avg("score").alias("avg_score"),
    )


def lexicon_word_hits(reviews: DataFrame, positive=sx.POSITIVE_WORDS, negative=sx.NEGATIVE_WORDS,
                      text_col: str = "text") -> DataFrame:
    """``(word, polarity, occurrences, reviews)`` per lexicon word that occurs.

    Each review contributes one (word, occurrences in it) pair per distinct
    lexicon word it holds, so a hot word costs one row per review.
    """
    lexicon = F.array(*[F.lit(w) for w in list(positive) + list(negative)])
    pos = F.array(*[F.lit(w) for w in positive])
    hits = reviews.select(F.filter(unicode_tokens(F.col(text_col)), lambda w: F.array_contains(lexicon, w)).alias("h"))
    per_review = hits.select(
        F.explode(
            F.transform(
                F.array_distinct("h"),
                lambda w: F.struct(w.alias("word"), F.size(F.filter("h", lambda x: x == w)).alias("n")),
            )
        ).alias("p")
    )
    return (
        per_review.groupBy(F.col("p.word").alias("word"))
        .agg(F.sum("p.n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("reviews"))
        .select(
            "word",
            F.when(F.array_contains(pos, F.col("word")), "positive").otherwise("negative").alias("polarity"),
            "occurrences",
            "reviews",
        )
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Records found more than once (nulls equal), with their ``copies``."""
    return (
        reviews.groupBy("product_id", "rating", "text")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def latest_versions(feed: DataFrame) -> DataFrame:
    """The last delivered version of each review of a feed.

    ``feed`` is (feed_no, review_id, product_id, rating, text) with feed_no the
    order of arrival. Adds ``copies``, the deliveries of the review, and
    ``first_no``, its first arrival.
    """
    version = F.struct("product_id", "rating", "text")
    return feed.groupBy("review_id").agg(
        F.max_by(version, "feed_no").alias("v"), F.count(F.lit(1)).alias("copies"), F.min("feed_no").alias("first_no")
    ).select("review_id", "v.*", "copies", "first_no")


def mark_reposts(reviews: DataFrame) -> DataFrame:
    """Add ``repost_of``: the review that first said the same of the product.

    ``reviews`` is as ``latest_versions`` gives it. Product and text compare
    exactly; an original, and a text that is null or only spaces, has null.
    Originals are found by aggregation, and only those posted again are
    joined back, so a text posted by very many is split like any hot join key.
    """
    said = F.trim("text") != ""
    originals = reviews.where(said).groupBy("product_id", "text").agg(
        F.min_by("review_id", "first_no").alias("original"), F.count(F.lit(1)).alias("posts")
    ).where("posts > 1").drop("posts")
    marked = reviews.join(originals, ["product_id", "text"], "left")
    return marked.select(
        *reviews.columns, F.when(F.col("original") != F.col("review_id"), F.col("original")).alias("repost_of")
    )


def recent_ratings(feed: DataFrame, recent: int = 20) -> DataFrame:
    """``(product_id, earlier_reviews, earlier_mean, recent_mean)``: the latest
    ``recent`` ratings of each product against all before them.

    ``feed`` is (feed_no, review_id, product_id, rating) with feed_no the order
    of arrival; the last version of a review counts, if it has a rating.
    Products without earlier ratings are left out. Only the latest ratings are
    ranked, and each task passes on no more than ``recent`` of a product; the
    earlier ones are what is left of the product's totals.
    """
    version = F.max(F.struct("feed_no", "product_id", "rating")).alias("v")
    rated = feed.groupBy("review_id").agg(version).select("v.*").where("rating IS NOT NULL")
    latest = top_k_per_group(rated, ["product_id"], recent, [F.desc("feed_no")]).groupBy("product_id").agg(
        F.sum("rating").alias("recent_sum")
    )
    totals = rated.groupBy("product_id").agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
    earlier = F.col("n") - recent
    return totals.where(earlier > 0).join(latest, "product_id").select(
        "product_id", earlier.alias("earlier_reviews"),
        ((F.col("total") - F.col("recent_sum")) / earlier).alias("earlier_mean"),
        (F.col("recent_sum") / recent).alias("recent_mean"),
    )


def rating_words(reviews: DataFrame) -> DataFrame:
    """``(word, favourable, unfavourable, weight)``: how many reviews of four
    stars and more, and of two and less, hold each word.

    ``weight`` is the log ratio of the two shares, smoothed by half a review:
    above 0 for words of well-rated reviews. Reviews with three stars or none
    are left out. A word counts once per review.
    """
    good = F.col("rating") >= 4
    judged = reviews.where(good | (F.col("rating") <= 2)).withColumn("good", good)
    sizes = judged.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).first()
    words = judged.select("good", F.explode(F.array_distinct(unicode_tokens("text"))).alias("word"))
    counts = words.groupBy("word").agg(
        F.count_if("good").alias("favourable"), F.count_if(~F.col("good")).alias("unfavourable")
    )

    def log_share(count: str, size: int) -> Column:
        return F.log((F.col(count) + 0.5) / F.lit(size + 1))

    weight = log_share("favourable", sizes["good"]) - log_share("unfavourable", sizes["bad"])
    return counts.withColumn("weight", F.round(weight, 6))
