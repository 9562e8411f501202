"""Lexicon sentiment on small review tables built here."""

from __future__ import annotations

import csv
import os

import pytest

from fourfold.operators import reviews as ops
from fourfold.plans import reviews as plans

# opinions on three invented products, made up for the test
REVIEWS = [
    ("CHA-1", 5, "chá excelente, aroma ótimo"),
    ("CHA-1", 4, "bom, e chegou cedo"),
    ("CHA-1", 2, "lata com defeito"),
    ("VASO-2", 1, "vaso rachado"),
    ("VASO-2", 5, "recomendo o vaso"),
    ("VASO-2", 1, "terrível, virou lixo"),
    ("VASO-2", 3, "o vaso é comum"),
    ("LUVA-3", 4, "nunca serviu"),
]
SCHEMA = "product_id string, rating int, text string"


@pytest.fixture(scope="module")
def scored(spark):
    return ops.score_reviews(spark.createDataFrame(REVIEWS, SCHEMA))


def test_labels(scored):
    labels = [r["sentiment"] for r in scored.collect()]
    assert labels == ["positivo", "positivo", "negativo", "neutro", "positivo", "negativo", "neutro", "negativo"]


def test_distribution_and_agreement(scored):
    dist = {r["sentiment"]: (r["count"], r["pct"]) for r in ops.sentiment_distribution(scored).collect()}
    assert dist == {"negativo": (3, 37.5), "neutro": (2, 25.0), "positivo": (3, 37.5)}
    agree = {r["agreement"]: r["count"] for r in ops.rating_agreement(scored).collect()}
    assert agree == {"match": 5, "mismatch": 3}


def test_by_product(scored):
    got = {(r["product_id"], r["sentiment"]): (r["count"], r["total_reviews"]) for r in
           ops.sentiment_by_product(scored).collect()}
    assert got == {
        ("CHA-1", "positivo"): (2, 3), ("CHA-1", "negativo"): (1, 3),
        ("VASO-2", "neutro"): (2, 4), ("VASO-2", "positivo"): (1, 4), ("VASO-2", "negativo"): (1, 4),
        ("LUVA-3", "negativo"): (1, 1),
    }


def test_top_words_keep_five_per_label(scored):
    top = ops.top_words_by_sentiment(scored, 5).collect()
    per = {}
    for r in top:
        per.setdefault(r["sentiment"], []).append((r["rank"], r["word"], r["count"]))
    assert {k: len(v) for k, v in per.items()} == {"positivo": 5, "negativo": 5, "neutro": 5}
    assert sorted(per["neutro"])[:2] == [(1, "vaso", 2), (2, "comum", 1)]


def test_top_words_with_first_seen_ties(spark):
    rows = [(i,) + r for i, r in enumerate(REVIEWS)]
    df = spark.createDataFrame(rows, "seq int, " + SCHEMA)
    top = ops.top_words_by_sentiment(ops.score_reviews(df), 5, order_col="seq").orderBy("sentiment", "rank")
    per = {}
    for r in top.collect():
        per.setdefault(r["sentiment"], []).append((r["word"], r["count"]))
    assert per["positivo"] == [("chá", 1), ("excelente", 1), ("aroma", 1), ("ótimo", 1), ("bom", 1)]
    assert per["negativo"] == [("lata", 1), ("com", 1), ("defeito", 1), ("terrível", 1), ("virou", 1)]
    assert per["neutro"] == [("vaso", 2), ("rachado", 1), ("o", 1), ("é", 1), ("comum", 1)]


@pytest.mark.parametrize(
    "text, score, label",
    [
        ("bom bom ruim", 1 / 3, "positivo"),
        ("não recomendo", 0.5, "positivo"),
        ("bom a b c d e f g h i", 0.1, "neutro"),
        ("bom a b c d e f g h", 1 / 9, "positivo"),
        ("", 0.0, "neutro"),
        ("   ", 0.0, "neutro"),
        (None, 0.0, "neutro"),
        ("ÓTIMO Ótimo otimo", 2 / 3, "positivo"),
        ("ruim", -1.0, "negativo"),
    ],
)
def test_scores(spark, text, score, label):
    df = spark.createDataFrame([("p", 3, text)], SCHEMA)
    r = ops.score_reviews(df).first()
    assert r["score"] == pytest.approx(score, abs=1e-12) and r["sentiment"] == label


def test_lexicon_hits_count_occurrences_and_reviews(spark):
    df = spark.createDataFrame([("p", 5, "bom bom ruim"), ("p", 1, "bom"), ("p", None, None)], SCHEMA)
    got = {r["word"]: (r["polarity"], r["occurrences"], r["reviews"]) for r in ops.lexicon_word_hits(df).collect()}
    assert got == {"bom": ("positive", 3, 2), "ruim": ("negative", 1, 1)}


def test_null_rating_is_mismatch_and_own_crosstab_group(spark):
    df = spark.createDataFrame([("p", None, "bom"), ("p", 3, "nada")], SCHEMA)
    scored = ops.score_reviews(df)
    assert {r["agreement"]: r["count"] for r in ops.rating_agreement(scored).collect()} == {"mismatch": 2}
    cross = sorted((r["rating"] if r["rating"] is not None else -1, r["sentiment"], r["count"])
                   for r in ops.rating_sentiment_crosstab(scored).collect())
    assert cross == [(-1, "positivo", 1), (3, "neutro", 1)]


def test_review_job_round_trips_quotes_commas_and_newlines(spark, tmp_path):
    from fourfold.sources.tables import read_csv_text

    # texts made up for the test, with the characters a CSV writer must escape
    tricky = [
        ("P1", 5, 'diz "ótimo", e mais'),
        ("P1", 1, "linha um\nlinha dois, ruim"),
        ("P2", None, "café ☕ top\r\nfim"),
        ("P2", 4, "  bom dia  "),
    ]
    df = spark.createDataFrame(REVIEWS + tricky, SCHEMA)
    out = str(tmp_path / "job")
    scored = plans.run_review_job(df, out)
    assert scored.count() == 12
    back = read_csv_text(spark, os.path.join(out, "scored_csv"), ["product_id", "rating", "text"], multiline=True)
    assert sorted(r["text"] for r in back.collect()) == sorted(t for _, _, t in REVIEWS + tricky)
    dist_dir = os.path.join(out, "sentiment_distribution.txt")
    lines = [line for f in sorted(os.listdir(dist_dir)) if f.startswith("part")
             for line in open(os.path.join(dist_dir, f), encoding="utf-8").read().splitlines()]
    assert lines[0].startswith("negativo: ") and all("%" in line for line in lines)
    csv_files = [f for f in os.listdir(os.path.join(out, "scored_csv")) if f.endswith(".csv")]
    with open(os.path.join(out, "scored_csv", csv_files[0]), encoding="utf-8", newline="") as fh:
        header = next(csv.reader(fh))
    assert header == ["product_id", "rating", "text", "score", "sentiment"]


def test_one_in_sixteen_prints_as_six_point_two(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1 / 16 * 100,)], "pct double")
    assert df.select(F.format_number("pct", 1)).first()[0] == "6.2"


def test_regex_score_equals_token_array_score(spark, odd):
    from pyspark.sql import functions as F

    from fourfold.functions import sentiment as sx
    from fourfold.functions.tokenize import unicode_tokens
    from fourfold.sources.tables import read_table

    reviews = read_table(spark, odd, "reviews")
    # a made-up lexicon with an accent, a multi-word entry and a hyphenated one
    pos = ("bom", "ótimo", "não recomendo", "super-bom", "top")
    neg = ("ruim", "péssimo", "lixo")
    both = reviews.select(
        sx.score(unicode_tokens("text"), pos, neg).alias("a"), sx.text_score("text", pos, neg).alias("b")
    )
    assert both.where(F.abs(F.col("a") - F.col("b")) > 1e-12).count() == 0
