"""Tokenisers and word-count analyses on small tables built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from fourfold.functions.tokenize import tokens
from fourfold.operators import text as ops

SENTENCES = [
    "Rivers carry sand to the sea",
    "Sand on the beach meets sand from rivers",
    "The sea gives sand back",
    "Wind moves the beach",
    "Gulls sleep on posts",
]


def _tokens(spark, value, mode):
    df = spark.createDataFrame([(value,)], "value string")
    return df.select(tokens("value", mode).alias("t")).first()["t"]


def test_four_tokenisers_disagree_as_documented(spark):
    s = "Don't re-use 2 cafés!"
    assert _tokens(spark, s, "alnum") == ["dont", "reuse", "2", "cafs"]
    assert _tokens(spark, s, "light") == ["don't", "re-use", "2", "cafés!"]
    assert _tokens(spark, s, "alpha") == ["dont", "reuse", "cafs"]
    assert _tokens(spark, s, "unicode") == ["don", "t", "re", "use", "2", "cafés"]


def test_tab_and_no_break_space_join_only_in_alpha(spark):
    for sep in ("\t", " "):
        s = f"a{sep}b"
        assert _tokens(spark, s, "alpha") == ["ab"]
        assert _tokens(spark, s, "alnum") == ["a", "b"]
        assert _tokens(spark, s, "light") == ["a", "b"]
        assert _tokens(spark, s, "unicode") == ["a", "b"]


def test_empty_blank_and_null_give_no_tokens(spark):
    for mode in ("alnum", "light", "alpha"):
        for s in ("", "   ", "\t\r\n"):
            assert _tokens(spark, s, mode) == []
    assert _tokens(spark, None, "unicode") == []


def test_sentence_counts(spark):
    from fourfold.sources.tables import lines_from_strings

    lines = lines_from_strings(spark, SENTENCES)
    counts = {r["word"]: r["count"] for r in ops.word_count(lines, "alnum").collect()}
    assert counts["sand"] == counts["the"] == 4
    assert counts["beach"] == counts["on"] == counts["rivers"] == counts["sea"] == 2
    assert len(counts) == 17 and sum(counts.values()) == 27
    totals = ops.corpus_totals(lines).first()
    assert (totals["unique_words"], totals["total_words"]) == (17, 27)


def test_repeated_indented_file_counts_fifty_times_in_every_mode(spark):
    rows = []
    for _ in range(50):
        rows += ["    " + s + "." for s in SENTENCES] + ["   "]
    rows.append("")
    lines = spark.createDataFrame([(s,) for s in rows], "value string")
    for mode in ("alnum", "light", "alpha", "unicode"):
        counts = {r["word"]: r["count"] for r in ops.word_count(lines, mode).collect()}
        assert counts["sand"] == 200 and len(counts) == 17 and sum(counts.values()) == 1350, mode


def test_empty_input_gives_one_row_of_zeros(spark):
    empty = spark.createDataFrame([], "value string")
    row = ops.corpus_totals(empty).collect()
    assert [tuple(r) for r in row] == [(0, 0)]


def test_top_words_breaks_ties_by_word_and_ranks_from_one(spark):
    lines = spark.createDataFrame([("b a c b a d",)], "value string")
    top = ops.top_words(ops.word_count(lines), 3).orderBy("rank").collect()
    assert [(r["word"], r["count"], r["rank"]) for r in top] == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3)]


def test_counts_do_not_depend_on_partitioning(spark):
    rows = [(f"f{i % 3}", f"w{i % 7} w{i % 5} x") for i in range(200)]
    lines = spark.createDataFrame(rows, "file_name string, value string")
    one = sorted(tuple(r) for r in ops.word_count(lines.coalesce(1), ordered=False).collect())
    many = sorted(tuple(r) for r in ops.word_count(lines.repartition(7), ordered=False).collect())
    assert one == many


def test_bigrams_stay_within_lines(spark):
    lines = spark.createDataFrame([("a b c",), ("c a",), ("d",), ("",)], "value string")
    got = sorted(tuple(r) for r in ops.bigram_count(lines).collect())
    assert got == [("a", "b", 1), ("b", "c", 1), ("c", "a", 1)]


def test_duplicate_lines_strip_whitespace_but_keep_case(spark):
    rows = [("f1", "  Hello world \r"), ("f2", "Hello world"), ("f2", "hello world"), ("f1", "   "), ("f3", "   ")]
    lines = spark.createDataFrame(rows, "file_name string, value string")
    got = [tuple(r) for r in ops.duplicate_lines(lines).collect()]
    assert got == [("Hello world", 2, 2)]


def test_line_stats_count_code_points_and_blank_lines(spark):
    rows = [("f", "café 😀"), ("f", "  "), ("f", "Don't stop")]
    lines = spark.createDataFrame(rows, "file_name string, value string")
    r = ops.line_stats_by_file(lines).first()
    assert (r["lines"], r["blank_lines"], r["words"], r["chars"], r["max_line_chars"]) == (3, 1, 3, 18, 10)


def test_tfidf_matches_brute_force(spark):
    import math

    rows = [("f1", "a a b"), ("f1", "c"), ("f2", "a d d"), ("f3", "")]
    lines = spark.createDataFrame(rows, "file_name string, value string")
    got = {(r["file_name"], r["word"]): r["tf_idf"] for r in ops.tfidf_top_terms(lines, 10).collect()}
    n = 3
    want = {
        ("f1", "a"): 2 / 4 * math.log(n / 2), ("f1", "b"): 1 / 4 * math.log(n), ("f1", "c"): 1 / 4 * math.log(n),
        ("f2", "a"): 1 / 3 * math.log(n / 2), ("f2", "d"): 2 / 3 * math.log(n),
    }
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-12)


def test_approx_distinct_words_within_bound(spark, sf0001):
    from fourfold.plans import text as plans

    est = {r["file_name"]: r["distinct_words_est"] for r in plans.approx_distinct_words_by_file(spark, sf0001).collect()}
    exact = {
        r["file_name"]: r["n"]
        for r in plans.word_count_by_file(spark, sf0001).groupBy("file_name").agg(F.count("*").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for f, n in exact.items():
        assert abs(est[f] - n) <= max(0.05 * n, 2), (f, est[f], n)


def test_whole_job_reads_text_files_and_writes_reports(spark, tmp_path):
    import os

    from fourfold.plans.text import run_word_count_job
    from fourfold.sources.tables import read_lines

    src = tmp_path / "in"
    src.mkdir()
    lines = []
    for _ in range(50):
        lines += ["    " + s + "." for s in SENTENCES] + ["   "]
    (src / "a.txt").write_text("\n".join(lines[:150]) + "\n", encoding="utf-8")
    (src / "b.txt").write_text("\n".join(lines[150:]) + "\n", encoding="utf-8")
    df = read_lines(spark, str(src), with_file=True)
    assert df.select("file_name").distinct().count() == 2
    out = run_word_count_job(df.select("value"), str(tmp_path / "out"), "alnum", 15)
    assert [tuple(r) for r in out["totals"].collect()] == [(17, 1350)]

    def read(folder):
        d = tmp_path / "out" / folder
        return [ln for f in sorted(os.listdir(d)) if f.startswith("part")
                for ln in (d / f).read_text(encoding="utf-8").splitlines()]

    assert read("text")[:3] == ["sand: 200", "the: 200", "beach: 100"]
    assert len(read("top")) == 15 and read("top")[0] == "sand: 200"
    assert read("totals") == ["unique_words: 17, total_words: 1350"]


def test_tokenisers_match_python_definitions_on_random_text(spark):
    import random
    import re

    rnd = random.Random(5)
    pool = list("abcXYZ019 ._,'-!éÉç\t\r\n  　\u001c\u0085_ü") + ["😀"]
    # random strings made up for the test
    texts = ["".join(rnd.choice(pool) for _ in range(rnd.randint(0, 40))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = {r["i"]: r for r in df.select(
        "i", *[tokens("value", m).alias(m) for m in ("alnum", "light", "alpha", "unicode")]).collect()}
    for i, t in enumerate(texts):
        want = {
            "alnum": re.sub(r"[^a-zA-Z0-9\s]", "", t).lower().split(),
            "light": t.lower().replace(".", "").replace(",", "").split(),
            "alpha": re.findall(r"[a-z]+", re.sub(r"[^a-z \r\n]", "", t.lower())),
            "unicode": re.findall(r"[^\W]+", t.lower()),
        }
        for mode, toks in want.items():
            assert list(got[i][mode]) == toks, (mode, repr(t))


def test_search_without_usable_words_and_with_clashing_queries(spark):
    from fourfold.operators.search import search_lines

    rows = [("f", 1, "Big data, big plans"), ("f", 2, None), ("f", 3, ""), ("g", 1, "data"), ("a", 9, "DATA")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    got = search_lines(lines, ["data", "data", "!?", "nowhere", "big DATA"], k=2).orderBy("query", "rank").collect()
    assert [(r["query"], r["rank"], r["file_name"], r["line_no"]) for r in got] == [
        ("big DATA", 1, "f", 1), ("big DATA", 2, "a", 9), ("data", 1, "a", 9), ("data", 2, "g", 1)]
    assert search_lines(lines, ["!?"]).count() == 0 and search_lines(lines.limit(0), ["data"]).count() == 0
