"""Operators that treat each text by itself, against plain definitions."""

from __future__ import annotations

import base64
import collections
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from fourfold.llm import bpe, jobs, language, pages, personal, quality, rules
from texts import ODD, frame, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def test_bpe_equals_tiktoken_and_round_trips(spark, ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=table, special_tokens={})
    texts = [*ODD, "it's <|endoftext|> 123456\n\n  x", "ab" * 300, words(400, 1)]
    encoded = bpe.encode(frame(spark, texts), ranks)
    ids = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in encoded.collect()}
    assert ids == {k: known.encode_ordinary(t or "") for k, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.decoded).decode() for r in bpe.decode(encoded, ranks).collect()} == {k: t or "" for k, t in enumerate(texts)}
    assert bpe.encode(frame(spark, []), ranks).count() == 0


def test_language_on_held_out_texts(spark):
    sounds = {"one": "abcde", "two": "fghij", "three": "éèêkl"}
    learn = [(words(30, k, s), name) for name, s in sounds.items() for k in range(30)]
    model = language.fit(learn)
    texts = [words(20, 1000 + k, s) for s in sounds.values() for k in range(10)]
    got = {r.doc_id: r for r in language.identify(frame(spark, [*texts, None, "", "123 !"]), model).collect()}
    assert [got[k].lang_pred for k in range(30)] == [name for name in sounds for _ in range(10)]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [(got[k].lang_pred, got[k].score) for k in (30, 31, 32)] == [("und", 0.0)] * 3
    nothing = language.fit([])
    assert {r.lang_pred for r in language.identify(frame(spark, ODD), nothing).collect()} == {"und"}
    kept = language.keep_known(frame(spark, [*texts, None, "!?"]), model)
    assert kept.count() == 30 and kept.columns == ["doc_id", "text", "id", "score", "n"]


def good_and_bad(count: int, seed: int) -> list[tuple[str, str]]:
    good = [(words(60 + k % 50, seed + k), "1") for k in range(count)]
    return good + [(" ".join(w.upper() + "!!#" for w in words(60 + k % 50, seed + 500 + k).split()), "0") for k in range(count)]


def test_quality_discriminant_on_held_out_texts(spark):
    learn, judge = good_and_bad(80, 0), good_and_bad(40, 5000)
    model = quality.fit(quality.statistics(pa.array([t for t, _ in learn])), np.array([int(l) for _, l in learn]))
    got = {r.doc_id: r.score for r in quality.rate(frame(spark, [t for t, _ in judge] + ODD), model).collect()}
    assert np.mean([(got[k] >= 0.5) == (l == "1") for k, (_, l) in enumerate(judge)]) > 0.95
    assert len(got) == len(judge) + len(ODD) and all(0 <= s <= 1 for s in got.values())
    assert got[len(judge)] == got[len(judge) + 1]
    assert quality.fit(np.zeros((3, 11)), np.ones(3)) is None


def plain_counts(text: str | None) -> tuple[int, ...]:
    found = WORD.findall(text or "")
    seen, lines = set(), 0
    for line in (text or "").split("\n"):
        lines += bool(WORD.search(line)) and line in seen
        seen.add(line)
    many = collections.Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
    covered = {j for i in range(len(found) - 7) if many[tuple(found[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(covered)


def test_rules_count_and_judge(spark):
    learn, judge = good_and_bad(80, 0), good_and_bad(40, 5000)
    model = rules.fit([(t, int(l)) for t, l in learn])
    repeated = "a b c d e f g h i j\n" * 3 + "x\n\nx"
    texts = [t for t, _ in judge] + [*ODD, repeated]
    got = {r.doc_id: r for r in rules.judge(frame(spark, texts), model).collect()}
    assert [tuple(got[k][1:6]) for k in range(len(texts))] == [plain_counts(t) for t in texts]
    assert np.mean([got[k].kept == (l == "1") for k, (_, l) in enumerate(judge)]) > 0.95
    assert got[len(judge)].base_failed and got[len(texts) - 1].base_failed
    assert rules.fit([("a", 1)]) is None


def test_patterns_equal_their_definition():
    kinds = {"ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    # Made-up values in every usual form, and near misses.
    for text in ("x a.b@c.d.e@f.g", "@a@b.c", "1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111 5 4111-1111-1111-1112", "+1 (017) 555-7713+44 20", "1" * 50):
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(k, *m.span()) for k, p in kinds.items() for m in re.finditer(p, text) if personal.VALID[k](m.group())]
        assert personal.by_pattern(text) == want


def test_field_adds_what_patterns_miss(spark):
    model = personal.fit(personal.labelled_examples(400))
    held_out = personal.labelled_examples(150, seed=99)
    got = personal.find_spans(model, pa.array([t for t, _ in held_out]))
    valid = [{s for s in spans if personal.VALID[s[0]](t[s[1] : s[2]])} for t, spans in held_out]
    found = [{s[:3] for s in own} for own in got]
    assert sum(len(v & f) for v, f in zip(valid, found)) > 0.85 * sum(map(len, valid))
    assert sum(len(f - set(s)) for f, (_, s) in zip(found, held_out)) < 0.05 * sum(map(len, found))
    # A made-up number in the usual form, behind a character of four bytes.
    masked = personal.mask(frame(spark, ["😀 call +1 (017) 555-7713 now", *ODD]), model).orderBy("doc_id").collect()
    assert masked[0].text == "😀 call [PHONE] now" and [r.text for r in masked[1:]] == ODD


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("a<br>b &amp; c", "a\nb & c"),
        ("<p>a<p>b<script>var x='</p>'</script><div>c</div>", "a\n\nb\n\nc"),
        ("<ul><li>a<li>b<ol><li>c</ol></ul>", "* a\n* b\n  1. c"),
        ("<table><tr><td>aa<td>b<tr><td>c<td>dd</table>", "aa  b\nc   dd"),
        ("a<span hidden>x</span><i style='display: none'>y</i>b<!-- c", "ab"),
        ("<pre>a\n  b</pre>c", "a\n  b\n\nc"),
        ("</td></p>a<b title='>'>b", "ab"),
        ("<a " * 1000, ""),
        ("<div class='hidden md:block'>a</div><a title=\"A hidden gem\">b</a><b data-x='style=display:none'>c</b>", "a\nbc"),
        ("a<i HIDDEN=''>x</i><i class=b hidden>x</i><i style='color:red; Display:none !important; display:block'>x</i>b", "ab"),
        ("<html><head><title>T</title>\n<noscript><div>x</div></noscript><div>Hello", "Hello"),
        ("<head><meta charset=utf-8><style>x</style> Hello <b>you</b>", "Hello you"),
        ("a<svg/>b<svg width=1 /><p>c<svg><title/><path d='M0'/></svg>d<svg width=1/>x</svg>e", "ab\n\ncde"),
        ("a<!-->b<!--->c<!-- x --!>d<!-- x > - -- >y-->e", "abcde"),
        ("<div style='visibility:hidden'>x<ul><li>y</ul><b style='visibility: visible'>a<i>b</i></b>x<br>x</div>c", "ab\nc"),
        ("<div hidden>x<b style='visibility:visible'>y</b></div>a<p style='visibility:collapse'>z", "a"),
        ("a<dialog>x<p>y</dialog><dialog open>b</dialog>", "ab"),
        ("<details>x<summary>a<b>b</b></summary>x<p>y</p><summary>z</summary></details>c<details open><summary>d</summary>e</details>", "ab\nc\nd\ne"),
        ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h</table>", "a  b  c\n   d  e\nf  g  h"),
        ("<table><tr><td>a<td rowspan=2 colspan=2>b<td>c<tr><td>d<td>e<tr><td rowspan=0>f<td>g<tr><td>h</table>", "a  b    c\nd       e\nf  g\n   h"),
        (f"<table><tr><td>{'w' * 200}<td>a<tr><td>b<td>c</table>", f"{'w' * 200}  a\nb{' ' * 201}c"),
        ("<ol data-start=7 start='3'><li style='display:none;display:list-item'>a</ol>", "3. a"),
    ],
)
def test_page_layout(html, text):
    assert pages.render(html or "") == text


def test_page_text_keeps_every_row(spark):
    table = spark.createDataFrame([(1, "<p>a"), (2, None), (3, "")], "page_id long, html string")
    assert {tuple(r) for r in pages.page_text(table).collect()} == {(1, "a"), (2, ""), (3, "")}


def test_jobs_on_odd_tables(spark, odd):
    documents = jobs.table(spark, odd, "documents").count()
    for job in (jobs.token_digests, jobs.document_languages, jobs.document_quality, jobs.quality_verdicts, jobs.personal_data):
        assert job(spark, odd).count() == documents


def test_wide_tables_stay_small():
    """One very wide cell doesn't pad thousands of rows."""
    page = f"<table><tr><td>{'w' * 50_000}<td>a" + "<tr><td>b<td>c<td>d" * 5000 + "</table>"
    text = pages.render(page)
    assert len(text) < 200_000 and text.count("b  c  d") == 5000


def test_columns_line_up_however_long_the_table():
    row = "<tr><td>b<td>c"
    short, long = (pages.render(f"<table><tr><td>{'w' * 900}<td>a{row * rows}</table>").split("\n") for rows in (1, 1500))
    assert short == ["w" * 900 + "  a", "b" + " " * 901 + "c"]
    assert long == short + short[1:] * 1499
