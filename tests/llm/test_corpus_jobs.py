"""Every column of the corpus jobs against plain Python, on tables with nulls and repeats."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from fourfold.llm import bpe, jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def read(folder: str, name: str, *columns: str) -> dict[int, tuple]:
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=list(columns)).to_pylist()
    return {r[columns[0]]: tuple(r[c] for c in columns[1:]) for r in rows}


def fold(doc: int, parts: int) -> int:
    return zlib.crc32(str(doc).encode()) % parts


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(odd) -> dict[int, str]:
    return {k: t or "" for k, (t,) in read(odd, "documents", "doc_id", "text").items()}


def luhn(digits: str) -> bool:
    total = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data(spark, odd, texts):
    got = {r.doc_id: r for r in jobs.personal_data(spark, odd).collect()}
    assert set(got) == set(texts)
    for k, text in texts.items():
        spans = {kind: [m.span() for m in re.finditer(p, text) if valid(m.group())] for kind, (p, valid) in KINDS.items()}
        written = [f"{kind}:{a}:{b}" for kind, own in spans.items() for a, b in own]
        assert [got[k][f"n_{kind}"] for kind in KINDS] == [len(own) for own in spans.values()]
        assert got[k].base_sha256 == sha(",".join(written).encode())
        assert set(written) <= set(got[k].spans.split(",")) | {""}


def test_languages(spark, odd, texts):
    lang = {k: v for k, (v,) in read(odd, "documents", "doc_id", "lang").items()}
    got = {r.doc_id: r for r in jobs.document_languages(spark, odd).collect()}
    assert {k: r.held_out for k, r in got.items()} == {k: fold(k, 3) == 1 for k in texts}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in got.values()} <= {v for v in lang.values() if v} | {"und"}
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in texts[k])) for k, r in got.items())
    judged = [got[k].lang_pred == lang[k] for k in texts if fold(k, 3) == 1 and lang[k] and any(c.isalpha() for c in texts[k])]
    assert np.mean(judged) > 0.95


def test_token_ids(spark, odd, texts):
    lines = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    want = set()
    for k, text in texts.items():
        ids = known.encode_ordinary(text)
        want.add((k, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text.encode())))
    assert {tuple(r) for r in jobs.token_digests(spark, odd).collect()} == want


def test_quality_scores(spark, odd, texts):
    label = read(odd, "labels", "doc_id", "quality")
    got = {r.doc_id: r for r in jobs.document_quality(spark, odd).collect()}
    assert {k: r.held_out for k, r in got.items()} == {k: fold(k, 5) == 0 for k in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    judged = [got[k].predicted == label[k][0] for k in texts if fold(k, 5) == 0 and k in label and label[k][0] is not None]
    assert np.mean(judged) > 0.85


def test_quality_rules(spark, odd, texts):
    for r in jobs.quality_verdicts(spark, odd).collect():
        found = WORD.findall(texts[r.doc_id])
        windows = collections.Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        repeated = {j for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in texts[r.doc_id].split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])), len(lines) - len(set(lines)))
        assert r.base_failed == (len(found) < 20 or 100 * len(repeated) > 30 * len(found)) and not (r.base_failed and r.kept)


def test_archived_pages(spark, odd):
    pages = {k: (h or "").encode() for k, (h,) in read(odd, "pages", "page_id", "html").items()}
    last = {p: k for k, p in sorted(pages.items())}
    want = {(k, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if last[p] == k else ("revisit", last[p]))) for k, p in pages.items()}
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert {tuple(r) for r in jobs.page_archive(spark, odd).select(*columns).collect()} == want


def test_repeated_passages(spark, odd, texts):
    data = {k: t.encode() for k, t in texts.items()}
    prints = {k: np.array([hash(d[i : i + 200]) for i in range(len(d) - 199)], np.int64) for k, d in data.items()}
    values, times = np.unique(np.concatenate(list(prints.values())), return_counts=True)
    repeated, want = values[times > 1], set()
    for k, d in data.items():
        change = np.zeros(len(d) + 201, int)
        at = np.flatnonzero(repeated[np.minimum(np.searchsorted(repeated, prints[k]), len(repeated) - 1)] == prints[k])
        np.add.at(change, at, 1)
        np.add.at(change, at + 200, -1)
        gone = np.cumsum(change)[: len(d)] > 0
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want.add((k, len(d), int(gone.sum()), spans, sha(np.frombuffer(d, np.uint8)[~gone].tobytes())))
    assert {tuple(r) for r in jobs.repeated_passages(spark, odd).collect()} == want


def test_near_duplicates(spark, odd, texts):
    sets = {}
    for k, text in texts.items():
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[k] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    group = {k: k for k in sets}

    def root(k: int) -> int:
        while group[k] != k:
            k = group[k]
        return k

    by_size = sorted((k for k in sets if sets[k]), key=lambda k: len(sets[k]))
    for n, a in enumerate(by_size):
        for b in by_size[n + 1 :]:
            if 100 * len(sets[a]) < 75 * len(sets[b]):
                break
            common = len(sets[a] & sets[b])
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    assert {tuple(r) for r in jobs.near_duplicates(spark, odd).collect()} == {(k, len(s), root(k)) for k, s in sets.items()}


JOBS = {
    "documents": (jobs.personal_data, jobs.document_languages, jobs.token_digests, jobs.document_quality, jobs.quality_verdicts, jobs.near_duplicates,
                  jobs.repeated_passages, jobs.benchmark_leaks, jobs.benchmark_matches, jobs.source_mix),
    "pages": (jobs.page_archive, jobs.page_texts),
    "embeddings": (jobs.vector_codes,),
}


def test_empty_tables_give_no_rows(spark, odd, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for own in JOBS.values():
        for job in own:
            assert job(spark, str(tmp_path)).count() == 0, job.__name__
