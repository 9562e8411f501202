"""Find personal data: fixed patterns, and a conditional random field for the rest.

The patterns find e-mail addresses, IP addresses, payment cards and
international phone numbers in their usual spelling. A linear-chain
conditional random field over word shapes adds those spelled otherwise, such
as "name at host dot org" or a phone number without its country code. Each
added span must still hold a valid value of its kind.
"""

from __future__ import annotations

import functools
import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fourfold.llm import blocks

KINDS = ("email", "ip", "card", "phone")
OTHER = 0

# --- patterns -------------------------------------------------------------

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def is_card(text: str) -> bool:
    digits = NOT_DIGIT.sub("", text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def is_phone(text: str) -> bool:
    return 8 <= len(NOT_DIGIT.sub("", text)) <= 15


def is_ip(text: str) -> bool:
    parts = re.findall("[0-9]+", text)
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def is_email(text: str) -> bool:
    joined = re.sub(r"[\s\[\](){}]*(?:@|\bat\b)[\s\[\](){}]*", "@", text, count=1, flags=re.I)
    joined = re.sub(r"[\s\[({]+dot[\s\])}]+|[\[({]\.[\])}]", ".", joined, flags=re.I)
    return re.fullmatch(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", joined) is not None


VALID = {"email": is_email, "ip": is_ip, "card": is_card, "phone": is_phone}


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the e-mail pattern, found from each @ to stay linear in long texts."""
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and (text[start - 1] in "._%+-" or (text[start - 1].isascii() and text[start - 1].isalnum())):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        last = domain.end() if domain else at + 1
        at = text.find("@", last)


def by_pattern(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in the usual spelling, by kind and start."""
    found = [("email", *span) for span in emails(text)]
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if VALID[kind](m.group())]
    return found


# --- word shapes ----------------------------------------------------------

#: Words that tell what stands beside them, by group: the @ and dot of a spelled address, then phone, card, e-mail and network words.
CUES = (
    ("at", "(at)", "[at]", "{at}"),
    ("dot", "(dot)", "[dot]", "{dot}"),
    ("phone", "tel", "tel.", "call", "mobile", "fax", "phone:", "tel:", "call:", "mobile:", "fax:"),
    ("card", "visa", "card:", "visa:", "credit"),
    ("email", "mail", "e-mail", "email:", "mail:", "e-mail:"),
    ("ip", "host", "address", "ip:", "host:", "address:"),
)
#: Upper limits of the classes of digits in a word.
DIGIT_CLASSES = np.searchsorted([1, 2, 3, 4, 5, 8, 11, 16, 20], np.arange(21), "right").astype(np.int32)
#: Classes of: digits, dots, @, plus, brackets, dashes, letters, cue.
SIZES = (10, 5, 2, 2, 2, 3, 2, 1 + len(CUES))
CODES = int(np.prod(SIZES))
MARKS = (blocks.byte_table(b"0123456789"), blocks.byte_table(b"."), blocks.byte_table(b"@"), blocks.byte_table(b"+"), blocks.byte_table(b"()[]{}"), blocks.byte_table(b"-/"), blocks.byte_table(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))))


@functools.cache
def cue_table() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups by the low bits of a word's hash, with the full hashes."""
    words = [(w, group + 1) for group, members in enumerate(CUES) for w in members]
    block = next(blocks.text_blocks(pa.array([w for w, _ in words])))
    hashes = blocks.span_hash(blocks.running_hash(block.data, blocks.FOLDED_CODE), block.offsets[:-1], block.offsets[1:])
    group, full = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.uint64)
    low = (hashes & np.uint64(0xFFFF)).astype(np.int64)
    group[low], full[low] = [g for _, g in words], hashes
    return group, full, low


def shapes(block: blocks.Block, words: blocks.Words) -> np.ndarray:
    """A code for the shape of each word."""
    start, end = words.start, words.end
    counts = []
    for mark in MARKS:
        sums = np.zeros(len(block.data) + 1, np.int32)
        np.cumsum(mark[block.data], out=sums[1:], dtype=np.int32)
        counts.append(sums[end] - sums[start])
    group, full, _ = cue_table()
    hashes = blocks.span_hash(blocks.running_hash(block.data, blocks.FOLDED_CODE), start, end)
    low = (hashes & np.uint64(0xFFFF)).astype(np.int64)
    counts.append(np.where(full[low] == hashes, group[low], 0))
    counts[0] = DIGIT_CLASSES[np.minimum(counts[0], 20)]
    code = np.zeros(len(start), np.int32)
    for count, size in zip(counts, SIZES):
        code = code * np.int32(size) + np.minimum(count, size - 1)
    return code


# --- conditional random field ---------------------------------------------


class Field(NamedTuple):
    """Scores of each label by the shape of the word before, the word and the one after; and of label pairs."""

    before: np.ndarray
    here: np.ndarray
    after: np.ndarray
    pairs: np.ndarray


def neighbours(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words before and after, ``CODES`` beyond a text's ends."""
    before, after = np.full(len(codes), CODES, np.int32), np.full(len(codes), CODES, np.int32)
    before[1:], after[:-1] = codes[:-1], codes[1:]
    first = bounds[:-1][np.diff(bounds) > 0]
    before[first] = CODES
    after[bounds[1:][np.diff(bounds) > 0] - 1] = CODES
    return before, after


def indicators(codes: np.ndarray) -> np.ndarray:
    """One column for each class of each part of a shape; none beyond a text's ends."""
    digits = np.unravel_index(np.minimum(codes, CODES - 1), SIZES)
    return np.concatenate([np.eye(size, dtype=np.float32)[d] for d, size in zip(digits, SIZES)], axis=1) * (codes < CODES)[:, None]


def fit(examples: list[tuple[str, list[tuple[str, int, int]]]], steps: int = 200, penalty: float = 0.005) -> Field:
    """Learn from texts with their spans (kind, start, end) in code points.

    Forward and backward sums over all texts at once give the gradient of
    the penalised log-likelihood. Outside a text every label is "other".
    """
    column = pa.array([t for t, _ in examples])
    block = next(blocks.text_blocks(column, 1 << 40))
    words = blocks.find_words(block)
    codes = shapes(block, words)
    count, width = np.diff(words.bounds), int(np.diff(words.bounds).max())
    row = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(codes)) - words.bounds[row]
    truth = np.zeros(len(codes), np.int64)
    for text, (content, spans) in enumerate(examples):
        for kind, start, end in spans:
            a, b = (block.offsets[text] + len(content[:x].encode()) for x in (start, end))
            truth[np.searchsorted(words.end, a, "right") : np.searchsorted(words.start, b)] = KINDS.index(kind) + 1
    left, right = neighbours(codes, words.bounds)
    x = np.concatenate([indicators(c) for c in (left, codes, right)], axis=1)
    labels, n = len(KINDS) + 1, len(count)
    weights, pairs = np.zeros((x.shape[1], labels)), np.zeros((labels, labels))
    mask = (np.arange(width)[:, None] < count)[:, :, None]
    real = np.zeros((labels, labels))
    joined = np.concatenate([[OTHER], truth])
    follows = np.where(place == 0, OTHER, joined[:-1])
    np.add.at(real, (follows, truth), 1)
    np.add.at(real, (truth[words.bounds[1:] - 1], OTHER), 1)
    slow = [np.zeros_like(weights), np.zeros_like(pairs)]
    fast = [np.zeros_like(weights), np.zeros_like(pairs)]
    for step in range(1, steps + 1):
        factor = np.ones((width, n, labels))
        factor[place, row] = np.exp(np.clip(x @ weights, -50, 50))
        moves = np.exp(pairs)
        ahead, back, size = np.zeros_like(factor), np.zeros_like(factor), np.ones((width, n, 1))
        now = np.eye(labels)[np.full(n, OTHER)]
        for t in range(width):
            now = np.where(mask[t], (now @ moves) * factor[t], now)
            size[t] = now.sum(axis=1, keepdims=True)
            now = ahead[t] = now / size[t]
        now = np.tile(moves[:, OTHER], (n, 1))
        expected = np.zeros((labels, labels))
        total = (ahead[-1] * now).sum(axis=1, keepdims=True)
        now = now / total
        for t in range(width - 1, -1, -1):
            back[t] = now
            coming = np.where(mask[t], factor[t] * now / size[t], 0)
            before = ahead[t - 1] if t else np.eye(labels)[np.full(n, OTHER)]
            expected += before.T @ coming * moves
            now = np.where(mask[t], coming @ moves.T, now)
        likely = (ahead * back).transpose(1, 0, 2)
        expected[:, OTHER] += likely[np.arange(n), count - 1].sum(axis=0)
        slopes = [x.T @ (likely[row, place] - np.eye(labels)[truth]) / n + penalty * weights / 10, (expected - real) / n + penalty * pairs / 10]
        for k, (value, slope) in enumerate(zip((weights, pairs), slopes)):
            slow[k] = 0.9 * slow[k] + 0.1 * slope
            fast[k] = 0.99 * fast[k] + 0.01 * slope**2
            value -= 0.1 * (slow[k] / (1 - 0.9**step)) / (np.sqrt(fast[k] / (1 - 0.99**step)) + 1e-6)
    every = indicators(np.arange(CODES + 1))
    before, here, after = (every @ part for part in np.split(weights, 3))
    return Field(*(t.astype(np.float32) for t in (before, here, after, pairs)))


@functools.cache
def telling_codes() -> np.ndarray:
    parts = np.unravel_index(np.arange(CODES), SIZES)
    return np.append((parts[0] > 0) | (parts[2] > 0) | (parts[4] > 0) | (parts[7] == 1) | (parts[7] == 2), False)


def decode(model: Field, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The most likely labels of all words, by Viterbi.

    Only a word that has a digit, an @, a bracket or a spelled "at" or "dot", or stands
    beside one, may be personal data. A word is also "other" on every best
    path if its score for "other" leads by more than any two label pairs can
    make up. All such words cut texts into short runs, which are decoded
    together, by length.
    """
    before, after = neighbours(codes, bounds)
    lead = sum(
        (table[:, OTHER] - np.delete(table, OTHER, axis=1).max(axis=1))[part]
        for table, part in ((model.before, before), (model.here, codes), (model.after, after))
    )
    telling = telling_codes()
    open_ = np.flatnonzero((telling[before] | telling[codes] | telling[after]) & (lead <= 2 * (model.pairs.max() - model.pairs.min()) + 1e-3))
    labels = np.zeros(len(codes), np.int8)
    if not len(open_):
        return labels
    text = np.searchsorted(bounds, open_, "right")
    breaks = np.flatnonzero((np.diff(open_) > 1) | (np.diff(text) > 0)) + 1
    first = np.concatenate([[0], breaks])
    size = np.diff(np.concatenate([first, [len(open_)]]))
    score = model.before[before[open_]] + model.here[codes[open_]] + model.after[after[open_]]
    for length in np.unique(size).tolist():
        at = first[size == length]
        best = model.pairs[OTHER] + score[at]
        came = np.zeros((length, len(at), len(KINDS) + 1), np.int8)
        for t in range(1, length):
            ways = best[:, :, None] + model.pairs
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + score[at + t]
        label = (best + model.pairs[:, OTHER]).argmax(axis=1)
        for t in range(length - 1, -1, -1):
            labels[open_[at + t]] = label
            label = came[t, np.arange(len(at)), label]
    return labels


def find_spans(model: Field, column: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
    """Spans (kind, start, end, by pattern) of each text, by kind and start."""
    out: list[list[tuple[str, int, int, bool]]] = []
    hints = MARKS[0] | MARKS[2]
    for block in blocks.text_blocks(column):
        words = blocks.find_words(block)
        labels = decode(model, shapes(block, words), words.bounds)
        added = np.flatnonzero(labels)
        owner = np.searchsorted(words.bounds, added, "right") - 1
        usual = blocks.count_per_text(hints[block.data], block.offsets) > 0
        raw = block.data.tobytes()
        found: list[list[tuple[str, int, int, bool]]] = [[] for _ in usual]
        for text in np.union1d(np.flatnonzero(usual), owner).tolist():
            offset = int(block.offsets[text])
            content = raw[offset : int(block.offsets[text + 1])].decode()
            spans = [(*s, True) for s in by_pattern(content)]
            own = added[owner == text] if len(added) else added
            for run in np.split(own, np.flatnonzero((np.diff(own) > 1) | (np.diff(labels[own]) != 0)) + 1) if len(own) else []:
                kind = KINDS[labels[run[0]] - 1]
                start = len(raw[offset : int(words.start[run[0]])].decode())
                end = start + len(raw[int(words.start[run[0]]) : int(words.end[run[-1]])].decode())
                core = re.search(r"[+(\[]*[A-Za-z0-9](?:.*[A-Za-z0-9])?", content[start:end], re.S)
                if core:
                    start, end = start + core.start(), start + core.end()
                    if VALID[kind](content[start:end]) and not any(a < end and start < b for _, a, b, _ in spans):
                        spans.append((kind, start, end, False))
            found[text] = sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
        out += found
    return out


# --- labelled examples ----------------------------------------------------


def labelled_examples(count: int = 600, seed: int = 7) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """A small labelled table of made-up sentences with made-up personal data.

    Every value is drawn at random. Other numbers, such as dates, prices,
    versions and keys, stand between them unlabelled.
    """
    draw = random.Random(seed)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda: "".join(draw.choice("aeiou" if k % 2 else "bdfglmnprst") for k in range(draw.randint(2, 8)))

    def email() -> str:
        host = [word() for _ in range(draw.randint(2, 3))]
        at, dot = draw.choice([(" at ", " dot "), (" (at) ", " (dot) "), (" [at] ", " [dot] "), ("[at]", "[dot]"), ("@", "."), ("@", "."), (" at ", "."), (" (at) ", ".")])
        return word() + at + dot.join(host)

    def phone() -> str:
        return draw.choice(["({}) {}-{}", "{}-{}-{}", "{} {} {}", "+1 ({}) {}-{}", "{}.{}.{}", "+{} {}-{}", "({}) {} {}"]).format(digits(3), digits(3), digits(4))

    def card() -> str:
        return draw.choice([" ", "-", "", ".", " - "]).join(digits(4) for _ in range(4))

    def ip() -> str:
        return draw.choice([".", ".", "[.]", "(.)", " . "]).join(str(draw.randint(0, 255)) for _ in range(4))

    plain = [
        lambda: digits(draw.randint(1, 7)),
        lambda: f"{draw.randint(1900, 2100)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}",
        lambda: f"{draw.randint(1, 99)}.{digits(2)}",
        lambda: f"{draw.randint(1, 9)}.{draw.randint(0, 20)}.{draw.randint(0, 9)}",
        lambda: f"{draw.randint(10, 23)}:{draw.randint(10, 59)}",
        lambda: f'"{draw.getrandbits(160):040x}"',
        lambda: f"{draw.randint(10, 99)}-{draw.randint(100, 999)}",
        lambda: f"({draw.randint(1900, 2100)})",
        lambda: f"{word()} at {word()}",
        lambda: f"{word()}-{word()}",
        lambda: f"{draw.randint(1, 99)} {draw.randint(1, 999)} {draw.randint(1, 9)}",
    ]
    makers = {"email": email, "ip": ip, "card": card, "phone": phone}
    cues = {"email": "email", "ip": "host", "card": "card", "phone": "phone"}
    out = []
    for _ in range(count):
        text, spans = word(), []
        for _ in range(draw.randint(2, 9)):
            pick = draw.random()
            if pick < 0.25:
                kind = draw.choice(KINDS)
                if draw.random() < 0.3:
                    text += " " + cues[kind] + draw.choice(["", ":"])
                value = makers[kind]()
                spans.append((kind, len(text) + 1, len(text) + 1 + len(value)))
                text += " " + value + draw.choice(["", "", ".", ",", "!"]) + " " + word()
            else:
                text += " " + (draw.choice(plain)() if pick < 0.5 else word() + draw.choice(["", "", "", ".", ","]))
        out.append((text, spans))
    return out


# --- jobs -----------------------------------------------------------------

SPANS = "array<struct<kind:string,start:int,end:int,usual:boolean>>"


def find(texts: DataFrame, model: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col`` and ``spans`` of every row, by kind and start.

    A span has its kind, start and end in code points (end exclusive), and
    whether a pattern found it. Spans of different kinds may overlap. Null
    and empty texts have no spans, very long ones are searched whole, and
    equal texts have equal spans. Further input columns are ignored.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    rows = texts.select(texts[id_col].alias("id"), texts[text_col].alias("text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("usual", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "usual"), s)) for s in own] for own in find_spans(shared.value, batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=[id_col, "spans"])

    return rows.mapInArrow(run, f"`{id_col}` {texts.schema[id_col].dataType.simpleString()}, spans {SPANS}")


def mask_text(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """Put ``[KIND]`` in place of each span; overlapping spans become one."""
    parts, last = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            parts += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def mask(texts: DataFrame, model: Field, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text_col`` masked; null stays null."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    at = texts.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            found = find_spans(shared.value, column)
            if any(found):
                column = pa.array([mask_text(t, s) if s else t for t, s in zip(column.to_pylist(), found)], column.type)
            yield pa.RecordBatch.from_arrays([column if k == at else c for k, c in enumerate(batch.columns)], names=batch.schema.names)

    return texts.mapInArrow(run, texts.schema)
