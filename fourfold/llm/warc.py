"""Write pages into dictionary-compressed WARC files, and read them back.

Each file starts with a skippable Zstandard frame that holds a dictionary
built from records like those archived. Every record is a frame of its own,
compressed with the dictionary, so a reader needs only the file, and one
record can be read without the others.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourfold.llm.samples import STEPS
from fourfold.sources.sinks import materialize, work_dir

#: First bytes of a skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: About so many records, and so much of each, train the dictionary.
SAMPLE_RECORDS = 600
SAMPLE_BYTES = 16 << 10
LEVEL = 3
READ_BYTES = 4 << 20
PIECE_BYTES = 8 << 10
ARCHIVED_AT = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int, url: str, payload: bytes, first: int, digest: str, date: str) -> bytes:
    """A response record, or a revisit without payload if another page came first."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first == page else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first == page else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first != page:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{first}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary from sample records, or none if they are too few to train on."""
    total = sum(map(len, records))
    if len(records) < 8 or total < 8 << 10:
        return b""
    try:
        return zstandard.train_dictionary(min(size, total // 8), records).as_bytes()
    except zstandard.ZstdError:  # samples without anything in common
        return b""


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_bytes: int = 0, date: str = ARCHIVED_AT) -> DataFrame:
    """Archive every page in ``folder``; return the ``path`` and number of ``records`` of each file.

    The payload is the page's text in UTF-8; null counts as empty, and so
    does a null URL. Of the pages with equal payloads of at least
    ``min_bytes``, the one with the largest id is stored, and the others
    refer to it. Ids are unique
    integers; pages without one are left out. Further columns are ignored.

    ``folder`` is a path or URI that all executors can write. Each attempt
    of a task writes a file of its own, so only the returned files count.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload")).where("page is not null")
    keyed = rows.withColumn("same", F.when(F.length("payload") >= min_bytes, F.sha1("payload")).otherwise(F.concat(F.lit("page "), F.col("page"))))
    first = keyed.groupBy("same").agg(F.max("page").alias("first"), F.count("*").alias("copies"))
    copies = keyed.select("page", "same").join(first.where("copies > 1"), "same").where("page < first").select("page", "first")
    share = min(1.0, SAMPLE_RECORDS / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("page"), F.lit(STEPS)) < int(share * STEPS))
    sample = sample.select("page", "url", F.substring("payload", 1, SAMPLE_BYTES).alias("payload")).orderBy("page").collect()
    dictionary = build_dictionary([record(r["page"], r["url"], bytes(r["payload"]), r["page"], payload_digest(bytes(r["payload"])), date) for r in sample])
    shared = spark.sparkContext.broadcast(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        held = zstandard.ZstdCompressionDict(shared.value) if shared.value else None
        pack = zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_checksum=True)
        path, out, count = f"{base}/{uuid4().hex}.warc.zst", None, 0
        for batch in batches:
            for page, url, payload, other in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(shared.value)) + shared.value)
                out.write(pack.compress(record(page, url, payload, page if other is None else other, payload_digest(payload), date)))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    written = rows.join(copies, "page", "left").select("page", "url", "payload", "first").mapInArrow(run, "path string, records long")
    return materialize(written, work_dir(spark, "archives"))


def frames(stream, dictionary: bytes) -> Iterator[bytes]:
    """The content of each Zstandard frame of an archive after its first.

    Bytes are handed over in small pieces, as what a frame leaves of its last
    piece is copied.
    """
    held = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    unpack = zstandard.ZstdDecompressor(dict_data=held)
    one, parts = unpack.decompressobj(), []
    while block := memoryview(stream.read(READ_BYTES)):
        at = 0
        while at < len(block):
            piece = block[at : at + PIECE_BYTES]
            parts.append(one.decompress(piece))
            at += len(piece) - len(one.unused_data)
            if one.eof:
                yield b"".join(parts)
                one, parts = unpack.decompressobj(), []
    if parts:
        raise ValueError("the archive ends inside a record")


def parse(raw: bytes) -> dict:
    """Headers and payload of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b": ")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length"))
    return fields | {"payload": payload, "payload_bytes": size}


def read_archives(files: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """Every record of the files that ``write_archives`` returned.

    Columns: page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, and payload (null for revisits) if ``payloads``. A stored
    payload that doesn't match its digest is an error.
    """
    number = lambda value: int(value[len("<urn:page:") : -1]) if value else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with store.open_input_stream(path, compression=None) as stream:
                kind, size = struct.unpack("<II", stream.read(8))
                if kind != DICTIONARY_FRAME:
                    raise ValueError(f"{path} does not start with a dictionary")
                rows, held = [], 0
                for raw in frames(stream, stream.read(size)):
                    one = parse(raw)
                    digest, stored = one["WARC-Payload-Digest"].removeprefix("sha1:"), one["WARC-Type"] == "response"
                    if stored and payload_digest(one["payload"]) != digest:
                        raise ValueError(f"{path}: {one['WARC-Record-ID']} is damaged")
                    rows.append((number(one["WARC-Record-ID"]), one["WARC-Target-URI"], one["payload_bytes"], digest, one["WARC-Type"], number(one.get("WARC-Refers-To")), one["payload"] if stored and payloads else None))
                    held += len(raw) if payloads else 200
                    if held > READ_BYTES:
                        yield batch_of(rows, payloads)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows, payloads)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * payloads
    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(run, schema)


def batch_of(rows: list[tuple], payloads: bool) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()} | ({"payload": pa.binary()} if payloads else {})
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))
