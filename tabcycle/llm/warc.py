"""WARC archives whose records are compressed one by one with a shared dictionary.

Each archive starts with a skippable Zstandard frame that holds a dictionary
trained on its own records. Every record follows as a frame of its own, so a
reader can start at any of them. Of the records with equal payloads, one is a
response and the others are revisits that refer to it and carry no payload.

Spark's text writer stores the archives, so they reach any file system that
Spark knows, and a lost task is written again. It ends each row with a line
break; that byte is the content of a one-byte skippable frame, which readers
pass over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load, workspace
from tabcycle.llm.common import utf8

DICTIONARY_FRAME, PADDING_FRAME = 0x184D2A5D, 0x184D2A50
#: Bytes of a dictionary, and of the records of an archive that it is trained on.
DICTIONARY_BYTES, TRAINED_BYTES = 32_768, 2_000_000
#: Compressed bytes in a row that the writer gets.
_ROW_BYTES = 1_000_000
#: Payloads of fewer bytes are always stored in full.
REVISIT_BYTES = 0
DATE = "2026-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the HTTP header alone."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = head + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _name(page_id)),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        *([] if refers_to is None else [("WARC-Refers-To", _name(refers_to)), ("WARC-Profile", _PROFILE)]),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + body + b"\r\n\r\n"


def _frame(kind: int, content: bytes) -> bytes:
    return struct.pack("<II", kind, len(content)) + content


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on records, or their plain text where they are too few for that."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=200, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _rows(frames: Iterator[pd.DataFrame]) -> Iterator[bytes]:
    """The rows of one archive: whole frames, but for the line break that the writer adds."""
    records = (
        record(None if pd.isna(i) else int(i), url, utf8(html), int(size), base64.b32encode(bytes.fromhex(sha1)).decode(), None if pd.isna(to) else int(to))
        for frame in frames
        for i, url, html, size, sha1, to in zip(*(frame[c] for c in ("page_id", "url", "html", "size", "sha1", "refers_to")))
    )
    first, held = [], 0
    for r in records:
        first.append(r)
        held += len(r)
        if held > TRAINED_BYTES:
            break
    if not first:
        return
    dictionary = _dictionary(first)
    compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary).compress
    out, held = [_frame(DICTIONARY_FRAME, dictionary.as_bytes())], 0
    for part in (first, records):
        for r in part:
            out.append(compress(r))
            held += len(out[-1])
            if held > _ROW_BYTES:
                yield b"".join(out)
                out, held = [], 0
    yield b"".join(out)


def _archive(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for row in _rows(frames):
        yield pd.DataFrame({"data": [row + struct.pack("<II", PADDING_FRAME, 1)]})


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Of equal payloads of at least ``revisit_bytes``, the one with the smallest
    id is the response. Rows that repeat this id with this payload are
    responses too. Null ids come last; if no id is known, each is a response. A
    null html is an empty payload. Other columns are not stored. Each partition
    that finds the repeats is one archive, so Spark's partition sizes bound it.
    """
    html = F.coalesce("html", F.lit("")).alias("html")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html).withColumns({"sha1": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html")})
    shared = pages.where(F.col("size") >= revisit_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    other = F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull())
    tagged = pages.join(shared.select("sha1", "first"), "sha1", "left").withColumn("refers_to", F.when(other, F.col("first")))
    tagged = tagged.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))
    tagged.mapInPandas(_archive, "data binary").select(F.col("data").cast("string")).write.text(path)


def _read(content: bytes) -> Iterator[tuple]:
    """The records of one archive. Payloads are checked against their digests."""
    if not content:
        return
    kind, size = struct.unpack_from("<II", content)
    if kind != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    data = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=data).stream_reader(content[8 + size :], read_across_frames=True), 1 << 20)
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"no record starts with {line[:40]!r}")
        fields = dict(x.decode().rstrip("\r\n").split(": ", 1) for x in iter(stream.readline, b"\r\n"))
        body = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        head, _, payload = body.partition(b"\r\n\r\n")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and _digest(payload) != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not fit its digest")
        page_id, refers_to = (int(x) if (x := fields.get(k, "").removeprefix("<urn:x-page:").rstrip(">")) else None for k in ("WARC-Record-ID", "WARC-Refers-To"))
        yield page_id, int(re.search(rb"Content-Length: (\d+)", head)[1]), digest, fields["WARC-Type"], refers_to, fields["WARC-Target-URI"], payload


def _records(with_payload: bool):
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                rows, held = [], 0
                for row in _read(content):
                    rows.append(row if with_payload else row[:-1] + (None,))
                    held += len(row[-1])
                    if held > 8_000_000 or len(rows) >= 10_000:
                        yield _table(rows, names)
                        rows, held = [], 0
                yield _table(rows, names)

    return run


def _table(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records under ``path``, one row each; ``payload`` is empty for revisits."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(_records(with_payload), _RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list the records as read back."""
    path = workspace(spark, "warc")
    write_archives(load(spark, root, "pages"), path)
    return read_archives(spark, path, with_payload=False).drop("url", "payload")
