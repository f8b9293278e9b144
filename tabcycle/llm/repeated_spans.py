"""Removal of word passages that already stand earlier in the corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp hash, computed
for a whole batch of texts from prefix sums of a polynomial modulo 2^64. Tasks
send the hashes, packed in arrays, to a number of buckets that follows the
corpus. A bucket finds the earliest place of each hash; all later places are
repeats. Overlapping repeats merge into maximal intervals, and these are cut
out of the texts.

A task sends each hash once, with its earliest place in the batch, and settles
the later ones itself. So a passage that stands in a third of all documents
reaches its bucket once per batch, not once per document. The bucket number
comes from a second, independent hash and so adds to the 64 bits compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load
from tabcycle.llm.common import fresh_names, give_back_memory, parts_for, schema_with, slices, utf8, words

_RANDOM = np.random.default_rng(20)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASES = [int(b) | 1 for b in _RANDOM.integers(2**62, 2**63, 3)]
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Texts hashed at once, in characters, and their words held at once.
_HASHED_CHARS, _BATCH_CHARS = 1_000_000, 12_000_000
#: Characters of text whose windows meet in one bucket.
BUCKET_CHARS = 12_000_000

_PLACES = "bucket int, settled boolean, hashes binary, documents binary, starts binary"
_REPEATS = "part int, documents binary, starts binary"
_SPANS = "doc_order long, text_key int, spans binary"
_ORDER_OF_NULL = -(2**63)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _polynomials(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Sum of ``values[start + j] * base**j`` over each range, from prefix sums."""
    sums = np.zeros(len(values) + 1, np.uint64)
    terms = _powers(base, len(values))
    terms *= values
    np.cumsum(terms, out=sums[1:])
    del terms
    out = sums[ends]
    out -= sums[starts]
    del sums
    out *= _powers(pow(base, -1, 2**64), len(values) + 1)[starts]
    return out


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the number of words of each text."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    limits = np.cumsum([1] + [len(t) + 1 for t in texts])
    return _mixed(_polynomials(_BYTE_VALUES[data], starts, ends, _BASES[0])), np.diff(np.searchsorted(starts, limits))


def _windows(frame: pd.DataFrame, width: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each window of a batch: its hash, its bucket, its row in the batch and its start.

    A few texts at a time, since the hashes need many times the memory of what is kept.
    """
    found, row = [], 0
    for part in slices(frame, "text", _HASHED_CHARS):
        hashes, counts = _word_hashes([utf8(t) for t in part["text"]])
        held = np.maximum(counts - width + 1, 0)
        own = np.repeat(np.arange(len(counts), dtype=np.int32), held)
        start = np.arange(len(own), dtype=np.int32) - np.repeat((np.cumsum(held) - held).astype(np.int32), held)
        at = (np.cumsum(counts) - counts)[own] + start
        first, second = (_mixed(_polynomials(hashes, at, at + width, b)) for b in _BASES[1:])
        found.append((first, (second % np.uint64(buckets)).astype(np.int32), own + np.int32(row), start))
        row += len(part)
    first, bucket, own, start = map(np.concatenate, zip(*found))
    return first, bucket, own, start


def _planes(values: np.ndarray) -> bytes:
    """Differences of consecutive integers byte by byte, which shuffle files compress well."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(planes: bytes, kind: type = np.int32) -> np.ndarray:
    grid = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T
    return np.cumsum(np.ascontiguousarray(grid).view(kind).ravel(), dtype=kind)


def _packed(order: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> bytes:
    """Documents by their keys, each with its number of windows."""
    return _planes(order.astype(np.int64)) + _planes(text.astype(np.int32)) + _planes(sizes.astype(np.int32))


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(data) // 16
    return _values(data[: 8 * n], np.int64), _values(data[8 * n : 12 * n]), _values(data[12 * n :])


def _runs(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal numbers starts, and its length."""
    heads = np.flatnonzero(np.diff(row, prepend=-1))
    return heads, np.diff(heads, append=len(row))


def _earliest(hashes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether each window is at the earliest place of its hash."""
    order = np.lexsort((place, hashes))
    h, p = hashes[order], place[order]
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    first = np.empty(len(h), bool)
    first[order] = p == p[np.flatnonzero(new)][np.cumsum(new) - 1]
    return first


def _first_of_each(hashes: np.ndarray) -> np.ndarray:
    """Like ``_earliest`` for windows that come in the order of their places."""
    order = np.argsort(hashes, kind="stable")
    first = np.ones(len(hashes), bool)
    first[order[1:]] = np.diff(hashes[order]) != 0
    return first


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Position of each (order, text) key in their order; equal keys share one."""
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    steps = np.any(np.diff(keys[order], axis=0) != 0, axis=1)
    out = np.empty(len(keys), np.int64)
    out[order] = np.concatenate([[0], np.cumsum(steps)]) if len(keys) else 0
    return out


def _parts(order: np.ndarray, text: np.ndarray, parts: int) -> np.ndarray:
    """A part for each document, by its whole key, so that copies of one text go to all parts."""
    return (_mixed(_mixed(order.astype(np.uint64)) + text.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _gathered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Frames put together until they hold as many characters as are hashed together."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += frame["text"].str.len().sum()
        if size >= _BATCH_CHARS:
            yield pd.concat(held)
            held, size = [], 0
    if held:
        yield pd.concat(held)


def _places(width: int, buckets: int):
    """Task body: windows of a batch, packed by bucket."""

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        keys = part[["doc_order", "text_key"]].to_numpy(np.int64)
        first, target, row, start = _windows(part, width, buckets)
        fresh = _first_of_each(first)
        target[~fresh] = row[~fresh] % buckets + buckets
        order = np.argsort(target, kind="stable")
        cuts = np.searchsorted(target[order], np.arange(2 * buckets + 1))
        out = []
        for b in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[b] : cuts[b + 1]]
            settled = bool(b >= buckets)
            heads, sizes = _runs(row[own])
            order_, text = keys[row[own][heads]].T
            out.append((int(b % buckets), settled, b"" if settled else first[own].tobytes(), _packed(order_, text, sizes), _planes(start[own])))
        return pd.DataFrame(out, columns=["bucket", "settled", "hashes", "documents", "starts"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _gathered(frames):
            for part in slices(frame.drop_duplicates(["doc_order", "text"]), "text", _BATCH_CHARS):  # equal rows are one place
                yield packed(part.sort_values(["doc_order", "text_key"]))
                give_back_memory()

    return run


def _later_places(parts: int):
    """Group body: of one bucket, the starts of all windows that also stand earlier.

    They leave packed by parts of the documents, as they came.
    """

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        documents = [_unpacked(d) for d in frame["documents"]]
        order, text, sizes = (np.concatenate(x) for x in zip(*documents))
        row = np.repeat(np.arange(len(order)), sizes)
        start = np.concatenate([_values(s) for s in frame["starts"]])
        later = np.repeat(frame["settled"].to_numpy(bool), [d[2].sum() for d in documents])
        hashes = np.concatenate([np.frombuffer(h, np.uint64) for h in frame["hashes"]])
        open_ = np.flatnonzero(~later)
        later[open_] = ~_earliest(hashes, (_ranks(np.stack([order, text], 1))[row[open_]] << 32) | start[open_])
        row, start = row[later], start[later]
        part = _parts(order, text, parts)[row]
        dealt = np.argsort(part, kind="stable")
        row, start, part = row[dealt], start[dealt], part[dealt]
        out = []
        for a, n in zip(*_runs(part)):
            heads, counts = _runs(row[a : a + n])
            own = row[a : a + n][heads]
            out.append((int(part[a]), _packed(order[own], text[own], counts), _planes(start[a : a + n])))
        return pd.DataFrame(out, columns=["part", "documents", "starts"])

    return run


def _merged(width: int):
    """Group body: maximal spans of repeated words in each document of a part."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        order, text, sizes = (np.concatenate(x) for x in zip(*map(_unpacked, frame["documents"])))
        start = np.concatenate([_values(s) for s in frame["starts"]])
        rank = np.repeat(_ranks(np.stack([order, text], 1)), sizes)
        first = np.zeros(len(order), np.int64)  # a row of each rank
        first[_ranks(np.stack([order, text], 1))] = np.arange(len(order))
        place = np.sort((rank << 32) | start)
        begins = np.flatnonzero(np.diff(place, prepend=-(2**40)) > width)
        rank, start = place >> 32, place & 0xFFFFFFFF
        spans = np.stack([start[begins], start[np.append(begins[1:], len(place)) - 1] + width], 1).astype("<i4")
        return pd.DataFrame(
            [(int(order[first[rank[begins[a]]]]), int(text[first[rank[begins[a]]]]), spans[a : a + n].tobytes()) for a, n in zip(*_runs(rank[begins]))],
            columns=["doc_order", "text_key", "spans"],
        )

    return run


def _cut():
    """Task body: cut the spans out of each text."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for text, spans in zip(frame["text"], frame["spans"]):
                own = words(text)
                spans = np.frombuffer(spans or b"", "<i4").reshape(-1, 2).tolist()
                kept, at = [], 0
                for a, b in spans:
                    kept += own[at:a]
                    at = b
                kept += own[at:]
                out.append((len(own), len(own) - len(kept), [{"start": a, "end": b} for a, b in spans], b" ".join(kept).decode()))
            result = pd.DataFrame(out, columns=["n_words", "n_removed", "removed_spans", "kept_text"], index=frame.index)
            yield pd.concat([frame.drop(columns=["spans"]), result], axis=1)

    return run


def remove_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """Cut every passage of ``width`` or more words that also stands earlier.

    Needs ``doc_id`` and ``text``; other columns pass through, except those
    named like a result. Adds ``n_words``, ``n_removed``, ``removed_spans``
    (maximal intervals of removed words, end excluded) and ``kept_text`` (the
    kept words, joined by one space).

    Earlier means a smaller id, then a smaller start. A null id comes first.
    Different texts under one id are ordered by their hash; equal rows count as
    one place, so none of them loses words to another. A null or empty text has
    no words. Words are compared exactly, case and punctuation included.
    """
    docs = fresh_names(docs, ["n_words", "n_removed", "removed_spans", "kept_text", "doc_order", "text_key", "spans"])
    keyed = docs.withColumns({
        "doc_order": F.coalesce(F.col("doc_id").cast("long"), F.lit(_ORDER_OF_NULL)),
        "text_key": F.hash(F.coalesce("text", F.lit(""))),
    })
    buckets = parts_for(docs, F.length("text"), BUCKET_CHARS)
    places = keyed.select("doc_order", "text_key", "text").mapInPandas(_places(width, buckets), _PLACES)
    repeats = places.repartition(buckets, "bucket").groupBy("bucket").applyInPandas(_later_places(buckets), _REPEATS)
    spans = repeats.groupBy("part").applyInPandas(_merged(width), _SPANS)
    joined = keyed.join(spans, ["doc_order", "text_key"], "left").select(*[f"`{c}`" for c in docs.columns], "spans")
    added = "n_words long, n_removed long, removed_spans array<struct<start:int,end:int>>, kept_text string"
    return joined.mapInPandas(_cut(), schema_with(docs, added))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document after passages of 20 or more repeated words go."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"), "removed_spans"
    )
