"""Byte-level BPE: texts to token ids and back, with a given table of ranks.

A pattern splits each text into pieces. The different pieces of a batch are
sorted by length and stand as rows of padded numpy matrices. In each round,
every row merges its leftmost pair of least rank; the matrix then closes the
gaps and drops rows that have no pair left. Pairs are looked up in a hash
table held in two arrays. Pieces met before come from a bounded cache.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load
from tabcycle.llm.common import batch_slices, fresh_names, schema_with

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Contractions, words, numbers and signs with a leading space, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.int32(2**31 - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bytes up to which a piece stands in a matrix; elements of a matrix; pieces in the cache; bytes of text and ids at once.
_WIDEST, _CELLS, _CACHED, _BYTES, _IDS = 1024, 1 << 20, 300_000, 1_000_000, 300_000


def parse_ranks(data: bytes) -> list[bytes]:
    """Tokens by rank, from lines of a base64 token and its rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, data.splitlines())}
    return [ranks[i] for i in range(len(ranks))]


class _Pairs:
    """Rank of the token that two neighbouring tokens make, by hashed lookup."""

    def __init__(self, tokens: list[bytes]):
        rank = {t: i for i, t in enumerate(tokens)}
        found = [(rank[t[:i]] << 32 | rank[t[i:]], r) for t, r in rank.items() for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank]
        keys, values = (np.array(x, np.int64) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2
        self.shift = np.uint64(64 - max(4, int(4 * len(keys)).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.keys, self.values = np.full(size, -1, np.int64), np.full(size, _NONE, np.int32)
        self.last, left = size - 1, np.arange(len(keys))
        slot = self._slot(keys)
        while len(left):  # a slot keeps the first that asks; the others try the next one
            free = left[self.keys[slot[left]] == -1]
            _, first = np.unique(slot[free], return_index=True)
            put = free[first]
            self.keys[slot[put]], self.values[slot[put]] = keys[put], values[put]
            left = np.setdiff1d(left, put, assume_unique=True)
            slot[left] = (slot[left] + 1) & self.last

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _FACTOR) >> self.shift).astype(np.int64)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, or the largest int if there is none. Negative tokens are padding."""
        keys = (a.astype(np.int64) << 32) | b.astype(np.int64)
        keys[(a < 0) | (b < 0)] = -2
        slot = self._slot(keys)
        held = self.keys[slot]
        out = np.where(held == keys, self.values[slot], _NONE)
        left = np.flatnonzero((held != keys) & (held != -1) & (keys != -2))
        while len(left):
            slot[left] = (slot[left] + 1) & self.last
            held = self.keys[slot[left]]
            hit = held == keys[left]
            out[left[hit]] = self.values[slot[left[hit]]]
            left = left[~hit & (held != -1)]
        return out


class _Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Codec:
    """Encodes and decodes with one table of ranks."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.full(256, -1, np.int32)
        for i, t in enumerate(tokens):
            if len(t) == 1:
                self.byte_ids[t[0]] = i
        self.joined = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self._forget()

    @cached_property
    def pairs(self) -> _Pairs:
        return _Pairs(self.tokens)

    def _forget(self) -> None:
        """Start with an empty cache: its pieces, and their ids end to end."""
        self.known = _Numbers()
        self.ids, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def _matrix(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of pieces of about one length."""
        width = max(map(len, pieces))
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        sizes = np.array([len(p) for p in pieces])
        ids = np.where(np.arange(width) < sizes[:, None], self.byte_ids[data], -1)
        ranks = self.pairs.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        rows, out = np.arange(len(pieces)), [None] * len(pieces)
        while True:
            width = ids.shape[1]
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(len(ids), np.int64)
            least = ranks[np.arange(len(ids)), at] if width > 1 else np.full(len(ids), _NONE)
            done = least == _NONE
            if done.any():
                for r, own in zip(rows[done], ids[done]):
                    out[r] = own[own >= 0]
                ids, ranks, rows, at, least = (x[~done] for x in (ids, ranks, rows, at, least))
            if not len(ids):
                return out
            row = np.arange(len(ids))
            ids[row, at] = least
            keep = np.ones(ids.shape, bool)
            keep[row, at + 1] = False
            ids = ids[keep].reshape(len(ids), width - 1)
            ranks = ranks[keep[:, 1:]].reshape(len(ids), width - 2)  # the merged pair's own rank goes
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < width - 2)
            ranks[left, at[left] - 1] = self.pairs.rank(ids[left, at[left] - 1], ids[left, at[left]])
            ranks[right, at[right]] = self.pairs.rank(ids[right, at[right]], ids[right, at[right] + 1])

    def _long(self, piece: bytes) -> np.ndarray:
        """Token ids of one very long piece: the same merges, found with a heap."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        ranks = self.pairs.rank(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(r, i, i + 1) for i, r in enumerate(ranks) if r != _NONE]
        heapq.heapify(heap)
        rank = lambda i, j: int(self.pairs.rank(np.array([ids[i]]), np.array([ids[j]]))[0])
        while heap:
            r, i, j = heapq.heappop(heap)
            if ids[i] < 0 or after[i] != j or rank(i, j) != r:
                continue
            ids[i], ids[j], after[i] = r, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (new := rank(a, b)) != _NONE:
                    heapq.heappush(heap, (new, a, b))
        return np.array([i for i in ids if i >= 0], np.int32)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and add them to the cache."""
        data = [p.encode("utf-8", "replace") for p in pieces]
        order = sorted(range(len(data)), key=lambda i: len(data[i]))
        found: list[np.ndarray] = [None] * len(data)
        begin = 0
        while begin < len(order):
            size = len(data[order[begin]])
            if size > _WIDEST:
                found[order[begin]] = self._long(data[order[begin]])
                begin += 1
                continue
            end, widest = begin, size + size // 4
            while end < len(order) and len(data[order[end]]) <= min(widest, _WIDEST) and (end - begin) * widest < _CELLS:
                end += 1
            part = order[begin : max(end, begin + 1)]
            for i, ids in zip(part, self._matrix([data[i] for i in part])):
                found[i] = ids
            begin += len(part)
        counts = np.array([len(x) for x in found], np.int64)
        self.ids = np.concatenate([self.ids, *found]).astype(np.int32)
        self.counts = np.concatenate([self.counts, counts])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and where each text starts and the last one ends.

        A null text has no ids.
        """
        if len(self.known) > _CACHED:
            self._forget()
        split = [self.split(t) if t else [] for t in texts]
        before = len(self.known)
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        if len(self.known) > before:
            self._learn(list(islice(self.known, before, None)))
        counts, firsts = self.counts[at], (np.cumsum(self.counts) - self.counts)[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        flat = self.ids[np.repeat(firsts - ends[:-1], counts) + np.arange(ends[-1])]
        return flat, ends[np.cumsum([0] + [len(p) for p in split])]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids stand for, and where each id starts and the last one ends."""
        sizes = self.sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.joined[np.repeat(self.begins[ids] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def _shared_ranks(spark: SparkSession, ranks_path: str | None):
    """The ranks file (under a megabyte), sent to the executors once."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids``, the ids of each row's ``text``.

    The path of the ranks file defaults to the multilingual table in the folder
    ``TOKENIZER_DIR``. Text that looks like a special token is ordinary text. A
    null or empty text has no ids. Other columns pass through, except one that
    is named ``token_ids`` already.
    """
    docs = fresh_names(docs, ["token_ids"])
    ranks = _shared_ranks(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(parse_ranks(ranks.value), pattern)
        for batch in batches:
            for part in batch_slices(batch, pc.binary_length(batch.column("text")), _BYTES):
                ids, cuts = codec.encode(part.column("text").to_pylist())
                yield part.append_column("token_ids", pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32())))

    return docs.mapInArrow(run, schema_with(docs, "token_ids array<int>"))


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``token_ids`` stand for; none for null."""
    encoded = fresh_names(encoded, ["decoded"])
    ranks = _shared_ranks(encoded.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(parse_ranks(ranks.value), SPLIT_PATTERN)
        for batch in batches:
            for part in batch_slices(batch, pc.list_value_length(batch.column("token_ids")), _IDS):
                lists = part.column("token_ids")
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                data, ends = codec.decode(lists.flatten().to_numpy(zero_copy_only=False))
                cuts = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
                decoded = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
                yield part.append_column("decoded", decoded)

    return encoded.mapInArrow(run, schema_with(encoded, "decoded binary"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of each document."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    coded = decode(encode(docs).select("doc_id", "token_ids"))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
