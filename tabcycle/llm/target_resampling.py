"""Draw documents that resemble a target text, by importance of their hashed features.

Features are runs of one to three words, hashed into buckets (Xie and others,
"Data Selection for Language Models via Importance Resampling", 2023). A bucket
gains if the target uses it more than the corpus does. A document's weight is
the gain of all its features. Gumbel noise makes the highest scores a draw
without replacement, with chances that follow the weights.

The texts of a batch are joined with a sentinel between them, and one regex pass
finds all words. A search in the document offsets tells which document each word
belongs to, and masks runs that cross from one document into the next. Checksums
of longer runs come from those of their words, as appending bytes is a linear map
of a CRC.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load
from tabcycle.llm.common import LOWER_CASE, saved, slices, utf8
from tabcycle.operators.ranking import global_rank

BUCKETS = 10_000
#: Share of the long enough documents that is drawn, in percent, and their least number of words.
DRAWN_PERCENT, LEAST_WORDS = 5, 20
SEED = 42
_LONGEST_RUN = 3
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SENTINEL = b"\n"
#: Characters of text joined at once.
_JOINED_CHARS = 2_000_000


def _applied(maps: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of checksums, given by what it makes of each value of each byte."""
    return maps[0][crc & 255] ^ maps[1][crc >> 8 & 255] ^ maps[2][crc >> 16 & 255] ^ maps[3][crc >> 24]


def _zero_byte_maps() -> tuple[np.ndarray, list[np.ndarray]]:
    """Maps that append 0 to 63 zero bytes, and those that append 64, 128, 256, ..."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)  # the CRC-32 polynomial
    maps = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(64):
        maps.append(maps[-1] >> 8 ^ table[maps[-1] & 255])
    far = [maps.pop()]
    while len(far) < 30:
        far.append(_applied(far[-1], far[-1]))
    return np.stack(maps), far


_NEAR, _FAR = _zero_byte_maps()
_SPACE = np.uint32(zlib.crc32(b" "))


def _moved(crc: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Checksums after ``sizes`` zero bytes are appended."""
    near = sizes & 63
    out = _NEAR[near, 0, crc & 255] ^ _NEAR[near, 1, crc >> 8 & 255] ^ _NEAR[near, 2, crc >> 16 & 255] ^ _NEAR[near, 3, crc >> 24]
    for power, maps in enumerate(_FAR):
        longer = np.flatnonzero(sizes >> 6 + power & 1)
        if len(longer):
            out[longer] = _applied(maps, out[longer])
        elif not np.any(sizes >> 6 + power):
            break
    return out


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and the text and bucket of each feature."""
    joined = _SENTINEL.join(texts).translate(LOWER_CASE)
    spans = np.array([m.span() for m in _WORD.finditer(joined)], np.int64).reshape(-1, 2)
    starts, sizes = spans[:, 0], spans[:, 1] - spans[:, 0]
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    owner = np.searchsorted(offsets, starts, side="right") - 1
    crc = np.fromiter((zlib.crc32(joined[a:b]) for a, b in spans.tolist()), np.uint32, len(spans))
    appended = _moved(np.full(len(crc), _SPACE), sizes) ^ crc  # of a space and the word
    owners, buckets, run = [owner], [crc % BUCKETS], crc
    for more in range(1, _LONGEST_RUN):
        run = _moved(run[:-1], sizes[more:] + 1) ^ appended[more:]
        inside = owner[more:] == owner[: len(run)]
        owners.append(owner[more:][inside])
        buckets.append((run % BUCKETS)[inside])
    return np.bincount(owner, minlength=len(texts)), np.concatenate(owners), np.concatenate(buckets)


def _bucket_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Features in each bucket, once per task."""
    held = np.zeros(BUCKETS, np.int64)
    for frame in frames:
        for part in slices(frame, "text", _JOINED_CHARS):
            held += np.bincount(features([utf8(t) for t in part["text"]])[2], minlength=BUCKETS)
    yield pd.DataFrame({"bucket": np.flatnonzero(held), "n": held[held > 0]})


def bucket_counts(texts: DataFrame) -> list[int]:
    """How many features of all ``text`` values each bucket holds."""
    counts = [0] * BUCKETS
    for bucket, n in texts.select("text").mapInPandas(_bucket_counts, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed share in the target to that in the corpus."""
    all_corpus, all_target = sum(corpus), sum(target)
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_corpus + BUCKETS) / ((s + 1) * (all_target + BUCKETS)))) for s, t in zip(corpus, target)
    ], np.float64)


def _weights(gain: np.ndarray):
    """Task body: words, features and weight of each document."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in slices(frame, "text", _JOINED_CHARS):
                words, owner, bucket = features([utf8(t) for t in part["text"]])
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "n_words": words,
                    "n_features": np.bincount(owner, minlength=len(part)),
                    "weight": np.bincount(owner, gain[bucket], minlength=len(part)).astype(np.int64),
                })

    return run


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` or more words, by likeness to ``target``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns
    are ignored. Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank`` for every row of ``docs``; the rank is null where a document isn't
    drawn. A null or empty text has no features and weight 0. A null id counts as
    an empty one in the noise and comes first among equal scores. Rows that repeat
    an id get the same noise and are drawn one by one.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    weighed = docs.mapInPandas(_weights(gain), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = saved(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "resampling-scores")
    eligible = scored.where(F.col("n_words") >= least_words)
    drawn = percent * eligible.count() // 100
    ranked = global_rank(eligible, [F.desc("score"), F.asc_nulls_first("doc_id"), F.desc("weight"), F.desc("n_features")])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn to resemble the texts of ``benchmark``."""
    return resample(load(spark, root, "documents"), load(spark, root, "benchmark"))
