"""Near-duplicate documents by SimHash, with candidates from the pigeonring.

A 64-bit fingerprint takes, per bit, the majority over the hashes of all word
shingles. Two fingerprints are linked if at most ``max_bits`` bits differ.

Split the bits into ``m`` segments on a ring. If at most ``t`` bits differ in
all, then from some segment on, each chain of ``k`` consecutive segments holds
at most ``k * t / m`` differing bits (Qin and Xiao, "Pigeonring", 2018). While
that bound is below one, the segments must be equal: these are join keys. The
longer chains prune what the keys bring together, before the full check.

Equal fingerprints are one row from the start, so copies cost nothing. Where
many different fingerprints share a key, their pairs would grow with the square
of the group. Those fingerprints meet instead in the values around them: two
fingerprints are within two bits of each other exactly if some value is within
one bit of both. That costs 65 rows each, whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load
from tabcycle.llm.common import fresh_names, give_back_memory, saved, words
from tabcycle.llm.components import components

SEED = 42
#: Words in a shingle, and the bits by which linked fingerprints may differ.
SHINGLE_WORDS, MAX_BITS = 3, 2
#: Fingerprints with one key, beyond which they meet in shared values, not in pairs.
PAIRED_GROUP = 48
_HASHED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text; 0 if it has no words."""
    own = words(text, lower=True)
    if not own:
        return 0
    line = b" ".join(own)
    ends = np.cumsum([len(w) + 1 for w in own])
    starts = [0, *ends[: max(0, len(own) - shingle_words)].tolist()]
    stops = (ends[min(shingle_words, len(own)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), _HASHED_AT_ONCE):
        part = slice(i, i + _HASHED_AT_ONCE)
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[part], stops[part])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def text_key() -> Column:
    """A number for the text of a row; null counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def add_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_key`` and ``simhash`` of every row; the key is equal for equal texts."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({
                "doc_id": frame["doc_id"],
                "text_key": frame["text_key"],
                "simhash": np.array([fingerprint(t, shingle_words) for t in frame["text"]], np.int64),
            })
        give_back_memory()

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return keyed.mapInPandas(run, "doc_id long, text_key long, simhash long")


def _segments(count: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    cuts = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _mask(segments: list[tuple[int, int]]) -> int:
    """The bits of the segments, as a signed number."""
    bits = sum(((1 << width) - 1) << first for first, width in segments)
    return bits - (1 << 64) if bits >> 63 else bits


def _chains(max_bits: int, count: int) -> list[list[tuple[int, int]]]:
    """For each start on the ring: the masks of its growing chains with their budgets."""
    ring = _segments(count) * 2
    return [[(_mask(ring[s : s + k]), k * max_bits // count) for k in range(1, count + 1)] for s in range(count)]


def _differing(a: Column, b: Column, mask: int) -> Column:
    return F.bit_count(a.bitwiseXOR(b).bitwiseAND(F.lit(mask)))


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has distinct values in ``simhash`` and a number ``rep`` that
    stands for each. Links are between those numbers. All values within reach
    of each other end up in one component.
    """
    if max_bits == 0:
        return prints.select(F.col("rep").alias("a"), F.col("rep").alias("b")).limit(0)
    count = 2 * max_bits + 1
    chains = _chains(max_bits, count)
    exact = [[mask for mask, budget in chain if budget == 0][-1] for chain in chains]
    keyed = prints.select(
        "simhash", "rep",
        F.posexplode(F.array(*[F.col("simhash").bitwiseAND(F.lit(m)) for m in exact])).alias("start", "key"),
    )
    groups = keyed.groupBy("start", "key").agg(F.count("*").alias("held")).where("held > 1")
    keyed = saved(keyed.join(groups, ["start", "key"]), "simhash-keys")
    few = keyed.where(F.col("held") <= PAIRED_GROUP)
    left, right = few.alias("l"), few.select("start", "key", F.col("simhash").alias("other"), F.col("rep").alias("b")).alias("r")
    fits = F.lit(False)
    for start, chain in enumerate(chains):
        within = F.col("l.start") == start
        for mask, budget in chain:
            if budget:
                within &= _differing(F.col("simhash"), F.col("other"), mask) <= budget
        fits |= within
    pairs = left.join(right, ["start", "key"]).where(F.col("simhash") < F.col("other")).where(fits).select(F.col("rep").alias("a"), "b")
    return pairs.union(_meeting(keyed.where(F.col("held") > PAIRED_GROUP).select("simhash", "rep").distinct(), max_bits))


def _around(near: DataFrame) -> DataFrame:
    """Each value and the 64 that differ from it in one bit."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_mask([(i, 1)])) for i in range(64)])
    value = F.explode(F.transform(flips, lambda f: F.col("value").bitwiseXOR(f)))
    return near.select("rep", value.alias("value")).distinct()


def _meeting(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that have a value in common around them.

    Two fingerprints are within ``max_bits`` exactly if a value lies within
    half of that from one and within the rest from the other.
    """
    near = prints.select("rep", F.col("simhash").alias("value"))
    for _ in range(max_bits // 2):
        near = _around(near)
    hubs = near.groupBy("value").agg(F.min("rep").alias("b"))
    further = _around(near) if max_bits % 2 else near
    return further.join(hubs, "value").where("rep != b").select(F.col("rep").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Needs ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 hex digits), ``component_id``, the smallest id that can
    be reached over links, and ``text_key``, the ``text_key()`` of the row. Words are lower-cased in A-Z; a text with fewer
    words than a shingle is one shingle; null and empty texts have fingerprint
    zero and are linked like any other. A row with a null id takes part under
    no id: it gets the group of its fingerprint, or null if it stands alone.
    """
    prints = saved(add_fingerprints(fresh_names(docs, []), shingle_words), "simhash")
    reps = prints.groupBy("simhash").agg(F.min("doc_id").alias("rep")).where("rep is not null")
    groups = components(near_fingerprints(reps, max_bits))
    groups = reps.join(groups, reps["rep"] == groups["node"], "left").select("simhash", F.coalesce("component_id", "rep").alias("component_id"))
    return prints.join(groups, "simhash", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id", "text_key"
    )


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(load(spark, root, "documents"))
