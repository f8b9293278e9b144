"""Near-duplicate vectors found with spherical-cap filters.

A filter is a direction; a vector belongs to every filter whose direction its
own comes close enough to. Near vectors have many filters in common, others
hardly any. The directions form a product code: each is one code word per
block of dimensions (Becker, Ducas, Gama and Laarhoven, 2016). So a vector finds
all its filters by list decoding: block by block, it keeps the partial sums that
can still reach the threshold.

Vectors with a filter in common are compared exactly, in double precision.
Equal vectors are one row from the start. A filter that many vectors share is
cut into tiles of bounded size, and each pair of tiles is a task of its own.
Tasks return, per vector, the number of its links and one link towards the rest
of its group, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load
from tabcycle.llm.common import saved
from tabcycle.llm.components import components

COSINE = 0.93
#: Blocks of dimensions and code words in each: 32,768 filters.
BLOCKS, CODE_WORDS = 3, 32
#: Filters that a vector finds, on average.
FILTERS = 20
#: Vectors in a tile, and rows that a task gets in one group, on average.
TILE, GROUP_ROWS = 1000, 4000
_KEYED = "rep long, label string, copies long, vector binary, filters array<int>"
_FOUND = "rep long, links long, root long"


class ProductCode:
    """Filter directions for one number of dimensions, the same in every task."""

    def __init__(self, size: int):
        random = np.random.default_rng(size)
        self.turn = np.linalg.qr(random.normal(size=(size, size)))[0]
        self.cuts = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
        self.words = []
        for a, b in zip(self.cuts, self.cuts[1:]):
            w = random.normal(size=(CODE_WORDS, b - a))
            self.words.append(w / np.linalg.norm(w, axis=1)[:, None] / np.sqrt(len(self.cuts) - 1))
        sample = random.normal(size=(400, size))
        sums = np.zeros((len(sample), 1))
        for part in self._products(sample / np.linalg.norm(sample, axis=1)[:, None]):
            sums = (sums[:, :, None] + part[:, None, :]).reshape(len(sample), -1)
        self.least = np.quantile(sums, max(0.0, 1 - FILTERS / sums.shape[1]))

    def _products(self, units: np.ndarray) -> list[np.ndarray]:
        turned = units @ self.turn
        return [turned[:, a:b] @ w.T for a, b, w in zip(self.cuts, self.cuts[1:], self.words)]

    def decode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and numbers of the filters of unit vectors.

        Directions are not spread evenly. Where they are thin, vectors that
        reach under half the usual number of filters get a wider cap.
        """
        least, left, found = self.least, np.arange(len(units)), []
        while len(left):
            row, code = self._reached(units[left], least)
            enough = np.bincount(row, minlength=len(left)) * 2 >= min(FILTERS, CODE_WORDS)
            found.append((left[row[enough[row]]], code[enough[row]]))
            left, least = left[~enough], least - abs(self.least) * 0.08
        row, code = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2
        order = np.argsort(row, kind="stable")
        return row[order], code[order]

    def _reached(self, units: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and numbers of all filters within a cap."""
        parts = self._products(units)
        rest = np.cumsum([p.max(axis=1) for p in parts[::-1]], axis=0)[::-1]
        row, code, total = np.arange(len(units)), np.zeros(len(units), np.int64), np.zeros(len(units))
        for i, part in enumerate(parts):
            sums = total[:, None] + part[row]
            ahead = rest[i + 1][row] if i + 1 < len(parts) else np.zeros(len(row))
            at, word = np.nonzero(sums + ahead[:, None] >= least)
            row, code, total = row[at], code[at] * CODE_WORDS + word, sums[at, word]
        return row, code


def _unit(data: np.ndarray) -> np.ndarray:
    scaled = data / np.abs(data).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _filters(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Task body: the filters of each vector."""
    codes: dict[int, ProductCode] = {}
    for frame in frames:
        for size, part in frame.groupby(frame["vector"].str.len()):
            code = codes.setdefault(size, ProductCode(size))
            units = _unit(np.stack(part["vector"].to_numpy()).astype(np.float64))
            for i in range(0, len(part), 500):
                row, number = code.decode(units[i : i + 500])
                cuts = np.searchsorted(row, np.arange(len(units[i : i + 500]) + 1))
                yield part.iloc[i : i + 500].assign(
                    vector=[u.tobytes() for u in units[i : i + 500]], filters=[number[a:b].astype(np.int32) for a, b in zip(cuts, cuts[1:])]
                )


def _roots(near: np.ndarray) -> np.ndarray:
    """First row that each row can reach over ``near``."""
    root = np.arange(len(near))
    while True:
        least = np.where(near, root[None, :], len(near)).min(axis=1)
        least = np.minimum(root, least)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _linked(cosine: float):
    """Group body: links among the vectors of some filters."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, own, a, b, _), part in frame.groupby(["label", "filter", "first", "second", "size"], dropna=False):
            if len(part) < 2:
                continue
            part = part.sort_values("rep")
            units = np.stack([np.frombuffer(v) for v in part["vector"]])
            near = units @ units.T >= cosine
            np.fill_diagonal(near, False)
            if a != b:
                near &= part["tile"].to_numpy()[:, None] != part["tile"].to_numpy()[None, :]
            if not near.any():
                continue
            some = np.flatnonzero(near.any(axis=1))
            near, part = near[np.ix_(some, some)], part.iloc[some]
            # A pair counts in the first filter that both have.
            earlier, row = np.concatenate([f[f < own] for f in part["filters"]]), np.repeat(np.arange(len(part)), [(f < own).sum() for f in part["filters"]])
            names, column = np.unique(earlier, return_inverse=True)
            has = np.zeros((len(part), len(names)), np.float32)
            has[row, column] = 1
            new = near & (has @ has.T == 0)
            rep = part["rep"].to_numpy()
            out.append(pd.DataFrame({"rep": rep, "links": new @ part["copies"].to_numpy(np.int64), "root": rep[_roots(near)]}))
        return pd.concat(out) if out else pd.DataFrame({"rep": [], "links": [], "root": []}, dtype="int64")

    return run


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``cosine``.

    Needs ``vec_id``, ``label`` and ``embedding``. Returns one row per input
    row: ``vec_id``, ``n_links`` (other ids linked directly), ``component_id``
    (smallest id that can be reached) and ``kept`` (whether that is its own).
    Rows that are equal in all three columns count as one vector. A vector that
    is null, empty or zero or has null or non-finite components links with
    nothing, and so does one with a null label or id. Vectors of different
    lengths don't link.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(finite & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    rows = saved(rows.withColumn("key", F.when(usable, F.sha2(F.array_join("vector", ","), 256))), "vectors")
    one = rows.where("key is not null").groupBy("label", "key").agg(F.min("vec_id").alias("rep"), F.count_distinct("vec_id").alias("copies"), F.first("vector").alias("vector"))
    reps = saved(one, "vector-reps")
    keyed = saved(reps.select("rep", "label", "copies", "vector").mapInPandas(_filters, _KEYED), "vector-filters")
    listed = keyed.withColumns({"size": F.length("vector"), "filter": F.explode("filters")})
    held = listed.groupBy("label", "size", "filter").agg(F.count("*").alias("held"), F.first("rep").alias("_any")).where("held > 1").drop("_any")
    tiles = F.ceil(F.col("held") / TILE).cast("int")
    shared = listed.join(held, ["label", "size", "filter"]).withColumns({"tiles": tiles, "tile": F.pmod(F.hash("rep"), tiles)})
    pairs = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("with")
    dealt = shared.select("*", pairs).withColumns({"first": F.least("tile", "with"), "second": F.greatest("tile", "with")})
    groups = max(1, keyed.count() * FILTERS // GROUP_ROWS)
    group = F.when(F.col("tiles") == 1, F.pmod(F.hash("label", "filter"), F.lit(groups)).cast("long")).otherwise(F.xxhash64("label", "size", "filter", "first", "second"))
    found = saved(dealt.withColumn("group", group).drop("with", "tiles", "held").groupBy("group").applyInPandas(_linked(cosine), _FOUND), "vector-links")
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    roots = components(found.where("rep != root").select("rep", "root"))
    per_rep = reps.select("rep", F.col("label").alias("_label"), F.col("key").alias("_key"), "copies").join(counts, "rep", "left").join(roots, F.col("rep") == F.col("node"), "left")
    return rows.join(per_rep, (F.col("label") == F.col("_label")) & (F.col("key") == F.col("_key")), "left").select(
        "vec_id",
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.coalesce("component_id", "rep", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "rep", "vec_id"), F.lit(True)).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return link_vectors(load(spark, root, "embeddings"))
