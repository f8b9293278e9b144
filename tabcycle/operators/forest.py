"""Random forests whose trees grow and stay in tasks.

Columns are cut into bins at quantiles, or numbered by level, and every tree draws each
row as often as a Poisson number says. While a node holds too many rows for one task, a
pass over all rows sums targets by node, column and bin, and one task a tree finds the
best splits. The rows of each smaller node then meet in one task, which grows everything
below it. So the driver holds only the tops of large trees; the rest is a table, to which
rows that are scored travel.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 256
#: Drawn rows of a node that one task grows by itself.
TASK_ROWS = 2_000_000
#: Rows packed into one block; rows and nodes that meet in one task to score.
_BLOCK_ROWS, _SCORED_ROWS, _SCORED_NODES = 200_000, 1_000_000, 4_000_000
#: Rows whose nodes grow together, so that their sums stay in a core's cache.
_CACHED_ROWS = 50_000
_BLOCK = "block long, codes binary, label binary, amount binary"
_NODES = "tree int, node int, feature binary, cut binary, left binary, value binary"


@dataclass
class Coding:
    """Columns as small numbers: bins between ``edges``, or places in ``levels``."""

    edges: dict[str, list[float]]
    levels: dict[str, list[str]]

    @property
    def size(self) -> int:
        return 1 + max(len(known) for known in [*self.edges.values(), *self.levels.values()])

    @property
    def kind(self) -> np.dtype:
        return np.min_scalar_type(self.size - 1)

    def select(self, rows: DataFrame, *others) -> DataFrame:
        numbers = [F.col(c).cast("double").alias(c) for c in self.edges]
        return rows.select(*others, *numbers, *[F.col(c).cast("string").alias(c) for c in self.levels])

    def codes(self, frame: pd.DataFrame) -> np.ndarray:
        """One row of numbers each. Missing numbers share the last bin; levels never seen share a number of their own."""
        columns = [np.searchsorted(e, frame[c].to_numpy(np.float64)) for c, e in self.edges.items()]
        columns += [pd.Index(known, dtype=object).get_indexer(frame[c]) % (len(known) + 1) for c, known in self.levels.items()]
        return np.stack(columns, 1).astype(self.kind)


@dataclass
class Nodes:
    """A tree or a part of one. Leaves have feature -1; a right child follows its left sibling."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def leaf_of(self, codes: np.ndarray, levels_from: int) -> np.ndarray:
        node, moving = np.zeros(len(codes), np.int32), np.arange(len(codes))
        while True:
            own = node[moving]
            inner = self.feature[own] >= 0
            moving, own = moving[inner], own[inner]
            if not len(moving):
                return node
            node[moving] = self.left[own] + _goes_right(codes[moving, self.feature[own]], self.feature[own], self.cut[own], levels_from)

    def packed(self) -> tuple[bytes, ...]:
        kinds = (np.int16, np.int32, np.int32, np.float32)
        return tuple(a.astype(k).tobytes() for a, k in zip((self.feature, self.cut, self.left, self.value), kinds))

    @staticmethod
    def unpacked(feature: bytes, cut: bytes, left: bytes, value: bytes) -> Nodes:
        own = np.frombuffer(feature, np.int16)
        return Nodes(own, np.frombuffer(cut, np.int32), np.frombuffer(left, np.int32), np.frombuffer(value, np.float32).reshape(len(own), -1))


def _goes_right(code: np.ndarray, column: np.ndarray, cut: np.ndarray, levels_from: int) -> np.ndarray:
    """Numbers above the cut go right, and so do all levels but the one cut off."""
    return np.where(column >= levels_from, code != cut, code > cut)


def _cells(key: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the place of each key among them."""
    if size <= 16 * len(key):
        seen, place = np.zeros(size, bool), np.empty(size, np.int64)
        seen[key] = True
        cells = np.flatnonzero(seen)
        place[cells] = np.arange(len(cells))
        return cells, place[key]
    bits = len(key).bit_length()
    both = np.sort(key.astype(np.int64) << bits | np.arange(len(key)))  # numbers sort much faster than their places
    key, order = both >> bits, both & ((1 << bits) - 1)
    first = np.diff(key, prepend=-1) > 0
    place = np.empty(len(key), np.int64)
    place[order] = first.cumsum() - 1
    return key[first], place


def _score(sums: np.ndarray) -> np.ndarray:
    return (sums[2:] ** 2).sum(axis=0) / np.maximum(sums[1], 1e-300)


@dataclass
class Growth:
    """How nodes split: by Gini impurity between ``classes``, or by variance where there are none.

    A node tries ``tried`` columns, and of their cuts and levels each with the chance ``share``.
    Sums have a column for each cell: the drawn rows, their weight, and the weight by class or the weighted target.
    """

    classes: int
    columns: int
    levels_from: int
    size: int
    tried: int
    share: float
    min_leaf: int
    depth: int | None

    def sums(self, cell: np.ndarray, cells: int, label: np.ndarray, weight: np.ndarray, count: np.ndarray) -> np.ndarray:
        """``weight`` is the rows' weight or target, as often as they are drawn."""
        place = label * np.int64(cells) + cell if self.classes else cell
        by_class = np.bincount(place, weight, cells * (self.classes or 1)).reshape(-1, cells)
        rows = np.bincount(cell, count, cells)
        return np.vstack([rows, by_class.sum(axis=0) if self.classes else rows, by_class])

    def best(self, nodes: int, cells_of: Callable, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        """Gain, column, cut and rows to the left of each node's best split; no gain: none is worth it."""
        gain, column, cut, rows = np.zeros(nodes), np.zeros(nodes, int), np.zeros(nodes, int), np.zeros(nodes)
        every = np.broadcast_to(np.arange(self.columns), (nodes, self.columns))
        order = every if self.tried == self.columns else rng.random((nodes, self.columns)).argsort(axis=1)
        for tried in order[:, : self.tried].T:
            node, code, sums = cells_of(tried)
            start = np.searchsorted(node, np.arange(nodes))
            run, total = sums.cumsum(axis=1), np.add.reduceat(sums, start, axis=1)
            left = run - (run[:, start] - sums[:, start])[:, node]
            if self.levels_from < self.columns:
                level = tried[node] >= self.levels_from
                left = np.where(level, sums, left)
            right = total[:, node] - left
            parts = _score(left) + _score(right)
            own = parts - _score(total)[node]
            own[(np.minimum(left[0], right[0]) < self.min_leaf) | (own <= 1e-9 * parts)] = 0
            if self.share < 1:
                chance = rng.random(nodes)[node]
                if self.levels_from < self.columns:
                    chance = np.where(level, rng.random(len(node)), chance)
                own[chance >= self.share] = 0
            most = np.maximum.reduceat(own, start)
            at = np.flatnonzero(own == most[node])[::-1]
            place = np.zeros(nodes, int)
            place[node[at]] = at
            better = most > gain
            for known, new in ((gain, most), (column, tried), (cut, code[place]), (rows, left[0, place])):
                known[better] = new[better]
        return gain, column, cut, rows

    def grow(self, codes: np.ndarray, label: np.ndarray, amount: np.ndarray, count: np.ndarray, depth: int, rng: np.random.Generator) -> Nodes:
        """Everything below a node at ``depth``, from the rows it holds; a level of some nodes at a time."""
        waiting, made, found = [(np.zeros(1, int), depth, np.zeros(len(codes), int), codes, label, amount * count, count.astype(float))], 1, []
        while waiting:
            ids, depth, own, codes, label, weight, count = waiting.pop()
            total = self.sums(own, len(ids), label, weight, count)
            feature, cut, left = np.full(len(ids), -1), np.zeros(len(ids), int), np.zeros(len(ids), int)
            found.append((ids, feature, cut, left, (total[2:] / total[1]).T))
            open_ = total[0] >= 2 * self.min_leaf
            if self.classes:
                open_ &= (total[2:] > 0).sum(axis=0) > 1
            if (self.depth is not None and depth >= self.depth) or not open_.any():
                continue
            held = open_[own]
            codes, label, weight, count = codes[held], label[held], weight[held], count[held]
            own = (open_.cumsum() - 1)[own[held]]
            at, rows = np.flatnonzero(open_), np.arange(len(own))

            def cells_of(tried: np.ndarray):
                code = codes[:, tried[0]] if self.tried == self.columns else codes[rows, tried[own]]
                size = int(code.max()) + 1
                cells, cell = _cells(own * size + code, len(at) * size)
                return cells // size, cells % size, self.sums(cell, len(cells), label, weight, count)

            gain, column, place, _ = self.best(len(at), cells_of, rng)
            split = gain > 0
            if not split.any():
                continue
            child = 2 * (split.cumsum() - 1)
            feature[at[split]], cut[at[split]], left[at[split]] = column[split], place[split], made + child[split]
            held = split[own]
            codes, label, weight, count, own = codes[held], label[held], weight[held], count[held], own[held]
            right = _goes_right(codes[np.arange(len(own)), column[own]], column[own], place[own], self.levels_from)
            ids = made + np.arange(2 * int(split.sum()))
            made += len(ids)
            waiting += _batches(ids, depth + 1, child[own] + right, codes, label, weight, count)
        ids, *parts = [np.concatenate(part) for part in zip(*found)]
        return Nodes(*[part[ids.argsort()] for part in parts])


def _batches(ids: np.ndarray, depth: int, own: np.ndarray, *rows: np.ndarray) -> list[tuple]:
    """Nodes and their rows, dealt into parts of about ``_CACHED_ROWS`` rows."""
    if len(own) <= _CACHED_ROWS or len(ids) < 64:
        return [(ids, depth, own, *rows)]
    sizes = np.bincount(own, minlength=len(ids))
    batch = np.unique((sizes.cumsum() - sizes) // _CACHED_ROWS, return_inverse=True)[1]
    order = np.argsort(batch.astype(np.min_scalar_type(batch[-1]))[own], kind="stable")
    own, rows = own[order], [a[order] for a in rows]
    firsts = np.append(np.flatnonzero(np.diff(batch, prepend=-1)), len(ids))
    ends = np.append(0, sizes.cumsum())[firsts]
    return [(ids[a:b], depth, own[c:d] - a, *[r[c:d] for r in rows]) for a, b, c, d in zip(firsts, firsts[1:], ends, ends[1:])]


class _Top:
    """The first nodes of one tree while it grows; the driver decides from their sums which go on."""

    def __init__(self, open_: bool):
        self.feature, self.cut, self.left, self.depth = [-1], [0], [0], [0]
        self.open = [0] if open_ else []
        self.leaves: dict[int, bytes] = {}

    def nodes(self) -> Nodes:
        return Nodes(np.array(self.feature), np.array(self.cut), np.array(self.left), np.zeros((len(self.feature), 1)))

    def split(self, found, limit: int | None, task_rows: int) -> None:
        self.open = []
        for s in found:
            if s.gain <= 0 or (limit is not None and self.depth[s.node] >= limit):
                self.leaves[s.node] = s.value
                continue
            self.feature[s.node], self.cut[s.node], self.left[s.node] = s.feature, s.cut, len(self.feature)
            for rows in (s.left_rows, s.rows - s.left_rows):
                if rows > task_rows:
                    self.open.append(len(self.feature))
                for known, new in ((self.feature, -1), (self.cut, 0), (self.left, 0), (self.depth, self.depth[s.node] + 1)):
                    known.append(new)


def _drawn(frames: Iterator[pd.DataFrame], trees: Sequence[int], kind: np.dtype, columns: int, seed: int):
    """For each block and tree: its rows' codes, labels and amounts, and how often the tree draws each."""
    for frame in frames:
        for block, codes, label, amount in frame.itertuples(index=False):
            label, amount = np.frombuffer(label, np.int16), np.frombuffer(amount, np.float64)
            codes = np.frombuffer(codes, kind).reshape(len(label), columns)
            for tree in trees:
                count = np.random.default_rng([seed, tree, block]).poisson(1.0, len(label)).astype(np.uint8)
                held = count > 0
                if held.any():
                    yield tree, codes[held], label[held], amount[held], count[held]


def _grow_tops(blocks: DataFrame, growth: Growth, kind: np.dtype, trees: int, seed: int, task_rows: int, large: bool) -> list[_Top]:
    """Split all nodes of over ``task_rows`` drawn rows, one level of all trees in a pass."""
    tops = [_Top(large) for _ in range(trees)]
    while any(t.open for t in tops):
        nodes, open_ = [t.nodes() for t in tops], [t.open for t in tops]

        def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for tree, codes, label, amount, count in _drawn(frames, [t for t, o in enumerate(open_) if o], kind, growth.columns, seed):
                place = np.full(len(nodes[tree].feature), -1)
                place[open_[tree]] = np.arange(len(open_[tree]))
                own = place[nodes[tree].leaf_of(codes, growth.levels_from)]
                held = own >= 0
                codes, label, weight, count, own = codes[held], label[held], (amount * count)[held], count[held].astype(float), own[held]
                for column in range(growth.columns if len(own) else 0):
                    cells, cell = _cells(own * growth.size + codes[:, column], len(open_[tree]) * growth.size)
                    found = growth.sums(cell, len(cells), label, weight, count)
                    yield pd.DataFrame({"tree": [tree], "column": [column], "cells": [cells.tobytes()], "sums": [found.tobytes()]})

        def splits(frame: pd.DataFrame) -> pd.DataFrame:
            tree, known = int(frame["tree"].iloc[0]), {}
            for column, parts in frame.groupby("column"):
                key = np.concatenate([np.frombuffer(c, np.int64) for c in parts["cells"]])
                every = np.concatenate([np.frombuffer(s, np.float64).reshape(2 + (growth.classes or 1), -1) for s in parts["sums"]], axis=1)
                cells, cell = np.unique(key, return_inverse=True)
                found = np.stack([np.bincount(cell, sums, len(cells)) for sums in every])
                known[column] = cells // growth.size, cells % growth.size, found

            def cells_of(tried: np.ndarray):
                parts = [(node[own], code[own], found[:, own]) for c, (node, code, found) in known.items() for own in [tried[node] == c]]
                node, code, found = (np.concatenate(p, axis=-1) for p in zip(*parts))
                order = np.argsort(node, kind="stable")
                return node[order], code[order], found[:, order]

            number = len(open_[tree])
            rng = np.random.default_rng([seed, tree, len(nodes[tree].feature)])
            gain, column, cut, left_rows = growth.best(number, cells_of, rng)
            node, _, found = known[0]
            total = np.add.reduceat(found, np.searchsorted(node, np.arange(number)), axis=1)
            value = (total[2:] / total[1]).T.astype(np.float32)
            return pd.DataFrame({
                "tree": tree, "node": open_[tree], "gain": gain, "feature": column, "cut": cut,
                "left_rows": left_rows, "rows": total[0], "value": [v.tobytes() for v in value],
            })

        found: dict[int, list] = {}
        summed = blocks.mapInPandas(sums, "tree int, column int, cells binary, sums binary").groupBy("tree")
        for s in summed.applyInPandas(splits, "tree int, node int, gain double, feature int, cut int, left_rows double, rows double, value binary").collect():
            found.setdefault(s.tree, []).append(s)
        for tree, own in found.items():
            tops[tree].split(own, growth.depth, task_rows)
    return tops


@dataclass
class Forest:
    """A fitted forest: ``parts`` is a table with the nodes below each leaf of the trees' ``tops``."""

    coding: Coding
    classes: int
    mean: float
    tops: list[Nodes]
    parts: DataFrame

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``, and for classes their ``probability``, as MLlib's models add them."""
        rows = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
        coding, tops, levels_from, width, classes, mean = self.coding, self.tops, len(self.coding.edges), self.classes or 1, self.classes, self.mean
        columns = levels_from + len(coding.levels)

        groups = self._groups()

        def travel(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if not len(frame):
                    continue
                codes, first = coding.codes(frame), int(frame["_row"].min())
                offset = (frame["_row"].to_numpy() - first).astype(np.int32)
                leaves = [top.leaf_of(codes, levels_from) if len(top.feature) > 1 else None for top in tops]
                pieces = []
                for group, trees in enumerate(groups):
                    held = np.zeros(len(codes), bool)
                    for tree, nodes in trees.items():
                        held |= True if leaves[tree] is None else np.isin(leaves[tree], nodes)
                    if held.any():
                        pieces.append((group, first, offset[held].tobytes(), codes[held].tobytes()))
                yield pd.DataFrame(pieces, columns=["group", "first", "offset", "codes"])

        def vote(pieces: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
            if pieces.empty:
                return pd.DataFrame({"first": [], "offset": [], "value": []})
            codes = np.frombuffer(b"".join(pieces["codes"]), coding.kind).reshape(-1, columns)
            total = np.zeros((len(codes), width))
            for tree, own in parts.groupby("tree"):
                leaf = tops[tree].leaf_of(codes, levels_from) if len(tops[tree].feature) > 1 else np.zeros(len(codes), int)
                for node, *packed in own[["node", "feature", "cut", "left", "value"]].itertuples(index=False):
                    nodes, held = Nodes.unpacked(*packed), np.flatnonzero(leaf == node)
                    for at in np.array_split(held, 1 + len(held) // 50_000):
                        total[at] += nodes.value[nodes.leaf_of(codes[at], levels_from)]
            ends = (pieces["offset"].map(len) // 4).cumsum()
            return pd.DataFrame({"first": pieces["first"], "offset": pieces["offset"], "value": [v.tobytes() for v in np.split(total, ends[:-1])]})

        def mix(votes: pd.DataFrame) -> pd.DataFrame:
            offsets = [np.frombuffer(o, np.int32) for o in votes["offset"]]
            places = np.unique(np.concatenate(offsets))
            total = np.zeros((len(places), width))
            for offset, value in zip(offsets, votes["value"]):
                total[np.searchsorted(places, offset)] += np.frombuffer(value).reshape(-1, width)
            total = total / total.sum(axis=1, keepdims=True) if classes else mean + total / len(tops)
            return pd.DataFrame({"_row": int(votes["first"].iloc[0]) + places.astype(np.int64), "_value": list(total)})

        copies = 1 + rows.count() // _SCORED_ROWS
        pieces = coding.select(rows, "_row").mapInPandas(travel, "group int, first long, offset binary, codes binary")
        pieces = pieces.withColumn("copy", F.pmod(F.hash("first"), F.lit(copies)))
        places = [(tree, node, group) for group, trees in enumerate(groups) for tree, nodes in trees.items() for node in nodes]
        parts = self.parts.join(F.broadcast(self.parts.sparkSession.createDataFrame(places, "tree int, node int, group int")), ["tree", "node"])
        parts = parts.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        # one task for each group and copy: these rows are small but take long
        place = (F.col("group") * copies + F.col("copy")).cast("int")
        pieces, parts = (t.withColumn("place", place).repartitionById(copies * len(groups), F.col("place")).groupBy("place") for t in (pieces, parts))
        votes = pieces.cogroup(parts).applyInPandas(vote, "first long, offset binary, value binary")
        scored = rows.join(votes.groupBy("first").applyInPandas(mix, "_row long, _value array<double>"), "_row").drop("_row")
        if not classes:
            return scored.withColumn("prediction", F.col("_value")[0]).drop("_value")
        place = F.array_position("_value", F.array_max("_value")) - 1
        return scored.withColumn("prediction", place.cast("double")).withColumn("probability", array_to_vector("_value")).drop("_value")

    def _groups(self) -> list[dict[int, list[int]]]:
        """Parts to score with in one task, as nodes by tree: few enough to fit, and enough groups for all cores."""
        sizes = sorted(self.parts.select("tree", "node", F.length("feature") / 2).collect())
        most = min(_SCORED_NODES, sum(s[2] for s in sizes) / (2 * self.parts.sparkSession.sparkContext.defaultParallelism))
        groups, held = [{}], 0
        for tree, node, size in sizes:
            if held and held + size > most:
                groups.append({})
                held = 0
            groups[-1].setdefault(tree, []).append(node)
            held += size
        return groups

    def save(self, path: str) -> None:
        """Write the forest as two tables under ``path``: its parts, and all else."""
        spark = self.parts.sparkSession
        self.parts.write.mode("overwrite").parquet(path + "/parts")
        tops = [[t.feature.tolist(), t.cut.tolist(), t.left.tolist()] for t in self.tops]
        about = json.dumps({"coding": asdict(self.coding), "classes": self.classes, "mean": self.mean, "tops": tops})
        spark.createDataFrame([(about,)], "about string").write.mode("overwrite").parquet(path + "/about")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Forest:
        about = json.loads(spark.read.parquet(path + "/about").first()["about"])
        tops = [Nodes(*map(np.array, t), np.zeros((len(t[0]), 1))) for t in about["tops"]]
        return Forest(Coding(**about["coding"]), about["classes"], about["mean"], tops, spark.read.parquet(path + "/parts"))


def fit_forest(
    train: DataFrame, numeric: Sequence[str], label: str, classes: int = 0, levels: Mapping[str, list[str]] | None = None, trees: int = 100,
    depth: int | None = None, min_leaf: int = 1, share: float | None = None, seed: int = 42, weight: str | None = None, task_rows: int = TASK_ROWS,
) -> Forest:
    """Fit a forest on all rows of ``train``; ``label`` holds class numbers from 0, or a target where ``classes`` is 0.

    ``levels`` gives the known levels of each categorical column; a split parts one from all
    others. Each node tries that ``share`` of all numbers and levels, or else as many columns
    as the square root of their number. Without a ``depth``, trees grow until leaves are pure.
    """
    levels = dict(levels or {})
    rows, mean = train.agg(F.count("*"), F.lit(0.0) if classes else F.avg(label)).first()
    if not rows:
        raise ValueError("a forest needs rows to train on")
    quantiles = [i / BINS for i in range(1, BINS)]
    edges = [sorted(set(e)) for e in train.approxQuantile(list(numeric), quantiles, 0.001)]
    coding = Coding(dict(zip(numeric, edges)), levels)
    columns = len(numeric) + len(levels)
    growth = Growth(classes, columns, len(numeric), coding.size, columns if share else math.ceil(math.sqrt(columns)), share or 1.0, min_leaf, depth)
    kind = coding.kind

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, number = [], TaskContext.get().partitionId() << 32

        def block() -> pd.DataFrame:
            codes, label, amount = (np.concatenate(part).tobytes() for part in zip(*held))
            return pd.DataFrame({"block": [number], "codes": [codes], "label": [label], "amount": [amount]})

        for frame in frames:
            held.append((coding.codes(frame), frame["_label"].to_numpy(np.int16), frame["_amount"].to_numpy(np.float64)))
            if sum(len(part[1]) for part in held) >= _BLOCK_ROWS:
                yield block()
                held, number = [], number + 1
        if held:
            yield block()

    target = (F.col(label), F.col(weight) if weight else F.lit(1.0)) if classes else (F.lit(0), F.col(label) - F.lit(mean))
    packed = coding.select(train, target[0].cast("int").alias("_label"), target[1].cast("double").alias("_amount"))
    blocks = packed.coalesce(1 + rows // 20_000).mapInPandas(pack, _BLOCK).checkpoint()
    tops = _grow_tops(blocks, growth, kind, trees, seed, task_rows, rows > task_rows)
    nodes, leaves, depths = [t.nodes() for t in tops], [t.leaves for t in tops], [t.depth for t in tops]
    growing = [(tree, int(node)) for tree, top in enumerate(nodes) for node in np.flatnonzero(top.feature < 0) if node not in leaves[tree]]
    numbers = {part: number for number, part in enumerate(growing)}

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tree, *held in _drawn(frames, range(trees), kind, columns, seed):
            leaf = nodes[tree].leaf_of(held[0], len(numeric))
            pieces = [(numbers[tree, node], *[a[leaf == node].tobytes() for a in held]) for node in np.unique(leaf) if node not in leaves[tree]]
            yield pd.DataFrame(pieces, columns=["part", "codes", "label", "amount", "count"])

    def grow(frame: pd.DataFrame) -> pd.DataFrame:
        tree, node = growing[frame["part"].iloc[0]]
        label, amount, count = (np.frombuffer(b"".join(frame[c]), k) for c, k in (("label", np.int16), ("amount", np.float64), ("count", np.uint8)))
        codes = np.frombuffer(b"".join(frame["codes"]), kind).reshape(len(label), columns)
        part = growth.grow(codes, label, amount, count, depths[tree][node], np.random.default_rng([seed, tree, node]))
        return pd.DataFrame([(tree, node, *part.packed())], columns=["tree", "node", "feature", "cut", "left", "value"])

    spark = train.sparkSession
    dealt = blocks.mapInPandas(deal, "part int, codes binary, label binary, amount binary, count binary")
    # dealt by number, so that every task grows about as many parts; a hash would leave some tasks with several times more
    tasks = max(1, min(len(growing), 4 * spark.sparkContext.defaultParallelism))
    grown = dealt.repartitionById(tasks, F.col("part")).groupBy("part").applyInPandas(grow, _NODES)
    ended = [(t, n, *Nodes(np.array([-1]), np.zeros(1), np.zeros(1), np.frombuffer(v, np.float32)).packed()) for t, own in enumerate(leaves) for n, v in own.items()]
    parts = grown.unionByName(spark.createDataFrame(ended, _NODES)) if ended else grown
    return Forest(coding, classes, mean, nodes, parts.checkpoint())
