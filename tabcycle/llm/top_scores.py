"""Exact search for the vectors with the highest inner products, in three phases.

The dimensions are cut into a few lists. A vector's score in a list is the inner
product over the dimensions there, and its whole score is their sum (Cao and
Wang, "Efficient Top-K Query Calculation in Distributed Networks", 2004):

1. Each list gives its highest entries for a query. The whole scores of these
   entries give a cutoff that the query's last result can't lie under.
2. A vector that reaches the cutoff must reach an equal part of it in at least
   one list. Every list gives all entries that do.
3. The whole scores of these entries are resolved, and the highest are the result.

Vectors and queries meet in cells of bounded size, a block of vectors and a block
of queries each. A cell holds all lists of its vectors, so only scores leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcycle.context import load
from tabcycle.llm.common import saved

#: Results of each query, and how many lists the dimensions are cut into.
RESULTS, LISTS = 20, 2
#: One row in so many is a query.
QUERY_EVERY = 20
#: Components are scaled by this before they are rounded down.
_SCALE = 64
#: Bound of a scaled component, so that scores stay exact.
_LARGEST = 2**24
_CELL_ROWS, _CELL_QUERIES, _TOGETHER = 4096, 4096, 256
_MOST_PARTITIONS = 10_000


def whole_components(vector: Column) -> Column:
    """Components as whole numbers; null where a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda x: F.least(F.greatest(F.floor(x.cast("double") * _SCALE), F.lit(-_LARGEST)), F.lit(_LARGEST)).cast("int"))
    return F.when(finite, whole)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _cell(frame: pd.DataFrame):
    """Scores of the queries of a cell by list, some queries at a time.

    A query's own vector gets the lowest score there is.
    """
    frame = frame.sort_values("vec_id")
    queries, rows = frame[frame["asked"]], frame[~frame["asked"]]
    width = int(max(frame["whole"].str.len().max(), 1))
    asked, held, ids = _matrix(queries["whole"], width), _matrix(rows["whole"], width), rows["vec_id"].to_numpy(np.int64)
    most = width * int(np.abs(asked).max(initial=0)) * int(np.abs(held).max(initial=0))
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64  # in which all sums are exact
    lowest = np.iinfo(np.int64).min // 4 if kind is np.int64 else -np.inf
    cuts = np.array_split(np.arange(width), min(LISTS, width))
    lists = [np.ascontiguousarray(held[:, c].T.astype(kind)) for c in cuts]
    for i in range(0, len(queries) if len(rows) else 0, _TOGETHER):
        part = queries.iloc[i : i + _TOGETHER]
        scores = [asked[i : i + _TOGETHER, c].astype(kind) @ own for c, own in zip(cuts, lists)]
        at = np.searchsorted(ids, part["vec_id"]).clip(max=len(ids) - 1)
        same = np.flatnonzero(ids[at] == part["vec_id"])
        for s in scores:
            s[same, at[same]] = lowest
        yield part, ids, scores, lowest


def _first_scores(results: int):
    """Phase 1 in a cell: the whole scores of the highest entries of each list."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for part, ids, scores, lowest in _cell(frame):
            k = min(results, len(ids))
            listed = np.sort(np.concatenate([np.argpartition(s, len(ids) - k, axis=1)[:, len(ids) - k :] for s in scores], axis=1), axis=1)
            whole = sum(np.take_along_axis(s, listed, 1) for s in scores)
            own = whole > lowest
            own[:, 1:] &= listed[:, 1:] != listed[:, :-1]  # an entry of several lists counts once
            highest = -np.sort(np.where(own, -whole, -lowest), axis=1)[:, :results]
            query, place = np.nonzero(highest > lowest)
            out.append(pd.DataFrame({"query_id": part["vec_id"].to_numpy()[query], "score": highest[query, place].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame(columns=["query_id", "score"])

    return run


def _resolved(results: int):
    """Phases 2 and 3 in a cell: entries that reach their part of the cutoff, with whole scores."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for part, ids, scores, lowest in _cell(frame):
            cutoff = part["cutoff"].to_numpy(np.int64)
            share = -(-cutoff // len(scores))[:, None].astype(scores[0].dtype)
            query, place = np.nonzero(np.logical_or.reduce([s >= share for s in scores]))
            whole = sum(s[query, place] for s in scores)
            enough = (whole >= cutoff[query]) & (whole > lowest)
            query, place, whole = query[enough], place[enough], whole[enough].astype(np.int64)
            order = np.lexsort((ids[place], -whole, query))
            query, place, whole = query[order], place[order], whole[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            top = rank < results
            out.append(pd.DataFrame({"query_id": part["vec_id"].to_numpy()[query[top]], "vec_id": ids[place[top]], "score": whole[top]}))
        return pd.concat(out) if out else pd.DataFrame(columns=["query_id", "vec_id", "score"])

    return run


def top_scores(vectors: DataFrame, queries: Column, results: int = RESULTS) -> DataFrame:
    """The ``results`` vectors with the highest inner products for each query.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    ``queries`` is a condition on ``vec_id``. Components are rounded down to
    whole 64ths. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go
    to the smaller id. All other vectors are candidates; a query with fewer of
    them gets them all. Null vectors, vectors with a null or non-finite component
    and rows without an id take no part. Of rows that repeat an id, the one with
    the greatest components counts. A shorter vector is filled up with zeros.
    Scaled components beyond 2^24 count as 2^24.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_components(F.col("embedding")).alias("whole"))
    rows = saved(rows.where("vec_id is not null and whole is not null").groupBy("vec_id").agg(F.max("whole").alias("whole")), "whole-vectors")
    asked = rows.where(queries)
    row_blocks, query_blocks = 1 + rows.count() // _CELL_ROWS, 1 + asked.count() // _CELL_QUERIES
    partitions = min(3 * row_blocks * query_blocks, _MOST_PARTITIONS)

    def spread(own: int, others: int) -> list[Column]:
        return [F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias("own"), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other")]

    held = rows.select("vec_id", "whole", F.lit(None).cast("long").alias("cutoff"), F.lit(False).alias("asked"), *spread(row_blocks, query_blocks))
    held = held.withColumn("cell", F.col("own") * query_blocks + F.col("other"))

    def cells(asked: DataFrame):
        """Each block of queries beside each block of vectors."""
        dealt = asked.select("vec_id", "whole", "cutoff", F.lit(True).alias("asked"), *spread(query_blocks, row_blocks))
        dealt = dealt.withColumn("cell", F.col("other") * query_blocks + F.col("own"))
        return held.unionByName(dealt).drop("own", "other").repartition(partitions, "cell").groupBy("cell")

    first = cells(asked.withColumn("cutoff", F.lit(None).cast("long"))).applyInPandas(_first_scores(results), "query_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    cutoffs = first.withColumn("place", place).where(F.col("place") <= results).groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    # with fewer entries than results, every vector is one
    cutoffs = cutoffs.select(F.col("query_id").alias("vec_id"), F.when(F.col("n") == results, F.col("least")).alias("least"))
    asked = asked.join(cutoffs, "vec_id").select("vec_id", "whole", F.coalesce("least", F.lit(-(2**60))).alias("cutoff"))
    found = cells(asked).applyInPandas(_resolved(results), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= results).select("query_id", "rank", "vec_id", "score")


def searched_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest scores for every 20th vector of the table ``embeddings``."""
    return top_scores(load(spark, root, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


SEARCHED_EMBEDDINGS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS whole FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), u AS (SELECT vec_id, max(whole) AS whole FROM v WHERE vec_id IS NOT NULL GROUP BY vec_id),
s AS (
  SELECT q.vec_id AS query_id, u.vec_id, CAST(list_dot_product(q.whole, u.whole) AS BIGINT) AS score
  FROM u q JOIN u ON q.vec_id <> u.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM s QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) <= 20
"""
