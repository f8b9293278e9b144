"""Highest inner products against SQL and against every pair of made-up vectors."""

import math
import os
import random

from pyspark.sql import functions as F

from oracle import assert_same, duck
from tabcycle.llm.top_scores import SEARCHED_EMBEDDINGS_SQL, searched_embeddings, top_scores

SCHEMA = "vec_id long, embedding array<float>, score int"


def every_pair(rows, queries, results):
    whole = {i: [math.floor(64 * x) for x in v] for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in filter(queries, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:results])]
    return sorted(out)


def test_same_as_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert_same(searched_embeddings(spark, root), duck(root), SEARCHED_EMBEDDINGS_SQL)


def test_ties_and_odd_vectors(spark):
    draw = random.Random(3)
    rows = [(i, [draw.choice([-0.5, 0.25, 0.5]) for _ in range(5)], i) for i in range(300)]
    rows += [(300 + i, [0.5] * 5, i) for i in range(60)]  # copies
    rows += [(400, None, 0), (401, [0.1, None], 0), (402, [float("nan")] * 5, 0), (403, [float("inf")] * 5, 0), (404, [], 0), (405, [3.0], 0), (None, [9.0] * 5, 0)]
    got = top_scores(spark.createDataFrame(rows + rows[:5], SCHEMA), F.col("vec_id") % 5 == 0, 7)
    assert sorted(tuple(r) for r in got.collect()) == every_pair(rows, lambda i: i % 5 == 0, 7)


def test_few_and_large_vectors(spark):
    rows = [(0, [1e5, -2e5], 0), (1, [2e5, 1e5], 0), (2, [-1e5, 7.0], 0)]
    got = top_scores(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert sorted(tuple(r) for r in got.collect()) == every_pair(rows, lambda i: i == 0, 20)
    assert top_scores(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    assert top_scores(spark.createDataFrame(rows[:1], SCHEMA), F.col("vec_id") == 0).count() == 0
