"""Operators checked against brute force on small rows built here, with
repeated keys, ties and nulls."""

import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F
from tabcycle.operators.features import stratified_split
from tabcycle.operators.ranking import global_rank, rank_within


def test_global_rank_matches_row_number(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, g int, x double")
    got = {r["id"]: r["rk"] for r in global_rank(df, [F.col("g").asc_nulls_last(), "x", "id"], "rk").collect()}
    want = {
        r["id"]: r["rk"]
        for r in df.withColumn("rk", F.row_number().over(Window.orderBy(F.col("g").asc_nulls_last(), "x", "id"))).collect()
    }
    assert got == want


def test_rank_within_groups(spark):
    rows = [(i, i % 3 if i < 90 else 0, float(i % 7)) for i in range(120)]  # group 0 is hot
    df = spark.createDataFrame(rows, "id long, g int, x double")
    got = {r["id"]: r["r"] for r in rank_within(df, ["g"], ["x", "id"], "r").collect()}
    w = Window.partitionBy("g").orderBy("x", "id")
    want = {r["id"]: r["r"] for r in df.withColumn("r", F.row_number().over(w)).collect()}
    assert got == want


def test_stratified_split_quotas(spark):
    rows = [(i, "a" if i < 70 else ("b" if i < 95 else "c")) for i in range(100)]
    out = stratified_split(spark.createDataFrame(rows, "id long, y string"), "y", "id", 0.2, 42)
    counts = {(r["y"], r["split"]): r["count"] for r in out.groupBy("y", "split").count().collect()}
    for y, n in (("a", 70), ("b", 25), ("c", 5)):
        assert counts.get((y, "test"), 0) + counts.get((y, "train"), 0) == n
        assert abs(counts.get((y, "test"), 0) - 0.2 * n) <= 1


def _brute_votes(ref, queries, k):
    out = {}
    for qid, qx, qy in queries:
        near = sorted(ref, key=lambda r: (math.dist((qx, qy), (r[1], r[2])), r[0]))[:k]
        votes = {}
        for r in near:
            votes[r[3]] = votes.get(r[3], 0) + 1
        out[qid] = min(votes, key=lambda lab: (-votes[lab], lab))
    return out
