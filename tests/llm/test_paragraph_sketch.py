"""Paragraph sketches on made-up versions of texts."""

import random

from pyspark.sql import functions as F

from tabcycle.llm.paragraph_sketch import compare_versions, difference, digests, sketch


def versions():
    rnd = random.Random(2)
    pool = [f"Sentence number {i} of the pool." for i in range(400)]
    rows = [(None, None), ("", " \n"), ("One.", None), ("A. B. A.", "A. B."), ("x\ny", "y\nx")]
    for n in [1, 3, 12, 40, 150]:
        for changed in [0, 1, 5, n]:
            own = rnd.sample(pool, n)
            other = own[: n - min(changed, n)] + rnd.sample(pool, min(changed, n))
            rows.append((rnd.choice([" ", "\n"]).join(own), "\n\n".join(other)))
    return rows


def test_recovers_the_differing_paragraphs(spark):
    df = spark.createDataFrame(versions(), "a string, b string").withColumns({"x": digests(F.col("a")), "y": digests(F.col("b"))})
    df = df.withColumn("found", difference(F.col("x"), F.col("y"), sketch(F.col("x")), sketch(F.col("y"))))
    for r in df.collect():
        assert sorted(r.found) == sorted(set(r.x) ^ set(r.y))


def test_likeness(spark):
    df = spark.createDataFrame([(a, b, "old") for a, b in versions()], "a string, b string, fingerprint string")
    got = compare_versions(df, "a", {"b": "other"}).collect()
    assert len(got) == len(versions())
    for r in got:
        split = lambda t: {p for line in (t or "").split("\n") for p in line.replace(". ", ".\0").split("\0") if p.strip()}
        a, b = split(r.a), split(r.b)
        assert abs(r.near_other - (len(a & b) / len(a | b) if a | b else 1.0)) < 1e-9, r
        assert (r.fingerprint == r.other_fingerprint) == (a == b)
    assert compare_versions(df.limit(0), "a", {"b": "other"}).count() == 0
