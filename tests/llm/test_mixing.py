"""The mix on made-up sources."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabcycle.llm.mixing import choose_copies, mixed_documents, source_targets


def plain_targets(sizes, weights, share, most):
    """Share out by weight, cap, and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, target, free = share * sum(sizes.values()), {}, set(order)
    while free:
        unit = left / sum(weight[s] for s in free)
        over = {s for s in free if unit * weight[s] > most * sizes[s]}
        for s in over or free:
            target[s] = most * sizes[s] if over else unit * weight[s]
            left -= target[s]
        free -= over or free
    return target


@pytest.fixture()
def docs(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 7}", 1 + i * 37 % 90) for i in range(4000)]
    rows += [(5000 + i, None, 10) for i in range(30)] + [(6000, "", 0), (6001, "zero", 0), (None, "big", 5), (6002, "rep", 9), (6002, "rep", 9)]
    return spark.createDataFrame(rows, "doc_id long, source string, n int").repartition(4)


def test_targets(docs):
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r.source] += r.n
    got = {r.source: r.target for r in source_targets(docs.withColumnRenamed("n", "size")).collect()}
    want = plain_targets(sizes, (3, 1, 2), 1.5, 2)
    assert got == pytest.approx(want)


def test_words_taken_are_near_the_target(docs):
    rows = choose_copies(docs, F.col("n")).collect()
    assert len(rows) == docs.count()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.copies <= 2 and r.size == r.n
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    for s in target:
        assert abs(taken[s] - target[s]) <= 90, s
    again = choose_copies(docs.repartition(7), F.col("n")).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_each_document_has_the_same_chance(spark):
    df = spark.createDataFrame([(i, s, 1 + i % 9) for i in range(12) for s in "ab"], "doc_id long, source string, size int")
    mean = defaultdict(float)
    for seed in range(12):
        for r in choose_copies(df, F.col("size"), seed, weights=(1, 2), share=0.6).collect():
            mean[r.source] += r.copies / 12 / 12
    assert mean["a"] == pytest.approx(0.4, abs=0.12) and mean["b"] == pytest.approx(0.8, abs=0.12)


def test_query_and_empty_table(spark, documents, stored):
    got = mixed_documents(spark, stored(documents=documents([(1, "a b  c"), (2, None), (3, "d\u00a0e")]))).collect()
    assert {r.doc_id: r.size for r in got} == {1: 3, 2: 0, 3: 1}
    assert choose_copies(documents([]), F.lit(1)).count() == 0
