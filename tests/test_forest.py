"""Random forests: rules they must find, however many rows a task may hold."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabcycle.operators import forest
from tabcycle.operators.forest import Forest, Growth, fit_forest


@pytest.fixture(scope="module")
def rows(spark):
    """Class 2 above 60, else by whether ``b`` is odd; the price depends on the city and ``a``."""
    a, b = F.col("id") % 97, F.floor(F.col("id") / 97) % 10
    cities = F.array(*[F.lit(c) for c in ("ulm", "bonn", "kiel", "jena")])
    city = F.element_at(cities, (F.col("id") % 4 + 1).cast("int"))
    return spark.range(6000).select(
        "id", a.alias("a"), b.alias("b"), city.alias("city"), F.when(a > 60, 2).otherwise(b % 2).alias("y"),
        (F.when(city == "kiel", 900_000).otherwise(100_000) + 1000 * a).cast("double").alias("price"),
    ).checkpoint()


@pytest.mark.parametrize("task_rows", [500, 500_000])
def test_classes_need_deep_trees(spark, rows, tmp_path, task_rows):
    train, test = rows.where("id % 5 > 0"), rows.where("id % 5 = 0")
    fitted = fit_forest(train, ["a", "b"], "y", 3, trees=20, task_rows=task_rows)
    assert all((len(t.feature) > 1) == (task_rows == 500) for t in fitted.tops)
    fitted.save(str(tmp_path / "forest"))
    scored = Forest.load(spark, str(tmp_path / "forest")).transform(test).withColumn("p", vector_to_array("probability")).collect()
    assert sorted(r.id for r in scored) == list(range(0, 6000, 5))
    assert sum(r.prediction == r.y for r in scored) > 0.98 * len(scored)
    assert all(math.isclose(sum(r.p), 1.0) and max(r.p) == r.p[int(r.prediction)] for r in scored)


@pytest.mark.parametrize("task_rows", [1000, 500_000])
def test_prices_by_level(spark, rows, task_rows):
    levels = {"city": ["bonn", "jena", "kiel", "ulm"]}
    fitted = fit_forest(rows, ["a"], "price", levels=levels, trees=20, depth=12, min_leaf=5, share=0.7, task_rows=task_rows)
    scored = fitted.transform(rows)
    assert scored.agg(F.max(F.abs(F.col("prediction") - F.col("price")))).first()[0] < 150_000
    assert scored.agg(F.avg(F.abs(F.col("prediction") - F.col("price")))).first()[0] < 20_000
    unseen = fitted.transform(rows.limit(50).withColumn("city", F.lit("unseen"))).agg(F.max("prediction")).first()[0]
    assert unseen < 500_000


def test_equal_rows_end_as_one_leaf(spark):
    same = spark.range(3000).select("id", F.lit(1.0).alias("a"), (F.col("id") % 4 == 0).cast("int").alias("y"))
    scored = fit_forest(same, ["a"], "y", 2, trees=10, task_rows=100).transform(same.limit(5)).collect()
    assert all(abs(r.probability[1] - 0.25) < 0.05 for r in scored)


def test_a_forest_stays_off_the_driver(spark):
    """Labels without a rule give trees about as many nodes as rows; the driver holds one node a tree."""
    noise = spark.range(20_000).select(F.rand(1).alias("a"), F.rand(2).alias("b"), (F.rand(3) > 0.5).cast("int").alias("y"))
    fitted = fit_forest(noise, ["a", "b"], "y", 2, trees=8)
    assert [len(t.feature) for t in fitted.tops] == [1] * 8
    assert fitted.parts.agg(F.min(F.length("feature"))).first()[0] > 2 * 4000


def test_rows_travel_to_groups_of_trees(spark, rows):
    trees = 8 * spark.sparkContext.defaultParallelism
    fitted = fit_forest(rows.limit(1000), ["a", "b"], "y", 3, trees=trees)
    groups = fitted._groups()
    assert len(groups) <= trees / 2
    assert sorted(t for g in groups for t in g) == list(range(trees))


def test_nodes_grown_in_batches_part_all_rows(monkeypatch):
    monkeypatch.setattr(forest, "_CACHED_ROWS", 200)
    rng, codes = np.random.default_rng(3), np.stack(np.divmod(np.arange(10_000), 100), 1).astype(np.uint8)
    label = ((codes[:, 0] // 7 + codes[:, 1] // 9) % 3).astype(np.int16)
    tree = Growth(3, 2, 2, 100, 2, 1.0, 1, None).grow(codes, label, np.ones(10_000), np.ones(10_000, np.uint8), 0, rng)
    assert (tree.value[tree.leaf_of(codes, 2)].argmax(axis=1) == label).all()
    assert (np.bincount(tree.left[tree.feature >= 0]) <= 1).all()


def test_a_few_far_prices_need_no_passes_over_all_rows(spark):
    """A split that parts only the far prices leaves nearly all rows together, level after level."""
    prices = spark.range(600_000).select((F.col("id") % 50).alias("a"), F.when(F.col("id") % 50_000 == 0, 1e9).otherwise(F.col("id") % 50).alias("price"))
    fitted = fit_forest(prices, ["a"], "price", trees=2, depth=3, min_leaf=5, share=0.5)
    assert [len(t.feature) for t in fitted.tops] == [1, 1]


def test_trees_are_dealt_evenly_to_tasks(spark, rows):
    """No task grows several times as many trees as another."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    fitted = fit_forest(rows.limit(1000), ["a", "b"], "y", 3, trees=2 * tasks)
    sizes = fitted.parts.groupBy(F.spark_partition_id()).count().collect()
    assert [r["count"] for r in sizes] == [2] * tasks
