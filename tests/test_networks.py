"""Dense networks as column expressions against the same sums in numpy."""

import numpy as np
import pytest

from tabcycle.operators.networks import score_networks

SCHEMA = "network string, classes array<string>, layers array<struct<activation string, weights array<array<double>>, bias array<double>>>"


def _forward(layers, x):
    for kind, weights, bias in layers:
        x = np.array(weights) @ x + np.array(bias)
        if kind == "relu":
            x = np.maximum(x, 0)
        elif kind == "sigmoid":
            x = 1 / (1 + np.exp(-x))
        else:
            x = np.exp(x - x.max()) / np.exp(x - x.max()).sum()
    return x


@pytest.fixture(scope="module")
def nets():
    """Made-up networks: three classes from four inputs, one output from four, two classes from five."""
    random = np.random.default_rng(3)

    def layer(kind, units, inputs):
        return kind, random.normal(size=(units, inputs)).tolist(), random.normal(size=units).tolist()

    return [
        ("kinds", ["a", "b", "c"], [layer("relu", 6, 4), layer("softmax", 3, 6)]),
        ("check", [], [layer("relu", 5, 4), layer("sigmoid", 1, 5)]),
        ("other", ["a", "b"], [layer("softmax", 2, 5)]),
    ]


def test_same_as_numpy(spark, nets):
    random = np.random.default_rng(5)
    rows = [(i, random.normal(size=4 + i % 2).tolist()) for i in range(60)]
    got = score_networks(spark.createDataFrame(rows, "id long, features array<double>"), spark.createDataFrame(nets, SCHEMA)).collect()
    assert len(got) == 30 * 2 + 30
    known, features = {n: (classes, layers) for n, classes, layers in nets}, dict(rows)
    for r in got:
        classes, layers = known[r.network]
        want = _forward(layers, np.array(features[r.id]))
        if classes:
            assert r.prediction == classes[int(want.argmax())]
            assert np.allclose([r.probabilities[c] for c in classes], want)
        else:
            assert r.prediction == ("Positive" if want[0] > 0.5 else "Negative")
            assert np.allclose([r.probabilities["Positive"], r.probabilities["Negative"]], [want[0], 1 - want[0]])


def test_odd_rows(spark, nets):
    rows = [(1, [1.0, float("nan"), 0.0, 0.0]), (2, [1.0, None, 0.0, 0.0]), (3, [1.0]), (4, None), (5, [])]
    got = score_networks(spark.createDataFrame(rows, "id long, features array<double>"), spark.createDataFrame(nets, SCHEMA)).collect()
    assert sorted((r.id, r.network) for r in got) == [(1, "check"), (1, "kinds"), (2, "check"), (2, "kinds")]
    assert all(r.prediction is None and r.probabilities is None for r in got)


def test_unknown_activation_fails(spark):
    net = spark.createDataFrame([("n", ["a"], [("cube", [[1.0]], [0.0])])], SCHEMA)
    with pytest.raises(Exception, match="unknown activation: cube"):
        score_networks(spark.createDataFrame([(1, [1.0])], "id long, features array<double>"), net).collect()
