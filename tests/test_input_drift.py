"""Drift of served inputs on a made-up log and training table."""

from tabcycle.plans.input_drift import input_drift


def test_shift_of_each_feature(spark):
    inputs = [{"x": " 3 ", "c": "a"}, {"x": "5e0", "c": "b"}, {"x": "Infinity", "c": None}, {"x": "NaN"}, {"x": "5d", "c": "a"}]
    log = [("m-1", i, None) for i in inputs] + [("m-1", {"x": "900"}, "model_error"), ("other", {"x": "900"}, None)]
    log = spark.createDataFrame(log, "model_name string, inputs map<string,string>, error_type string")
    training = spark.createDataFrame([(2.0, "a", None), (2.0, "a", None), (float("nan"), None, None)], "x double, c string, y double")
    got = {r.feature: tuple(r)[2:] for r in input_drift(log, training, "m-", ["x", "y"], ["c"]).collect()}
    assert abs(got["x"][3] - 1) < 1e-5 and abs(got["c"][3] - 1 / 3) < 1e-9
    assert [got[f][:3] + got[f][4:] for f in "xcy"] == [("numeric", 2, 2, True), ("categorical", 3, 2, True), ("numeric", 0, 0, False)]
    assert got["y"][3] is None
