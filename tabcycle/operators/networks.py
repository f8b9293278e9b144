"""Dense networks trained elsewhere, applied to feature arrays as column expressions.

A network is a row: ``network`` (its name), ``classes`` (names of its outputs in
order, empty for a single output) and ``layers``, each with an ``activation``,
one list of ``weights`` per unit and a ``bias`` per unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _softmax(values: Column) -> Column:
    powers = F.transform(values, lambda x: F.exp(x - F.array_max(values)))
    return F.transform(powers, lambda x: x / _total(powers))


def _activated(kind: Column, values: Column) -> Column:
    return (
        F.when(kind == "relu", F.transform(values, lambda x: F.greatest(x, F.lit(0.0))))
        .when(kind == "sigmoid", F.transform(values, lambda x: 1 / (1 + F.exp(-x))))
        .when(kind == "softmax", _softmax(values))
        .otherwise(F.raise_error(F.concat(F.lit("unknown activation: "), F.coalesce(kind, F.lit("null")))).cast("array<double>"))
    )


def network_outputs(layers: Column, features: Column) -> Column:
    """Outputs of the last layer for an array of doubles."""

    def layer(values: Column, own: Column) -> Column:
        sums = F.transform(own["weights"], lambda unit: _total(F.zip_with(unit, values, lambda w, x: w * x)))
        return _activated(own["activation"], F.zip_with(sums, own["bias"], lambda s, b: s + b))

    return F.aggregate(layers, features, layer)


def score_networks(rows: DataFrame, networks: DataFrame, key: str = "id", features: str = "features") -> DataFrame:
    """Apply to each row every network that takes as many inputs as its array holds.

    Returns ``key``, ``network``, ``prediction`` and ``probabilities``. With
    several outputs the prediction is the class of the first highest one. A
    single output gives ``Positive`` above 0.5, else ``Negative``. A row with a
    missing (null or NaN) feature has no prediction and no probabilities. A row
    whose length fits no network is not returned.
    """
    sized = networks.select("network", "classes", "layers", F.size(F.col("layers")[0]["weights"][0]).alias("_inputs"))
    values = F.col(features).cast("array<double>")
    complete = ~F.exists("_values", lambda x: x.isNull() | F.isnan(x))
    scored = (
        rows.select(key, values.alias("_values"))
        .join(sized, F.size("_values") == F.col("_inputs"))
        .withColumn("_out", F.when(complete, network_outputs(F.col("layers"), F.col("_values"))))
    )
    first = F.col("_out")[0]
    single = F.size("classes") == 0
    best = F.element_at("classes", F.array_position("_out", F.array_max("_out")).cast("int"))
    both = F.create_map(F.lit("Positive"), first, F.lit("Negative"), 1 - first)
    return scored.select(
        key,
        "network",
        F.when(F.col("_out").isNull(), F.lit(None)).when(single, F.when(first > 0.5, "Positive").otherwise("Negative")).otherwise(best).alias("prediction"),
        F.when(F.col("_out").isNull(), F.lit(None)).when(single, both).otherwise(F.map_from_arrays("classes", "_out")).alias("probabilities"),
    )
