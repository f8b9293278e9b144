"""Compare what served models are asked with the clean data that they train on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load
from tabcycle.functions.scalar import parse_number
from tabcycle.operators.gates import category_shift, mean_shift
from tabcycle.plans import encounters, listings, penguins, terrain

#: Numeric and categorical features to watch, by the start of the model's name.
WATCHED = {
    "price-regressor": (["bed", "house_size"], ["city"]),
    "species-": (["bill_length_mm", "flipper_length_mm"], ["island"]),
    "readmission-forest": (["time_in_hospital", "number_inpatient"], []),
    "cover-classifier": (["elevation", "aspect"], []),
}
#: Shift from which a feature counts as drifted.
NUMERIC_LIMIT, CATEGORICAL_LIMIT = 0.20, 0.30


def finite_number(text: Column) -> Column:
    """Decimal text as a number; null for anything else, infinities included."""
    value = parse_number(text)
    return F.when(F.abs(value) < float("inf"), value)


def input_drift(log: DataFrame, training: DataFrame, prefix: str, numeric: list[str], categorical: list[str]) -> DataFrame:
    """One row per feature: values used on both sides, their shift, and whether it is over the limit.

    Served values come from the inputs of predictions without an error. Missing
    values are left out, and so is text that isn't a number where one is expected.
    """
    served = log.where(F.col("error_type").isNull() & F.col("model_name").startswith(prefix))
    given = {c: F.try_element_at("inputs", F.lit(c)) for c in (*numeric, *categorical)}
    served = served.select(F.lit(1).alias("side"), *[finite_number(given[c]).alias(c) for c in numeric], *[given[c].alias(c) for c in categorical])
    known = [F.col(c).cast("double").alias(c) for c in numeric]
    known = [F.when(~F.isnan(k), k).alias(c) for k, c in zip(known, numeric)]
    both = served.unionByName(training.select(F.lit(0).alias("side"), *known, *[F.col(c).cast("string").alias(c) for c in categorical]))
    shifts = mean_shift(both, numeric, "side", 1)
    if categorical:
        shifts = shifts.unionByName(category_shift(both, categorical, "side", 1))
    counts = both.groupBy("side").agg(*[F.count(c).alias(c) for c in (*numeric, *categorical)]).unpivot("side", [*numeric, *categorical], "feature", "n")
    counts = counts.groupBy("feature").agg(F.sum(F.when(F.col("side") == 1, F.col("n"))).alias("served_rows"), F.sum(F.when(F.col("side") == 0, F.col("n"))).alias("train_rows"))
    kinds = both.sparkSession.createDataFrame([(c, "numeric") for c in numeric] + [(c, "categorical") for c in categorical], "feature string, kind string")
    limit = F.when(F.col("kind") == "numeric", NUMERIC_LIMIT).otherwise(CATEGORICAL_LIMIT)
    rows = kinds.join(counts, "feature", "left").join(shifts.select(F.col("column").alias("feature"), "shift"), "feature", "left")
    return rows.select(
        F.lit(prefix).alias("model_prefix"), "feature", "kind",
        F.coalesce("served_rows", F.lit(0)).cast("long").alias("served_rows"), F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
        "shift", F.coalesce(F.col("shift") >= limit, F.lit(False)).alias("drifted"),
    )


def monitor_input_drift(spark: SparkSession, root: str) -> DataFrame:
    """Input drift of every served model family."""
    log = load(spark, root, "prediction_log")
    raw = load(spark, root, "terrain_raw")
    training = {
        "price-regressor": listings.clean_table(spark, root),
        "species-": penguins.clean_table(spark, root),
        "readmission-forest": encounters.clean_table(spark, root),
        "cover-classifier": terrain.preprocess(raw.where(~terrain.parse_rejects(raw)), load(spark, root, "wilderness_areas"))[0],
    }
    parts = [input_drift(log, training[prefix], prefix, *features) for prefix, features in WATCHED.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
