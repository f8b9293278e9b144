"""Evaluation of (label, prediction) tables, grouped by any key columns.

Everything is an aggregate over a confusion table with one row per
(group, label, prediction) cell, so the row data is scanned once and only
the cells are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _clean(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())


def confusion_cells(df: DataFrame, by: Sequence[str], label="label", prediction="prediction") -> DataFrame:
    """Counts per (group, label, prediction) for the cells that occur."""
    return _clean(df, label, prediction).groupBy(*by, label, prediction).agg(F.count("*").alias("rows"))


def class_stats(cells: DataFrame, by: Sequence[str], label="label", prediction="prediction") -> DataFrame:
    """Per group and class: tp, fp, fn and support, for every class seen among
    the group's labels or predictions."""
    as_label = cells.groupBy(*by, F.col(label).alias("cls")).agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col(label) == F.col(prediction), F.col("rows")).otherwise(0)).alias("tp"),
    )
    as_pred = cells.groupBy(*by, F.col(prediction).alias("cls")).agg(F.sum("rows").alias("predicted"))
    return (
        as_label.join(as_pred, [*by, "cls"], "full")
        .select(
            *by,
            "cls",
            F.coalesce("support", F.lit(0)).alias("support"),
            F.coalesce("tp", F.lit(0)).alias("tp"),
            F.coalesce("predicted", F.lit(0)).alias("predicted"),
        )
        .withColumn("fp", F.col("predicted") - F.col("tp"))
        .withColumn("fn", F.col("support") - F.col("tp"))
    )


def _safe(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_summary(df: DataFrame, by: Sequence[str], positive=1.0, label="label", prediction="prediction") -> DataFrame:
    """n, accuracy, macro F-score over the group's classes and the F-score of ``positive``."""
    cells = confusion_cells(df, by, label, prediction)
    stats = class_stats(cells, by, label, prediction).withColumn(
        "f1", _safe(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    )
    per = stats.groupBy(*by).agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("correct"),
        F.avg("f1").alias("f1_macro"),
        F.coalesce(F.max(F.when(F.col("cls") == F.lit(positive), F.col("f1"))), F.lit(0.0)).alias("f1_binary"),
    )
    return per.select(
        *by,
        F.col("n").cast("long"),
        (F.col("correct") / F.col("n")).alias("accuracy"),
        "f1_macro",
        "f1_binary",
    )


def confusion_matrix(df: DataFrame, by: Sequence[str], label="label", prediction="prediction") -> DataFrame:
    """Every (label, prediction) pair of each group's classes, zero cells included."""
    cells = confusion_cells(df, by, label, prediction)
    classes = (
        cells.select(*by, F.col(label).alias("c"))
        .unionByName(cells.select(*by, F.col(prediction).alias("c")))
        .distinct()
    )
    grid = classes.alias("a").join(classes.alias("b"), list(by)).select(
        *by, F.col("a.c").alias(label), F.col("b.c").alias(prediction)
    )
    return grid.join(cells, [*by, label, prediction], "left").select(
        *by, label, prediction, F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def classification_report(df: DataFrame, by: Sequence[str], label="label", prediction="prediction") -> DataFrame:
    """Per class precision, recall, F-score and support, then accuracy, macro
    and weighted average rows."""
    cells = confusion_cells(df, by, label, prediction)
    stats = class_stats(cells, by, label, prediction).select(
        *by,
        F.regexp_replace(F.col("cls").cast("string"), r"\.0$", "").alias("row"),
        _safe(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _safe(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        _safe(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
        F.col("support").cast("long"),
        F.col("tp"),
    )
    totals = stats.groupBy(*by).agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = F.col("correct") / F.col("n")
    extra = totals.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.lit("accuracy").alias("row"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1")),
                F.struct(
                    F.lit("macro avg").alias("row"),
                    F.col("mp").alias("precision"),
                    F.col("mr").alias("recall"),
                    F.col("mf").alias("f1"),
                ),
                F.struct(
                    F.lit("weighted avg").alias("row"),
                    (F.col("wp") / F.col("n")).alias("precision"),
                    (F.col("wr") / F.col("n")).alias("recall"),
                    (F.col("wf") / F.col("n")).alias("f1"),
                ),
            )
        ),
        F.col("n").cast("long").alias("support"),
    )
    return stats.drop("tp").unionByName(extra)


def regression_metrics(df: DataFrame, by: Sequence[str], label="label", prediction="prediction") -> DataFrame:
    """n, RMSE, MAE and R squared; with a constant label R squared is 1 for a
    perfect fit and 0 otherwise."""
    e = F.col(prediction) - F.col(label)
    agg = _clean(df, label, prediction).groupBy(*by).agg(
        F.count("*").cast("long").alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(label).alias("var"),
    )
    r2 = (
        F.when(F.col("var") > 0, 1 - F.col("mse") / F.col("var"))
        .when(F.col("mse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return agg.select(*by, "n", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))
