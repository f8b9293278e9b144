"""Distributed model fitting, and model bundles on storage.

Labels are coded through a saved class list (any label values, including
negative or sparse ones), so probabilities can always be keyed by label
rather than by vector position. A bundle is a saved forest plus a one-row
metadata table (classes, feature order, metrics, sizes).
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.operators.forest import Forest, fit_forest


def class_list(df: DataFrame, label: str) -> list:
    """Sorted distinct label values (a short list)."""
    return sorted(r[0] for r in df.select(label).where(F.col(label).isNotNull()).distinct().collect())


def label_index(label: str, classes: Sequence) -> Column:
    """Position of the label in ``classes`` as a double (MLlib's label type)."""
    m = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    return F.element_at(m, F.col(label))


def assemble(features: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep")


def fit_classifier(
    train: DataFrame, features: Sequence[str], label: str, trees: int, depth: int | None = None, seed: int = 42, weight: str | None = None
) -> tuple[Forest, list]:
    """Fit a random forest; the class list is returned for decoding."""
    classes = class_list(train, label)
    coded = train.withColumn("label_idx", label_index(label, classes))
    return fit_forest(coded, features, "label_idx", len(classes), trees=trees, depth=depth, seed=seed, weight=weight), classes


def decode(scored: DataFrame, classes: Sequence, prob_col: str = "probability") -> DataFrame:
    """Predicted label, label-keyed probability map and confidence.

    The vector covers positions 0..k-1 of the class list, so the map is
    keyed by label; a label absent in training never appears.
    """
    arr = F.array(*[F.lit(c) for c in classes])
    probs = vector_to_array(prob_col)
    k = len(classes)
    probs = F.slice(probs, 1, k) if k else probs
    return (
        scored.withColumn("_p", probs)
        .withColumn("probabilities", F.map_from_arrays(arr, F.col("_p")))
        .withColumn("confidence", F.array_max("_p"))
        .withColumn("prediction_label", F.element_at(arr, F.col("prediction").cast("int") + 1))
        .drop("_p")
    )


def training_levels(train: DataFrame, categorical: Sequence[str]) -> dict:
    """Every level that the training rows hold in each column, rare ones included.

    Bootstrap samples repeat rows, so a tree can split on a level that few
    rows hold. The model keeps one name per level, on the driver too.
    """
    long = train.select(*[F.col(c).cast("string").alias(c) for c in categorical]).unpivot([], list(categorical), "column", "value")
    rows = (
        long.where(F.col("value").isNotNull())
        .distinct()
        .collect()
    )
    out = {c: [] for c in categorical}
    for r in rows:
        out[r["column"]].append(r["value"])
    return {c: sorted(v) for c, v in out.items()}


def svm_rbf_features(d: int, gamma: float, n_components: int = 256, seed: int = 42):
    """Random Fourier features approximating an RBF kernel (Rahimi and Recht,
    2007): z(x) = sqrt(2/D) cos(Wx + b), W ~ N(0, 2 gamma), b ~ U(0, 2 pi).
    The projection is D x d numbers, independent of the data size."""
    import numpy as np

    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(n_components, d))
    b = rng.uniform(0.0, 2.0 * math.pi, size=n_components)
    return w.tolist(), b.tolist()


def rff_array(cols: Sequence[str], w, b) -> Column:
    """The random Fourier feature map as one array expression: a loop over
    the rows of the literal projection, so generated code stays small."""
    scale = math.sqrt(2.0 / len(b))
    x = F.array(*[F.col(c).cast("double") for c in cols])
    rows = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in w])
    shifts = F.array(*[F.lit(float(v)) for v in b])
    return F.transform(
        rows,
        lambda row, j: F.lit(scale)
        * F.cos(F.aggregate(F.zip_with(row, x, lambda a, c: a * c), F.lit(0.0), lambda s, v: s + v) + F.element_at(shifts, j + 1)),
    )


def poly_columns(cols: Sequence[str], degree: int = 3, prefix="poly") -> list[Column]:
    """All monomials of the columns up to ``degree`` (explicit polynomial kernel map)."""
    import itertools

    out = []
    for deg in range(1, degree + 1):
        for combo in itertools.combinations_with_replacement(range(len(cols)), deg):
            term = F.lit(1.0)
            for i in combo:
                term = term * F.col(cols[i])
            out.append(term.alias(f"{prefix}{'_'.join(map(str, combo))}"))
    return out


def one_vs_rest_svm(C: float, n: int, max_iter: int = 100) -> OneVsRest:
    """Multiclass linear SVM; regParam ~ 1 / (C n) maps the soft-margin C."""
    svc = LinearSVC(labelCol="label", featuresCol="features", regParam=1.0 / (C * max(n, 1)), maxIter=max_iter)
    return OneVsRest(classifier=svc, labelCol="label_idx", featuresCol="features", rawPredictionCol="rawPrediction")


def margins_to_probabilities(scored: DataFrame, k: int, raw_col: str = "rawPrediction") -> DataFrame:
    """Softmax over one-vs-rest margins: a probability per class summing to 1."""
    m = vector_to_array(raw_col)
    mx = F.array_max(m)
    e = F.transform(m, lambda x: F.exp(x - mx))
    s = F.aggregate(e, F.lit(0.0), lambda a, x: a + x)
    return scored.withColumn("probability_arr", F.transform(e, lambda x: x / s))


def platt_calibrator(max_iter: int = 100) -> LogisticRegression:
    """Multinomial logistic regression on margins (Platt scaling, 1999)."""
    return LogisticRegression(labelCol="label_idx", featuresCol="margins", maxIter=max_iter, family="multinomial")


def save_bundle(spark: SparkSession, model: Forest, path: str, meta: dict) -> None:
    """Save the fitted forest and its metadata (classes, feature order,
    metrics, split sizes) side by side."""
    model.save(path + "/model")
    spark.createDataFrame([(json.dumps(meta, default=str),)], "meta string").write.mode("overwrite").json(path + "/meta")


def load_bundle(spark: SparkSession, path: str) -> tuple[Forest, dict]:
    meta = json.loads(spark.read.json(path + "/meta").first()["meta"])
    return Forest.load(spark, path + "/model"), meta
