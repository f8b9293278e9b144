"""Feature encoding and reproducible dataset splits."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.functions.scalar import md5_bucket, seeded_hash
from tabcycle.operators.ranking import global_rank, rank_within


def hash_split(df: DataFrame, key: str, weights=(80, 10, 10), names=("train", "val", "test")) -> DataFrame:
    """Stable split by md5 bucket of the key text: a row never changes side
    as the table grows."""
    b = md5_bucket(key, 100)
    cut1, cut2 = weights[0], weights[0] + weights[1]
    return df.withColumn(
        "split", F.when(b < cut1, names[0]).when(b < cut2, names[1]).otherwise(names[2])
    )


def holdout_split(df: DataFrame, key: str, test_size: float, seed: int) -> DataFrame:
    """Exactly ``ceil(test_size * n)`` rows in ``test``, chosen by a seeded
    hash of the key: the same for the same keys, seed and n, whatever the
    partitioning or input order."""
    n = df.count()
    t = math.ceil(test_size * n)
    ranked = global_rank(df, [seeded_hash(seed, key), F.col(key)], "_r")
    return ranked.select(
        *[c for c in df.columns], F.when(F.col("_r") <= t, "test").otherwise("train").alias("split")
    )


def class_quotas(counts: dict, test_size: float) -> dict:
    """Test rows per class: floor of the proportional share, then the largest
    remainders (ties to the smaller class) until ``ceil(test_size * n)``."""
    n = sum(counts.values())
    t = math.ceil(test_size * n)
    base = {c: (t * k) // n for c, k in counts.items()}
    left = t - sum(base.values())
    order = sorted(counts, key=lambda c: (-((t * counts[c]) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str, key: str, test_size: float, seed: int) -> DataFrame:
    """Per-class exact quotas; inside a class the test rows are those with the
    lowest seeded hash. Only the per-class counts reach the driver."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if not counts:
        return df.withColumn("split", F.lit(None).cast("string"))
    quotas = class_quotas(counts, test_size)
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    ranked = rank_within(df, [label], [seeded_hash(seed, key), F.col(key)], "_r")
    return ranked.select(
        *df.columns,
        F.when(F.col("_r") <= F.element_at(quota, F.col(label)), "test").otherwise("train").alias("split"),
    )


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per-class weight ``n / (classes * n_class)``; weights sum to n."""
    per = df.groupBy(label).agg(F.count("*").alias("rows"))
    tot = per.agg(F.sum("rows").alias("n"), F.count("*").alias("k"))
    return per.crossJoin(tot).select(
        label, "rows", (F.col("n") / (F.col("k") * F.col("rows"))).alias("weight")
    )


def standardize_fit(df: DataFrame, cols: Sequence[str]) -> dict:
    """Mean and population deviation per column (deviation 0 becomes 1)."""
    row = df.agg(
        *[F.avg(c).alias(f"{c}__m") for c in cols], *[F.stddev_pop(c).alias(f"{c}__s") for c in cols]
    ).first()
    out = {}
    for c in cols:
        s = row[f"{c}__s"]
        out[c] = (row[f"{c}__m"], 1.0 if not s else s)
    return out


def standardize_apply(df: DataFrame, params: dict, names: dict | None = None) -> DataFrame:
    names = names or {c: c for c in params}
    out = df
    for c, (m, s) in params.items():
        out = out.withColumn(names[c], (F.col(c) - F.lit(m)) / F.lit(s))
    return out


def dummy_levels(df: DataFrame, cols: Sequence[str]) -> dict:
    """Distinct non-NULL levels per column, sorted by code point (Python's
    ``sorted`` on str is code-point order). Level lists are small."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column", "value"
    )
    rows = long.where(F.col("value").isNotNull()).distinct().collect()
    out = {c: [] for c in cols}
    for r in rows:
        out[r["column"]].append(r["value"])
    return {c: sorted(v) for c, v in out.items()}


def indicator(c: str, level: str) -> Column:
    return F.col(c).eqNullSafe(F.lit(level)).cast("int")
