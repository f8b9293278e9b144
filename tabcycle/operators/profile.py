"""Profiling aggregates: medians, null profiles, distinct values,
correlations and per-class histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabcycle.operators.ranking import global_rank


def exact_median(df: DataFrame, col: str):
    """Exact median of the non-NULL values (mean of the two middle ones when
    even). The values are ranked with the two-phase rank, so no task holds
    more than one range partition; only the two middle values reach the
    driver. Returns None when there is no value."""
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    n = vals.count()
    if n == 0:
        return None
    lo, hi = (n + 1) // 2, (n + 2) // 2
    ranked = global_rank(vals, ["v"], "_r")
    row = ranked.where(F.col("_r").isin(lo, hi)).agg(F.avg("v")).first()
    return row[0]


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: position, SQL type, missing count (NULL, or NaN for floats),
    and the count of rows missing anything; one aggregate pass."""
    fields = df.schema.fields

    def miss(f):
        c = F.col(f.name)
        return c.isNull() | F.isnan(c) if isinstance(f.dataType, (DoubleType, FloatType)) else c.isNull()

    any_missing = F.lit(False)
    for f in fields:
        any_missing = any_missing | miss(f)
    wide = df.agg(*[F.count_if(miss(f)).alias(f"m{i}") for i, f in enumerate(fields)], F.count_if(any_missing).alias("rwm"))
    stack = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', m{i}" for i, f in enumerate(fields)
    )
    return wide.selectExpr(f"stack({len(fields)}, {stack}) as (position, column, type, missing)", "rwm as rows_with_missing").select(
        F.col("position").cast("int"), "column", "type", F.col("missing").cast("long"), F.col("rows_with_missing").cast("long")
    )


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values (NULL included) of each column with their row counts."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column", "value")
    return long.groupBy("column", "value").agg(F.count("*").alias("rows"))


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for each pair a <= b (in ``cols`` order) over rows where both
    values are present; NULL when fewer than 2 rows or a column is constant."""
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            ok = F.col(a).isNotNull() & ~F.isnan(a) & F.col(b).isNotNull() & ~F.isnan(b)
            x, y = F.when(ok, F.col(a)), F.when(ok, F.col(b))
            p = len(pairs)
            aggs += [
                F.count(x).alias(f"n{p}"),
                F.regr_sxy(y, x).alias(f"sxy{p}"),
                F.regr_sxx(y, x).alias(f"sxx{p}"),
                F.regr_syy(y, x).alias(f"syy{p}"),
            ]
            pairs.append((a, b))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{a}', '{b}', n{p}, sxy{p}, sxx{p}, syy{p}" for p, (a, b) in enumerate(pairs))
    long = wide.selectExpr(f"stack({len(pairs)}, {stack}) as (col_a, col_b, n, sxy, sxx, syy)")
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(defined & (F.col("col_a") == F.col("col_b")), F.lit(1.0)).when(
        defined, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    )
    return long.select("col_a", "col_b", F.col("n").cast("long"), r.alias("r"))


def class_histogram(df: DataFrame, cols: Sequence[str], by: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over each class's own range, all bins listed; the
    maximum falls in the last bin, and a constant column puts every row in bin 1."""
    long = df.select(by, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(by, list(cols), "column", "x")
    long = long.where(F.col("x").isNotNull() & ~F.isnan("x"))
    rng = long.groupBy("column", by).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    b = F.when(F.col("w") > 0, F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1, F.lit(bins))).otherwise(1)
    counts = long.join(rng, ["column", by]).groupBy("column", by, b.cast("int").alias("bin")).agg(F.count("*").alias("count"))
    grid = rng.select("column", by, "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["column", by, "bin"], "left").select(
        "column",
        by,
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )
