"""Cleaning and validation operators: typing, bounds, deduplication, rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.functions.scalar import missing


def non_integral(c: Column | str) -> Column:
    """True for a non-NULL, non-NaN value with a fractional part."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (c != F.floor(c))


def quarantine_groups(
    df: DataFrame, group: str, integral_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split off whole groups (batches) that hold a fractional value in any of
    ``integral_cols``. Returns ``(kept_rows, quarantined_groups)``.

    The bad-group list is an aggregate with map-side combining; the anti join
    is left to adaptive execution, which broadcasts it only when it is small.
    """
    flag = F.lit(False)
    for c in integral_cols:
        flag = flag | non_integral(c)
    bad = df.where(flag).select(group).distinct()
    return df.join(bad, group, "left_anti"), bad


def cast_integral(df: DataFrame, cols: Iterable[str], to: str) -> DataFrame:
    """Cast integral doubles to an integer type (NaN becomes NULL)."""
    out = df
    for c in cols:
        out = out.withColumn(c, F.when(~F.isnan(c), F.col(c)).try_cast(to))
    return out


def dedup_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the lowest ``order_col`` per business key.

    NULL keys compare equal. The winner per key is found by an aggregate
    (partial aggregation absorbs hot keys), then joined back on the unique
    ``order_col``, so no key group ever has to fit in one task.
    """
    winners = df.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    return df.join(winners.select(order_col), order_col, "left_semi")


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with NULL (or NaN for doubles) in any listed column."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in subset:
        cond = cond & (~missing(c) if types[c] in ("double", "float") else F.col(c).isNotNull())
    return df.where(cond)


@dataclass(frozen=True)
class Rule:
    """One validation rule: ``broken`` is a boolean column, ``reject`` its severity."""

    name: str
    broken: Column
    reject: bool = True


def broken_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows breaking at least one rule, with the sorted names of the broken
    rules in ``violations``; ``rejected`` tells whether any of them rejects."""
    names = F.array_compact(
        F.array(*[F.when(F.coalesce(r.broken, F.lit(False)), F.lit(r.name)) for r in rules])
    )
    reject_names = [r.name for r in rules if r.reject]
    return (
        df.withColumn("violations", F.array_sort(names))
        .where(F.size("violations") > 0)
        .withColumn(
            "rejected",
            F.exists("violations", lambda v: v.isin(reject_names)) if reject_names else F.lit(False),
        )
    )


def validate_rows(df: DataFrame, key: str, rules: Sequence[Rule]) -> DataFrame:
    """Key, broken rules and verdict of each row breaking at least one rule."""
    return broken_rows(df, rules).select(key, "violations", "rejected")


def rule_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows breaking each rule, in one aggregate; rules nobody breaks count 0."""
    agg = df.agg(
        *[F.count_if(F.coalesce(r.broken, F.lit(False))).alias(f"r{i}") for i, r in enumerate(rules)]
    )
    stack = ", ".join(
        f"'{r.name}', '{'reject' if r.reject else 'warn'}', r{i}" for i, r in enumerate(rules)
    )
    return agg.selectExpr(f"stack({len(rules)}, {stack}) as (rule, severity, rows)")


def add_ratios(
    df: DataFrame, ratios: Mapping[str, tuple[str, str, bool]], limit: float
) -> DataFrame:
    """Add ``name = num / den`` for each ratio, NULL for a zero or missing
    denominator (and a non-positive one when the flag is set), and NULL when
    the magnitude exceeds ``limit``."""
    out = df
    for name, (num, den, positive_only) in ratios.items():
        d = F.col(den)
        ok = d.isNotNull() & ~F.isnan(d) & ((d > 0) if positive_only else (d != 0))
        r = F.when(ok, F.col(num) / d)
        out = out.withColumn(name, F.when(F.abs(r) <= limit, r))
    return out


def not_in_history(rows: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key``, a hash of other columns, is not in ``history``.

    Hashes are much larger than the compressed columns behind them, so Spark
    would take a long history for one small enough to broadcast. Both sides
    are sorted instead, and no hash reaches the driver.
    """
    return rows.join(history.select(key).hint("merge"), key, "left_anti")
