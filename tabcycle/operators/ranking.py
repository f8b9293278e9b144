"""Global order at scale: a two-phase rank that never runs in one task.

``row_number()`` over an unpartitioned window pulls every row into a single
task. Here rows are range-partitioned on the order key, sorted inside each
partition and numbered locally; the per-partition counts (one number per
partition) are turned into running offsets on the driver, and each row's
global rank is its partition's offset plus its local position. The staged
data is checkpointed to the shared folder so that the counts and the
positions come from the same partition assignment even when a task is lost
and recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.context import checkpoint_root, shuffle_partitions

_PART = "_rk_part"
_POS = "_rk_pos"


def global_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row in ``order``.

    ``order`` should be a total order (end it with a unique key) so that the
    rank is a function of the data alone.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or shuffle_partitions(spark)
    staged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = {r[0]: r[1] for r in staged.groupBy(_PART).count().collect()}
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        return staged.withColumn(rank_col, F.lit(None).cast("long")).drop(_PART, _POS)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PART) + 1)
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return staged.withColumn(rank_col, offset + local + 1).drop(_PART, _POS)


def rank_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str = "rank",
) -> DataFrame:
    """1-based rank inside each group, computed with the global two-phase rank.

    Groups are contiguous in the global order, so a row's rank in its group
    is its global rank minus the group's first global rank plus one. A hot
    group is spread over many range partitions instead of one task.
    """
    ranked = global_rank(df, [*groups, *order], "_rk_global")
    starts = ranked.groupBy(*groups).agg(F.min("_rk_global").alias("_rk_start"))
    return (
        ranked.join(starts, [ranked[g].eqNullSafe(starts[g]) for g in groups])
        .select(ranked["*"], "_rk_start")
        .withColumn(rank_col, F.col("_rk_global") - F.col("_rk_start") + 1)
        .drop("_rk_global", "_rk_start")
    )
