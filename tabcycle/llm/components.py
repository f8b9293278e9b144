"""Connected components of a link table by star contraction.

Each round runs two steps (Kiveris and others, "Connected components in
MapReduce and beyond", 2014). First every node links its larger neighbours to
the smallest node it sees, then its smaller ones. Rounds end when each
component is a star around its smallest node. Nodes and links stay in shuffled
tables; the caller collects nothing but a count and a checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcycle.llm.common import saved


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("root"))


def _round(links: DataFrame) -> DataFrame:
    """``links`` go from the larger node ``a`` to the smaller ``b``."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = _smallest(both).select("a", F.least("a", "root").alias("root"))
    larger = both.where("b > a").join(roots, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    larger = larger.distinct()
    roots = _smallest(larger)
    smaller = larger.join(roots, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return smaller.union(roots).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has two integer columns; order, repeats and self-links do not
    matter. Returns ``node`` and ``component_id`` for each node with a link to
    another one. Links with a null end are ignored.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns)
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a != b).alias("real")).where("real")
    now, before = saved(now.select("a", "b").distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
            )
        now, before = saved(_round(now), "links"), state
