"""The housing market in figures: the whole market, each state and each city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.operators.ranking import rank_within
from tabcycle.plans.listings import CLEAN_LISTINGS_SQL, clean_table

PLACE = ["level", "state", "city"]
MEDIANS = {"median_price": "price", "median_per_sqft": "price_per_sqft", "median_per_acre": "price_per_acre"}


def listings_market_report(spark: SparkSession, root: str) -> DataFrame:
    """Listings, sales, exact medians and the newest batch's price level per place.

    Values are ranked across range partitions, so the whole market's medians
    need no task that holds them all.
    """
    clean = clean_table(spark, root)
    newest = F.col("batch_id") == F.lit(clean.agg(F.max("batch_id")).first()[0])
    none = F.lit(None).cast("string")
    levels = [("all", none, none), ("state", F.col("state"), none), ("city", F.col("state"), F.col("city"))]
    placed = clean.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("level"), s.alias("state"), c.alias("city")) for n, s, c in levels])).alias("place"),
        "status", *[F.col(c).cast("double").alias(name) for name, c in MEDIANS.items()],
        F.when(newest, F.col("price_per_sqft")).cast("double").alias("new"), F.when(~newest, F.col("price_per_sqft")).cast("double").alias("old"),
    ).select("place.*", "*").drop("place")
    counts = placed.groupBy(*PLACE).agg(F.count("*").alias("listings"), F.count_if(F.col("status") == "sold").alias("sold"))
    values = placed.unpivot(PLACE, [*MEDIANS, "new", "old"], "figure", "value").where("value is not null")
    ranked = rank_within(values, [*PLACE, "figure"], ["value"])
    # the middle value, or the middle two, by their distance from both ends
    sizes = values.groupBy(*PLACE, "figure").agg(F.count("*").alias("n")).select(*[F.col(c).alias(f"_{c}") for c in [*PLACE, "figure"]], "n")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*PLACE, "figure"]]
    middle = ranked.join(sizes, same).where(F.abs(2 * F.col("rank") - F.col("n") - 1) <= 1)
    medians = middle.groupBy(*[F.col(c).alias(f"_{c}") for c in PLACE]).pivot("figure", [*MEDIANS, "new", "old"]).agg(F.avg("value"))
    return counts.join(medians, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE], "left").select(
        *PLACE, "listings", "sold", *MEDIANS, (F.col("new") / F.when(F.col("old") != 0, F.col("old")) - 1).alias("price_change")
    )


LISTINGS_MARKET_REPORT_SQL = CLEAN_LISTINGS_SQL + """,
p AS (
  SELECT 'all' AS level, NULL AS state, NULL AS city, * EXCLUDE (state, city) FROM clean
  UNION ALL SELECT 'state', state, NULL, * EXCLUDE (state, city) FROM clean
  UNION ALL SELECT 'city', state, city, * EXCLUDE (state, city) FROM clean
), t AS (SELECT max(batch_id) AS newest FROM clean)
SELECT level, state, city, count(*) AS listings, count(*) FILTER (WHERE status = 'sold') AS sold,
  median(CAST(price AS DOUBLE)) AS median_price, median(CAST(price_per_sqft AS DOUBLE)) AS median_per_sqft,
  median(CAST(price_per_acre AS DOUBLE)) AS median_per_acre,
  median(CAST(price_per_sqft AS DOUBLE)) FILTER (WHERE batch_id = newest)
    / nullif(median(CAST(price_per_sqft AS DOUBLE)) FILTER (WHERE batch_id < newest), 0) - 1 AS price_change
FROM p CROSS JOIN t GROUP BY level, state, city
"""
