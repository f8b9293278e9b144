"""Work off the backlog of raw encounters against a clean table that stays between runs.

The store holds the raw rows, the clean table, the quarantined rows and a line for
every finished batch. Batches are taken in ascending order, many in one step, and
each step ends with one commit. A stopped run therefore goes on after the last
whole step, with the same counts as if it had never stopped.

A step appends its clean rows and counts which earlier ones they replace. The
replaced rows go when the backlog is done, in one rewrite instead of one per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcycle.context import load, workspace
from tabcycle.plans.encounters import BATCH_SIZE, clean_batch, tag_all
from tabcycle.sources.versioned import VersionedTables

RAW, WAITING, CLEAN, QUARANTINE, BATCHES = "encounters_raw", "encounters_waiting", "encounters_clean", "encounters_quarantine", "encounters_batches"
BATCH_COUNTS = "batch_id long, tagged long, cleaned long, quarantined long, replaced long, clean_total long"
#: Batches cleaned in one step and one commit.
STEP = 1000


def land_encounters(store: VersionedTables, rows: DataFrame) -> None:
    """Add raw rows. Those without a batch, or with a finished one, wait for a new batch."""
    done = store.read(BATCHES).agg(F.max("batch_id")).first()[0]
    tagged = F.col("batch_id").isNotNull() & (F.lit(True) if done is None else F.col("batch_id") > done)
    waiting = rows.where(~F.coalesce(tagged, F.lit(False))).withColumn("batch_id", F.lit(None).cast("long"))
    store.commit(append=[store.stage(RAW, rows.where(tagged)), store.stage(WAITING, waiting)])


def tag_waiting(store: VersionedTables, size: int = BATCH_SIZE) -> None:
    """Tag waiting rows in batches of ``size`` above all earlier ones and move them to the raw table."""
    waiting = store.read(WAITING)
    if waiting.isEmpty():
        return
    top = store.read(RAW).groupBy().agg(F.max("batch_id").alias("top")).first().top or 0
    tagged = tag_all(waiting, size).withColumn("batch_id", F.col("batch_id") + top)
    store.commit(append=[store.stage(RAW, tagged)], replace=[store.stage(WAITING, waiting.limit(0))])


def batch_counts(rows: DataFrame, clean: DataFrame, stored: DataFrame, total: int) -> DataFrame:
    """Counts of each batch of a step, given the clean rows stored before and how many of them live.

    A batch replaces the rows that the last batch before it left under the same id.
    """
    keys = clean.where("encounter_id is not null").select("encounter_id", "batch_id")
    earlier = stored.select("encounter_id", "batch_id").join(keys.select("encounter_id").distinct(), "encounter_id", "left_semi")
    held = keys.withColumn("new", F.lit(True)).unionByName(earlier.withColumn("new", F.lit(False)))
    held = held.groupBy("encounter_id", "batch_id", "new").agg(F.count("*").alias("n"))
    before = F.lag("n").over(Window.partitionBy("encounter_id").orderBy("batch_id"))
    replaced = held.withColumn("replaced", before).where("new").groupBy("batch_id").agg(F.sum("replaced").alias("replaced"))
    counts = rows.groupBy("batch_id").agg(F.count("*").alias("tagged"))
    counts = counts.join(clean.groupBy("batch_id").agg(F.count("*").alias("cleaned")), "batch_id", "left").join(replaced, "batch_id", "left")
    counts = counts.na.fill(0, ["cleaned", "replaced"])
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)  # as many rows as a step has batches
    return counts.select(
        "batch_id", "tagged", "cleaned", (F.col("tagged") - F.col("cleaned")).alias("quarantined"), "replaced",
        (F.lit(total) + F.sum(F.col("cleaned") - F.col("replaced")).over(upto)).alias("clean_total"),
    )


def clean_step(store: VersionedTables, step: int = STEP) -> bool:
    """Clean and commit the next ``step`` batches; false if none is left."""
    last = store.read(BATCHES).agg(F.max("batch_id").alias("batch"), F.max_by("clean_total", "batch_id").alias("total")).first()
    raw = store.read(RAW)
    todo = raw if last.batch is None else raw.where(F.col("batch_id") > last.batch)
    until = todo.select("batch_id").distinct().orderBy("batch_id").limit(step).agg(F.max("batch_id")).first()[0]
    if until is None:
        return False
    rows = todo.where(F.col("batch_id") <= until)
    clean, quarantined = clean_batch(rows)
    clean, quarantined = store.stage(CLEAN, clean), store.stage(QUARANTINE, quarantined)
    counts = batch_counts(rows, clean.data, store.read(CLEAN), last.total or 0)
    store.commit(append=[clean, quarantined, store.stage(BATCHES, counts)])
    return True


def drop_replaced(store: VersionedTables) -> None:
    """Leave only the rows of the last batch under each id in the clean table."""
    clean = store.read(CLEAN)
    total = store.read(BATCHES).agg(F.max_by("clean_total", "batch_id")).first()[0] or 0
    if clean.count() == total:
        return
    latest = clean.groupBy("encounter_id").agg(F.max("batch_id").alias("batch_id"))
    kept = clean.join(latest, ["encounter_id", "batch_id"], "left_semi").unionByName(clean.where("encounter_id is null"))
    store.commit(replace=[store.stage(CLEAN, kept)])


def encounters_backlog(spark: SparkSession, root: str, folder: str | None = None, size: int = BATCH_SIZE, step: int = STEP) -> DataFrame:
    """Tag, clean and upsert all waiting encounters; one row of counts per finished batch.

    ``folder`` keeps the state. A new one starts with the rows of ``encounters_raw``;
    a later run goes on from there, with whatever ``land_encounters`` added.
    """
    store = VersionedTables(spark, folder or workspace(spark, "encounters_backlog"))
    if RAW not in store:
        clean, quarantined = clean_batch(load(spark, root, "encounters_raw").limit(0))
        empty = {CLEAN: clean, QUARANTINE: quarantined, BATCHES: spark.createDataFrame([], BATCH_COUNTS)}
        store.commit(append=[store.stage(name, rows) for name, rows in empty.items() if name not in store])
        land_encounters(store, load(spark, root, "encounters_raw"))
    tag_waiting(store, size)
    while clean_step(store, step):
        pass
    drop_replaced(store)
    return store.read(BATCHES)
