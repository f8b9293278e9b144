"""Mix documents of several sources to target weights, in whole copies.

Each source should give a stated number of words. Its documents all get the
same expected number of copies; the whole part is certain, the fraction is
rounded by the pivotal method (Deville and Tille, 1998). Two documents with
open fractions meet. One gives the other as many words as it takes until one of
the two is settled at no copy or one. The direction is drawn so that neither
gains on average. The words of the pair stay the same, so a source misses its
target by one document at most.

Documents meet in blocks of bounded size. Each block leaves one open document,
and these meet in further blocks: a reduction tree whose depth grows with the
logarithm of the largest source. A source that holds most rows is many blocks.
All draws are hashes of document ids, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load
from tabcycle.llm.common import fresh_names, saved
from tabcycle.operators.ranking import global_rank

#: Weights of the sources in their order, repeating; words to take as a share
#: of all words; copies of one document at most.
WEIGHTS, SHARE, MOST_COPIES = (3, 1, 2), 1.5, 2
_BLOCK = 64
_OPEN = "struct<doc_id:bigint,source:string,size:bigint,words:double,share:double>"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and ``\\t \\n \\v \\f \\r``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES) -> DataFrame:
    """Words that each source holds (``source_size``) and should give (``target``).

    Sources are ordered by code point, null last, and take the weights in turn.
    No target exceeds ``most_copies`` times the source; what is above is shared
    again among the others. Each round of that is one sum over the sources.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    ranked = global_rank(sources, [F.col("source").isNull(), F.col("source")], "place")
    turn = (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")
    sources = saved(ranked.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)).drop("place"), "sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    most, capped, level = F.col("source_size") * float(most_copies), None, 0.0
    while True:
        full = F.lit(level) * F.col("weight") >= most
        n, held, weight = sources.agg(
            F.count(F.when(full, 1)), F.sum(F.when(full, most).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if n == capped or not weight:
            return sources.withColumn("target", F.least(F.lit(level) * F.col("weight"), most))
        capped, level = n if level else None, (total - held) / weight


def _draw(seed: int, *keys: Column) -> Column:
    """A number from 0 to 1 that follows from the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(2**53))


def _named(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _meet(state: Column, new: Column, seed: int) -> Column:
    """The open document of ``state`` meets ``new``: one is settled, the other stays open."""
    old = state["open"]
    up = F.least((1 - old["share"]) * old["words"], new["share"] * new["words"])
    down = F.least(old["share"] * old["words"], (1 - new["share"]) * new["words"])
    rise = _draw(seed, old["doc_id"], old["source"], old["size"], new["doc_id"], new["size"]) * (up + down) < down

    def with_share(row: Column, share: Column) -> Column:
        return _named(doc_id=row["doc_id"], source=row["source"], size=row["size"], words=row["words"], share=share)

    def after(rises: bool) -> Column:
        moved = up if rises else -down
        old_full = (1 - old["share"]) * old["words"] <= up if rises else old["share"] * old["words"] <= down
        old_end, new_end = (1, 0) if rises else (0, 1)
        return F.when(old_full, _named(
            settled=with_share(old, F.lit(float(old_end))), open=with_share(new, new["share"] - moved / new["words"])
        )).otherwise(_named(
            settled=with_share(new, F.lit(float(new_end))), open=with_share(old, old["share"] + moved / old["words"])
        ))

    met = F.element_at(F.transform(F.array(F.when(rise, after(True)).otherwise(after(False))), lambda m: _named(
        open=m["open"], settled=F.array_append(state["settled"], m["settled"])
    )), 1)
    return F.when(old.isNull(), _named(open=new, settled=state["settled"])).otherwise(met)


def _round_blocks(open_rows: DataFrame, seed: int) -> DataFrame:
    """Settle all but one document of each ``(source, block)``."""
    start = _named(open=F.lit(None).cast(_OPEN), settled=F.array().cast(f"array<{_OPEN}>"))
    row = F.struct("doc_id", "source", "size", "words", "share")
    return open_rows.groupBy("source", "block").agg(F.array_sort(F.collect_list(row)).alias("rows")).select(
        "source", "block", F.aggregate("rows", start, lambda state, new: _meet(state, new, seed)).alias("met")
    ).select("source", "block", "met.*")


def choose_copies(docs: DataFrame, size: Column, seed: int = 7, **targets) -> DataFrame:
    """Add how often the mix takes each document.

    Needs ``doc_id`` and ``source``; ``size`` gives a row's words. Adds
    ``size``, ``source_size``, ``target`` (of its source) and ``copies``, and
    replaces columns of those names. Rows with equal id, source and size are
    taken equally often. A row without words adds nothing and gets the whole
    part of its expected copies. ``targets`` are those of ``source_targets``.
    """
    sized = fresh_names(docs.withColumn("_size", size), ["size", "source_size", "target", "copies"]).withColumnRenamed("_size", "size")
    units = sized.groupBy(F.col("doc_id").cast("long").alias("doc_id"), "source", "size").agg(F.count("*").alias("rows"))
    units = saved(units, "mixed-units")
    sources = source_targets(units.select("source", (F.col("size") * F.col("rows")).alias("size")), **targets)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumns({"whole": F.floor(expected), "share": expected - F.floor(expected)})
    spread = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.ceil(F.col("source_rows") / _BLOCK))
    open_rows = (
        units.where("size > 0").join(sources.where("share > 0").select(F.col("source").alias("own"), "source_rows", "share"), F.col("source").eqNullSafe(F.col("own")))
        .select("doc_id", "source", "size", (F.col("size") * F.col("rows")).cast("double").alias("words"), "share", spread.alias("block"))
    )
    blocks = (sources.agg(F.max("source_rows")).first()[0] or 0) // _BLOCK + 1
    settled = None
    while True:
        level = saved(_round_blocks(open_rows, seed), "mixed")
        done = level.select(F.explode("settled").alias("row")).select("row.*")
        settled = done if settled is None else settled.union(done)
        left = level.where("open is not null").select("open.*", "block")
        if blocks <= 1:
            break
        open_rows = left.withColumn("block", F.floor(F.col("block") / _BLOCK))
        blocks = -(-blocks // _BLOCK)
    last = left.withColumn("share", (_draw(seed, F.col("doc_id"), F.col("source"), F.col("size")) < F.col("share")).cast("double"))
    taken = settled.union(last.drop("block")).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("share").cast("long").alias("extra")
    )
    of_source = sources.select(F.col("source").alias("_own"), "source_size", "target", "whole")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    decided = (
        units.join(taken, same, "left").join(of_source, F.col("source").eqNullSafe(F.col("_own")))
        .select(
            F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "source_size", "target",
            (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long").alias("copies"),
        )
    )
    return sized.join(decided, same).select(*[f"`{c}`" for c in sized.columns], "source_size", "target", "copies")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of each document."""
    docs = load(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return choose_copies(saved(docs, "sizes"), F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
