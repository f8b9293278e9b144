"""Audit of how far the sources of each language differ in their words.

A translate table lowers letters and blanks separators in one pass, so that
splitting at white space gives the terms. A counter per document holds how often
each term stands there. The counters of a batch add up by source before anything
is shuffled, and only terms that occur travel.

Shares of a source are smoothed and scaled to whole numbers, and two sources
differ by the sum of ``(p - q)**2 / (p + q)`` over all terms of their language.
All arithmetic is on integers, so the result doesn't depend on the order of
additions. Terms are dealt into blocks of bounded size to compare the sources,
and each block adds one number per pair of sources.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcycle.context import load
from tabcycle.llm.common import LOWER_CASE, saved, utf8

#: Letters in lower case and all bytes outside ASCII; anything else is a space.
_TERM_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in LOWER_CASE)
#: A term counts if it stands in at least so many documents of its language.
LEAST_DOCUMENTS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Terms times sources that one block holds.
_BLOCK_CELLS = 100_000


def _term_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term by language and source, one frame per batch.

    A row without a term tells that the source occurs.
    """
    for frame in frames:
        held = {}
        for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
            words = Counter(utf8(text).translate(_TERM_BYTES).split())
            occurrences, documents = held.setdefault((lang, source), (Counter(), Counter()))
            documents.update(words.keys())
            occurrences.update(words)
        for (lang, source), (occurrences, documents) in held.items():
            yield pd.DataFrame({
                "lang": lang,
                "source": source,
                "term": [None, *[t.decode() for t in occurrences]],
                "n": [0, *occurrences.values()],
                "documents": [0, *[documents[t] for t in occurrences]],
            })


def _share(count: str | Column, total: str | Column, terms: str | Column) -> Column:
    """Smoothed share of a count in billionths, rounded down, plus one."""
    scaled = (F.col(count) + 2).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    whole = F.greatest(F.col(total) + 2 * F.col(terms), F.lit(1)).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", scaled, whole)


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Of one block of terms: the summed distance of each pair of sources."""
    names, absent = sources["source"].to_numpy(), sources["absent"].to_numpy(np.int64)
    order = np.argsort(names, kind="stable")
    names, absent = names[order], absent[order]
    number = {name: i for i, name in enumerate(names)}
    code, known = pd.factorize(terms["term"])
    shares = np.repeat(absent[:, None], len(known), axis=1)
    shares[terms["source"].map(number).to_numpy(np.int64), code] = terms["p"]
    out = []
    for i in range(len(names) - 1):
        p, q = shares[i], shares[i + 1 :]
        values = ((p - q) ** 2 // (p + q)).sum(axis=1)
        out.append(pd.DataFrame({"lang": sources["lang"].iloc[0], "a": names[i], "b": names[i + 1 :], "value": values}))
    return pd.concat(out) if out else pd.DataFrame(columns=["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others, and through which terms.

    Needs ``text``, ``lang`` and ``source``; a null counts as empty text, and all
    other columns are ignored. Terms are runs of letters and characters outside
    ASCII; only A to Z are lower-cased. Part ``pair`` has each other source of the
    language with its distance. Part ``term`` has the terms that the source uses
    more than its language does, by their part in that distance, up to
    ``top_terms``. Rank 1 has the highest value, ties in the order of the UTF-8
    bytes. Repeated rows count as often as they stand there. A source without any
    kept term takes part like others; an empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInPandas(_term_counts, "lang string, source string, term string, n long, documents long")
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    kept = counted.select(
        "lang", "source", "term", "n",
        F.sum("n").over(term).alias("lang_n"),
        F.sum("documents").over(term).alias("lang_documents"),
        (F.min("source").over(term) == F.col("source")).alias("heads"),  # one row of each term
    )
    kept = saved(kept.where(F.col("term").isNull() | (F.col("lang_documents") >= least_documents)).drop("lang_documents"), "source-terms")

    lang = Window.partitionBy("lang")
    totals = kept.groupBy("lang", "source").agg(
        F.sum("n").alias("total"), F.count_if(F.col("heads") & F.col("term").isNotNull()).alias("headed")
    )
    totals = totals.select("lang", "source", "total", F.sum("total").over(lang).alias("lang_total"), F.sum("headed").over(lang).alias("terms"))
    totals = saved(totals.withColumn("zero", F.lit(0)).withColumn("absent", _share("zero", "total", "terms")).drop("zero"), "source-totals")
    shares = kept.where("term is not null").join(totals, ["lang", "source"]).select(
        "lang", "source", "term", "n", _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q")
    )

    marking = shares.where("n > 0 and p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marking = marking.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

    cells = totals.groupBy("lang").agg((F.max("terms") * F.count("*")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    blocks = 1 + int(cells) // _BLOCK_CELLS
    dealt = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    present = totals.select("lang", "source", "absent", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"))
    pairs = dealt.groupBy("lang", "block").cogroup(present.groupBy("lang", "block")).applyInPandas(
        _pair_sums, "lang string, a string, b string, value long"
    )
    pairs = pairs.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = pairs.select("lang", "value", both.alias("s")).select("lang", "s.source", F.lit("pair").alias("part"), "s.item", "value")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(marking)


def audited_sources(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of all sources in the table ``documents``."""
    return source_divergence(load(spark, root, "documents"))


AUDITED_SOURCES_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), w AS (
  SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d
), v AS (
  SELECT lang, term, count(*) AS c FROM w GROUP BY ALL HAVING count(DISTINCT row) >= 10
), g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS c FROM w GROUP BY ALL),
full_ AS (
  SELECT g.lang, g.source, v.term, coalesce(c.c, 0) AS c, v.c AS lc
  FROM g JOIN v USING (lang) LEFT JOIN c ON c.lang = g.lang AND c.source = g.source AND c.term = v.term
), s AS (
  SELECT *, 1 + (1000000000::HUGEINT * (c + 2)) // (sum(c) OVER a + 2 * count(*) OVER a)::HUGEINT AS p,
    1 + (1000000000::HUGEINT * (lc + 2)) // (sum(lc) OVER a + 2 * count(*) OVER a)::HUGEINT AS q
  FROM full_ WINDOW a AS (PARTITION BY lang, source)
), pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
    (SELECT coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) FROM s x JOIN s y ON x.lang = y.lang AND x.term = y.term
     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
), terms AS (
  SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value FROM s WHERE c > 0 AND p > q
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
  FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms)
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10
"""
