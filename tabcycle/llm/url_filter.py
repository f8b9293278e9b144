"""Judge URLs by a list of hosts and paths that may be very long.

Every listed entry is a canonical URL prefix: a host, then a path. It covers
the host with all its subdomains and every path that starts with its own. So a
URL asks for few exact keys: each parent domain with each path prefix as long
as some listed path. A blocked Bloom filter of the list answers most of these
at once. It has a bounded size and goes to all executors. What passes meets the
list in a hash join, which removes false positives. The longest entry decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load
from tabcycle.llm.common import fresh_names

#: Host, path and verdict of the default list.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Verdict on URLs that no entry covers.
UNLISTED = "allow"
#: Words of 64 bits in a block; listed keys for each block; blocks at most (16 MB).
_WORDS, _KEYS, _BLOCKS = 8, 40, 1 << 18
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    text = F.coalesce(url.cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(text, _PARTS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, _PARTS, 2)


def _block(key: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), blocks)


def _bit(key: Column, word: int) -> Column:
    """The one bit that a key sets in a word of its block."""
    place = F.shiftrightunsigned(F.xxhash64(key, F.lit(1)), 8 * word).bitwiseAND(F.lit(63))
    return F.element_at(F.array(*[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)]), (place + 1).cast("int"))


def bloom_filter(listed: DataFrame) -> DataFrame:
    """One row: the filter's words as ``bits``, its ``blocks``, and the ``lengths`` of listed paths.

    ``listed`` has ``key`` and ``path``. Long lists share a bounded number of
    blocks; more false positives then reach the join, never fewer hits.
    """
    shape = listed.agg(
        F.least(F.greatest(F.ceil(F.count("*") / _KEYS), F.lit(1)), F.lit(_BLOCKS)).alias("blocks"),
        F.collect_set(F.length("path")).alias("lengths"),
    )
    words = F.array(*[_bit(F.col("key"), w) for w in range(_WORDS)])
    filled = (
        listed.crossJoin(F.broadcast(shape)).select(_block(F.col("key"), F.col("blocks")).alias("block"), F.posexplode(words).alias("word", "bit"))
        .groupBy("block", "word").agg(F.bit_or("bit").alias("bits"))
        .agg(F.map_from_entries(F.collect_list(F.struct((F.col("block") * _WORDS + F.col("word")).alias("at"), "bits"))).alias("filled"))
    )
    last = F.col("blocks") * _WORDS - 1
    bits = F.when(F.size("filled") > 0, F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.coalesce(F.element_at("filled", i), F.lit(0).cast("long"))))
    return shape.crossJoin(filled).select("blocks", "lengths", bits.alias("bits"))


def _candidates(host: Column, path: Column, lengths: Column) -> Column:
    """Each parent domain with each path prefix of a listed length."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = F.filter(lengths, lambda n: n <= F.length(path))
    return F.flatten(F.transform(hosts, lambda h: F.transform(fits, lambda n: F.concat(h, F.substring(path, F.lit(1), n)))))


def judge_urls(pages: DataFrame, listed: DataFrame, unlisted: str = UNLISTED) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``listed`` has ``host``, ``path`` and ``verdict``, each entry of which
    covers its host, all subdomains and all paths that start with its path. The
    longest entry wins; of equal ones with different verdicts, ``block``. A URL
    outside the list gets ``unlisted`` and a null rule. Null URLs and those
    without ``://`` have no host. Columns with the names of results are
    replaced; others pass through, repeated rows included.
    """
    host, path = host_and_path(F.col("url"))
    pages = fresh_names(pages, ["host", "path", "rule", "verdict"]).withColumns({"host": host, "path": path})
    listed = listed.select(F.concat("host", "path").alias("key"), "path", "verdict").where("key is not null")
    entries = listed.groupBy("key").agg(F.max(F.col("verdict") == "block").alias("blocked"))
    asked = pages.select("host", "path").where("host != ''").distinct().crossJoin(F.broadcast(bloom_filter(listed.select("key", "path").distinct())))

    def may_be_listed(key: Column) -> Column:
        first = _block(key, F.col("blocks")) * _WORDS + 1
        set_ = F.lit(True)
        for w in range(_WORDS):
            set_ &= F.element_at("bits", (first + w).cast("int")).bitwiseAND(_bit(key, w)) != 0
        return set_

    possible = asked.select("host", "path", F.explode(F.filter(_candidates(F.col("host"), F.col("path"), F.col("lengths")), may_be_listed)).alias("key"))
    decided = (
        possible.join(entries, "key").groupBy(F.col("host").alias("_host"), F.col("path").alias("_path"))
        .agg(F.max(F.struct(F.length("key").alias("length"), "key", "blocked")).alias("best"))
    )
    return pages.join(decided, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left").select(
        *[f"`{c}`" for c in pages.columns],
        F.col("best.key").alias("rule"),
        F.when(F.col("best").isNull(), unlisted).when(F.col("best.blocked"), "block").otherwise("allow").alias("verdict"),
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page by the default list."""
    listed = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(load(spark, root, "pages").select("page_id", "url"), listed).drop("url")
