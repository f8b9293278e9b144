"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the terms that toxic examples use clearly more
often than clean ones. Terms are words and their first letters, so that
inflected forms meet. Letters that begin one in a hundred words of a text or
more are a term of their own: an insult now and then in a long text is not the
same as one in each paragraph. The examples form an inverted index in blocks; each term
keeps the highest weight that any example of a block gives it. The sum of these
bounds the cosines in the block, so a query opens only the blocks that can still
hold a nearer example. The result is exact. Texts are searched many at a time:
each block is one small matrix product over the texts that open it.

The nearest examples vote with their cosine. Each counts for as many labelled
rows as it stands for, and the base rate has one vote too, which makes the
share of toxic votes a probability. The neighbours' ids are kept as evidence.

Labels are read from a bounded number of examples (``EXAMPLES`` of each class),
so the index has a bounded size and goes to all executors. Every term that marks
these toxic examples is in it. Document frequencies are counted over all documents.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load
from tabcycle.llm.common import fresh_names, give_back_memory, schema_with, words

#: Labelled documents of each class in the index.
EXAMPLES = 4000
NEIGHBOURS = 24
#: Score from which a text counts as toxic.
THRESHOLD = 0.3
#: Evidence (G statistic) that a term marks toxic texts.
_EVIDENCE = 18.0
_PREFIXES = (4, 5)
#: A beginning is dense in a text if at least one in so many words has it.
_DENSE = 100
_BLOCK, _CACHED = 64, 100_000
#: Texts searched at once, and by how much a bound may lie under a cosine through rounding.
_TOGETHER, _SLACK = 256, 1e-8
_PUNCTUATION = string.punctuation.encode()


def terms_of(word: bytes) -> list[bytes]:
    """A word without outer punctuation, and its beginnings, marked by a star."""
    word = word.strip(_PUNCTUATION)
    return [word, *[word[:n] + b"*" for n in _PREFIXES if len(word) >= n]] if word else []


def _dense(term: bytes) -> bytes:
    """The term that says that a beginning is dense in its text."""
    return term + b"*"


class _Vocabulary(dict):
    """Numbers of the known terms of each word; remembers words it has met."""

    def __init__(self, terms: list[bytes]):
        super().__init__()
        self.number = {t: i for i, t in enumerate(terms)}
        self.dense = {i: self.number[_dense(t)] for t, i in self.number.items() if t.endswith(b"*") and _dense(t) in self.number}

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) > _CACHED:
            self.clear()
        self[word] = found = tuple(self.number[t] for t in terms_of(word) if t in self.number)
        return found

    def counts(self, text: str | None) -> Counter:
        """How often each known term stands in a text."""
        all_words = words(text, lower=True)
        found = Counter(i for known in map(self.__getitem__, all_words) if known for i in known)
        found.update({self.dense[i]: n for i, n in found.items() if i in self.dense and n * _DENSE >= len(all_words)})
        return found


class NearestExamples:
    """Block-max inverted index over the TF-IDF vectors of labelled examples."""

    def __init__(self, terms: list[bytes], idf: np.ndarray, ids: np.ndarray, toxic: np.ndarray, weights: np.ndarray, counts: list[dict[int, int]], base: float):
        self.vocabulary, self.idf, self.base = _Vocabulary(terms), idf, base
        vectors = [self._vector(c) for c in counts]
        order = sorted(range(len(vectors)), key=lambda i: vectors[i][0].tolist())  # like examples share blocks
        self.ids, self.toxic, self.weights = ids[order], toxic[order], weights[order]
        self.vectors = [vectors[i] for i in order]

    def _vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        term = np.array(sorted(counts), np.int64)
        value = np.array([1 + math.log(counts[t]) for t in term.tolist()]) * self.idf[term]
        return term, value / (np.sqrt((value * value).sum()) or 1.0)

    @cached_property
    def blocks(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per block its terms, and for each of them the weight in every example; built where it is searched."""
        out = []
        for i in range(0, len(self.vectors), _BLOCK):
            part = self.vectors[i : i + _BLOCK]
            own = np.unique(np.concatenate([term for term, _ in part]))
            lists = np.zeros((len(own), len(part)))
            for j, (term, value) in enumerate(part):
                lists[np.searchsorted(own, term), j] = value
            out.append((own, lists))
        return out

    @cached_property
    def most(self) -> np.ndarray:
        """Highest weight of each term in each block."""
        most = np.zeros((len(self.idf), len(self.blocks)))
        for b, (own, lists) in enumerate(self.blocks):
            most[own, b] = lists.max(axis=1)
        return most

    def nearest(self, queries: list[dict[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest examples of each query, the nearest first; ties by row.

        Where fewer examples have a term in common with it, the rest has cosine 0.
        """
        k = min(k, len(self.ids))
        asked = np.zeros((len(queries), len(self.idf)))
        for i, counts in enumerate(queries):
            term, value = self._vector(counts)
            asked[i, term] = value
        bounds = asked @ self.most
        rows, cosines, least = np.zeros((len(queries), k), np.int64), np.zeros((len(queries), k)), np.zeros(len(queries))
        for b in np.argsort(-bounds.sum(axis=0), kind="stable").tolist():
            open_ = np.flatnonzero((bounds[:, b] > 0) & (bounds[:, b] >= least - _SLACK))
            if not len(open_):
                continue
            own, lists = self.blocks[b]
            here = np.broadcast_to(b * _BLOCK + np.arange(lists.shape[1]), (len(open_), lists.shape[1]))
            all_rows = np.concatenate([rows[open_], here], axis=1)
            found = np.concatenate([cosines[open_], asked[np.ix_(open_, own)] @ lists], axis=1)
            best = np.argpartition(_rank(all_rows, found), k - 1, axis=1)[:, :k]
            rows[open_], cosines[open_] = np.take_along_axis(all_rows, best, 1), np.take_along_axis(found, best, 1)
            least[open_] = cosines[open_].min(axis=1)
        order = np.argsort(_rank(rows, cosines), axis=1, kind="stable")
        return np.take_along_axis(rows, order, 1), np.take_along_axis(cosines, order, 1)

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[int]]]:
        """Probability that each text is toxic, and the ids of its nearest examples."""
        rows, cosines = self.nearest([self.vocabulary.counts(t) for t in texts], NEIGHBOURS)
        votes = cosines * self.weights[rows]
        scores = ((votes * self.toxic[rows]).sum(axis=1) + self.base) / (votes.sum(axis=1) + 1)
        return scores, [self.ids[r[c > 0][:3]].tolist() for r, c in zip(rows, cosines)]


def _rank(rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Sort key: the highest cosine first, equal ones (to nine digits) by row."""
    return rows * 1e-13 - cosines.round(9)


def _examples(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """A bounded number of labelled documents of each class, in the order of a hash, and the size of each class."""
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    picked = [labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES) for y in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id"), sizes


def _term_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and clean texts each term stands, by batch."""
    for frame in frames:
        counts = [Counter(), Counter()]
        for text, toxic in zip(frame["text"], frame["toxic"]):
            all_words, found = words(text, lower=True), Counter()
            for word, n in Counter(all_words).items():
                for term in terms_of(word):
                    found[term] += n
            counts[toxic].update(found.keys())
            counts[toxic].update(_dense(t) for t, n in found.items() if t.endswith(b"*") and n * _DENSE >= len(all_words))
        terms = list(counts[1])  # a term that no toxic text has can't mark one
        rest = [t for t in counts[0] if t not in counts[1]]
        yield pd.DataFrame({"term": terms + rest, "toxic": [counts[1][t] for t in terms + rest], "clean": [counts[0][t] for t in terms + rest]})


def fit(docs: DataFrame, labels: DataFrame) -> NearestExamples:
    """Index of the labelled documents. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1)."""
    examples, sizes = _examples(docs, labels)
    examples = examples.persist()
    held = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    n_clean, n_toxic = (float(held.get(y, 0)) for y in (0, 1))
    base = sizes.get(1, 0) / max(1, sum(sizes.values()))
    counted = examples.select("text", "toxic").mapInPandas(_term_counts, "term binary, toxic long, clean long")
    counted = counted.groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")).where("a > 1")

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    both, share = F.col("a") + F.col("b"), n_toxic / max(1.0, n_toxic + n_clean)
    evidence = 2 * (part(F.col("a"), both * max(share, 1e-9)) + part(F.col("b"), both * max(1 - share, 1e-9)))
    marks = counted.where(F.col("a") > both * share).withColumn("evidence", evidence).where(F.col("evidence") > _EVIDENCE)
    terms = [bytes(r.term) for r in marks.orderBy(F.desc("evidence"), "term").collect()] if n_clean and n_toxic else []
    known = set(terms)
    terms += sorted({t[:-1] for t in terms if t.endswith(b"**")} - known)  # what a dense beginning is counted from

    def frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, found, rows = _Vocabulary(terms), np.zeros(len(terms) + 1, np.int64), 0
        for frame in frames:
            for text in frame["text"]:
                found[list(vocabulary.counts(text))] += 1
                rows += 1
        found[-1] = rows
        yield pd.DataFrame({"term": np.flatnonzero(found), "n": found[found > 0]})

    counts = docs.select("text").mapInPandas(frequencies, "term int, n long").groupBy("term").agg(F.sum("n")).collect()
    df = np.ones(len(terms) + 1)
    for term, n in counts:
        df[term] = n

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _Vocabulary(terms)
        for frame in frames:
            counts = [vocabulary.counts(t) for t in frame["text"]]
            yield frame[["doc_id", "toxic"]].assign(terms=[list(c) for c in counts], counts=[list(c.values()) for c in counts])

    rows = examples.mapInPandas(vectors, "doc_id long, toxic int, terms array<int>, counts array<int>").where("size(terms) > 0").orderBy("doc_id").collect()
    examples.unpersist()
    stands_for = {y: sizes.get(y, 0) / max(1, held.get(y, 0)) for y in (0, 1)}
    smallest = min((w for w in stands_for.values() if w), default=1.0)
    return NearestExamples(
        terms, np.log1p(df[-1] / df[:-1]), np.array([r.doc_id for r in rows], np.int64), np.array([float(r.toxic) for r in rows]),
        np.array([stands_for[r.toxic] / smallest for r in rows]), [dict(zip(r.terms, r.counts)) for r in rows], base,
    )


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (0 or 1) and ``evidence`` to each document.

    ``labels`` are the rows to learn from. ``evidence`` has the ids of up to
    three nearest examples. A text without any marking term, such as a null or
    empty one, gets the base rate of the labels. Without labels of both classes
    that is every text. Columns with the names of results are replaced.
    """
    docs = fresh_names(docs, ["score", "predicted", "evidence"])
    index = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for i in range(0, len(whole), _TOGETHER):
                frame = whole.iloc[i : i + _TOGETHER]
                scores, evidence = index.value.score(frame["text"].tolist())
                yield frame.assign(score=scores, predicted=(scores >= THRESHOLD).astype(np.int32), evidence=evidence)
        give_back_memory()

    return docs.mapInPandas(run, schema_with(docs, "score double, predicted int, evidence array<long>"))


def held_out():
    """Documents whose labels are kept for testing: one in four, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    labels = load(spark, root, "labels").where(~held_out())
    return score_toxicity(docs, labels).select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")
