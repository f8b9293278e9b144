"""Log-probabilities of texts under a log-bilinear neural language model.

The model (Mnih and Hinton, 2007) predicts a vector from those of the last
words and compares it with the vectors of what may follow. It is trained with
noise-contrastive estimation (Mnih and Teh, 2012): tell real successors from
random ones, without summing over all of them. What it predicts is the class of
the next word: a very frequent word alone, or a group of words that stand in
like company or end alike. Within a class, words follow their counts. So one
matrix product and one sum over the classes give each token's normalised
probability over the whole vocabulary.

Counts cover all training documents, in a table of any size. The most frequent
words go to all executors; the other tokens meet their counts in a join. The
neural part learns from all training documents too. In each epoch, every task
goes on from the shared parameters with its own documents, and the results are
averaged; a word's vector counts by how often the task met the word.
"""

from __future__ import annotations

import copy
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load
from tabcycle.llm.common import parts_for, saved, slices, words

#: Words sent to all executors, and their longest length in bytes.
FREQUENT, LONGEST = 100_000, 40
#: Classes of one word each; groups of frequent words; groups of all others, by their last byte.
SINGLES, GROUPS, ENDINGS = 128, 64, 64
#: Words looked back at, numbers in a word's vector, noise classes per token.
CONTEXT, SIZE, NOISE = 3, 24, 12
EPOCHS, RATE = 2, 0.15
#: Noise classes drawn for all tokens of a training step, and tokens whose class scores stay in a core's cache.
SHARED, CACHED = 128, 512
#: Characters that a task learns from at least, and words whose numbers are added up together.
TASK_CHARS, CHUNK = 4_000_000, 512
#: The token that ends each text; no word is empty.
END = b""
_PSEUDO = 0.1
_SMALL = ("places", "targets", "bias")
_CHARS, _COUNTED = 1_000_000, 300_000


def _ending(word: bytes) -> int:
    return (word[-1] if word else 0) % ENDINGS


def _counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Task body: word counts, sent on whenever the table gets large."""
    counts: Counter = Counter()
    for frame in frames:
        for text in frame["text"]:
            counts.update(words(text, lower=True))
            if len(counts) > _COUNTED:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        counts[END] += len(frame)
    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def _sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


def _summed(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each key's rows."""
    bits = len(keys).bit_length()
    both = np.sort(keys << bits | np.arange(len(keys)))  # numbers sort much faster than their places
    keys, rows = both >> bits, rows.take(both & ((1 << bits) - 1), axis=0)
    heads = np.flatnonzero(np.diff(keys, prepend=-1))
    size = np.diff(heads, append=len(keys))
    sums, many = rows.take(heads, axis=0), size > 1
    if many.any():  # most keys have one row, which needs no adding up
        sums[many] = np.add.reduceat(rows[np.repeat(many, size)], size[many].cumsum() - size[many])
    return keys[heads], sums


class _Numbers(dict):
    """Numbers of frequent words; any other word gets that of its ending."""

    def __missing__(self, word: bytes) -> int:
        return self.others + _ending(word)


class LogBilinear:
    """The neural part: scores of the classes that may follow some words."""

    def __init__(self, frequent: list[bytes], counts: np.ndarray, ending_counts: np.ndarray, seed: int = 1):
        self.frequent, self.random = frequent, np.random.default_rng(seed)
        self.inputs = len(frequent) + ENDINGS + 1  # the last one stands before a text
        self.singles = min(SINGLES, len(frequent))
        self.classes = np.concatenate([np.arange(len(frequent)).clip(max=self.singles), self.singles + GROUPS + np.arange(ENDINGS)])
        self.counts = np.concatenate([counts, ending_counts]).astype(float)
        self.total = self.singles + GROUPS + ENDINGS

    def numbers(self) -> _Numbers:
        numbers = _Numbers({w: i for i, w in enumerate(self.frequent)})
        numbers.others = len(self.frequent)
        return numbers

    def contexts(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens, and for each the words before it, the nearest first."""
        start = np.full(CONTEXT, self.inputs - 1)
        line = np.concatenate([x for t in texts for x in (start, t)]) if texts else start
        real = np.concatenate([np.zeros(0, bool), *[x for t in texts for x in (start < 0, np.ones(len(t), bool))]])
        at = np.flatnonzero(real)
        return line[at], np.stack([line[at - j - 1] for j in range(CONTEXT)], 1) if len(at) else np.empty((0, CONTEXT), int)

    def neighbours(self, tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Cells of a table to count in: a row for each word without its own class, a column for each class word before or after it."""
        cells, width = [], 2 * self.singles
        for j in range(2):
            seen = (tokens >= self.singles) & (tokens < len(self.frequent)) & (before[:, j] < self.singles)
            cells.append((tokens[seen] - self.singles) * width + before[seen, j])
            seen = (before[:, j] >= self.singles) & (before[:, j] < len(self.frequent)) & (tokens < self.singles)
            cells.append((before[seen, j] - self.singles) * width + self.singles + tokens[seen])
        return np.concatenate(cells)

    def group(self, tokens: np.ndarray, before: np.ndarray) -> None:
        """Put frequent words that follow like words into one class."""
        cells, shape = self.neighbours(tokens, before), (len(self.frequent) - self.singles, 2 * self.singles)
        if len(cells):
            self.classes = self.grouped(np.sqrt(np.bincount(cells, minlength=shape[0] * shape[1]).reshape(shape)).astype(np.float32))

    def grouped(self, profile: np.ndarray) -> np.ndarray:
        """Classes after spherical k-means over the roots of the neighbour counts."""
        classes = self.classes.copy()
        size = np.linalg.norm(profile, axis=1)
        known = np.flatnonzero(size > 0)
        if not len(known):
            return classes
        profile /= np.maximum(size, 1e-9)[:, None]
        centres = profile[known[np.linspace(0, min(len(known), 20 * GROUPS) - 1, GROUPS).astype(int)]]
        for _ in range(8):
            best = (profile @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            for i in range(0, len(profile), 4096):
                own = slice(i, i + 4096)
                sums += ((best[own, None] == np.arange(GROUPS)) * size[own, None]).T.astype(np.float32) @ profile[own]
            centres = np.where(sums.any(axis=1)[:, None], sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None], centres)
        classes[self.singles : len(self.frequent)] = self.singles
        classes[self.singles + known] = self.singles + best[known]
        return classes

    def start(self) -> None:
        """Parameters before the first step, and the sums of squares that Adagrad keeps for them."""
        mass = np.bincount(self.classes, self.counts + _PSEUDO, self.total) + _PSEUDO
        self.noise = mass / mass.sum()
        self.words = self.random.normal(0, 0.1, (self.inputs, SIZE)).astype(np.float32)
        self.places = np.full((CONTEXT, SIZE), 1 / CONTEXT, np.float32)
        self.targets = self.random.normal(0, 0.1, (self.total, SIZE)).astype(np.float32)
        self.bias = np.log(self.noise).astype(np.float32)
        self.sums = {k: np.full(getattr(self, k).shape, 1e-2, np.float32) for k in ("words", *_SMALL)}

    def train(self, tokens: np.ndarray, before: np.ndarray) -> None:
        """Learn from tokens that fit into memory."""
        self.start()
        for _ in range(EPOCHS):
            self.learn(tokens, before)

    def learn(self, tokens: np.ndarray, before: np.ndarray) -> None:
        """One epoch of noise-contrastive estimation with Adagrad steps."""

        def step(name: str, gradient: np.ndarray, rows=slice(None)) -> None:
            sums = self.sums[name][rows] + gradient * gradient
            self.sums[name][rows] = sums
            getattr(self, name)[rows] += RATE * gradient / np.sqrt(sums)

        cumulative, offset = np.cumsum(self.noise), np.log(NOISE * self.noise).astype(np.float32)
        order = self.random.permutation(len(tokens))
        for i in range(0, len(order), 2048):
            own = order[i : i + 2048]
            at, real = before[own], self.classes[tokens[own]]
            context = self.words.take(at, axis=0)
            guess = np.einsum("ijk,jk->ik", context, self.places)
            # all tokens of a step share its noise: evenly spaced draws, so that frequent classes come as often as they should
            drawn = np.searchsorted(cumulative, (np.arange(SHARED) + self.random.random()) / SHARED).clip(max=self.total - 1)
            false, times = np.unique(drawn, return_counts=True)
            score = guess @ self.targets[false].T
            score += self.bias[false] - offset[false]
            taken = _sigmoid(score) * (times * (-NOISE / SHARED)).astype(np.float32)
            target = self.targets.take(real, axis=0)
            missed = _sigmoid(offset[real] - self.bias[real] - np.einsum("ij,ij->i", guess, target))
            back = taken @ self.targets[false] + missed[:, None] * target
            pulled, bias = np.zeros_like(self.targets), np.bincount(real, missed, self.total).astype(np.float32)
            classes, sums = _summed(real, guess * missed[:, None])
            pulled[classes] = sums
            pulled[false] += taken.T @ guess
            bias[false] += taken.sum(axis=0)
            moved = (back[:, None, :] * self.places).reshape(-1, SIZE)
            step("targets", pulled / 32)
            step("bias", bias / 32)
            step("places", np.einsum("ijk,ik->jk", context, back) / 512)
            met, sums = _summed(at.ravel(), moved)
            step("words", sums, met)

    def small(self) -> list[np.ndarray]:
        """All parameters but the words' vectors, and their sums of squares."""
        return [x for k in _SMALL for x in (getattr(self, k), self.sums[k])]

    def prepare(self) -> None:
        """Log10 probability of each number within its class. Each ending also holds words never counted."""
        self.bias[np.bincount(self.classes, minlength=self.total) == 0] = -1e9  # no word, no share
        mass = np.bincount(self.classes, self.counts + _PSEUDO, self.total)
        self.within = (np.log10(self.counts + _PSEUDO) - np.log10(mass[self.classes])).astype(np.float64)
        self.within[len(self.frequent) :] = 0.0

    def log10(self, tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Normalised log-probability of each token; for other than frequent words, that of their ending."""
        out = np.empty(len(tokens))
        for i in range(0, len(tokens), CACHED):
            own = slice(i, i + CACHED)
            guess = np.einsum("ijk,jk->ik", self.words.take(before[own], axis=0), self.places)
            scores = self.targets @ guess.T  # a row for each class, so that sums over them are fast
            scores += self.bias[:, None]
            scores -= scores.max(axis=0)
            real = scores[self.classes[tokens[own]], np.arange(len(guess))].astype(np.float64)
            np.exp(scores, out=scores)
            out[own] = (real - np.log(scores.sum(axis=0))) / np.log(10) + self.within[tokens[own]]
        return out


def count_words(docs: DataFrame) -> DataFrame:
    """How often each lower-cased word stands in the texts; the empty word ends each text."""
    return docs.select("text").mapInPandas(_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ending_of(word: Column) -> Column:
    last = F.conv(F.hex(F.substring(word, F.length(word), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(last, F.lit(0)) % ENDINGS


def _numbered(model: LogBilinear, frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of some texts at a time, and the words before them."""
    numbers = model.numbers()
    for frame in frames:
        for part in slices(frame, "text", _CHARS):
            yield model.contexts([np.fromiter(map(numbers.__getitem__, [*words(t, lower=True), END]), np.int64) for t in part["text"]])


def _classes(docs: DataFrame, model: LogBilinear) -> np.ndarray:
    """Classes of all numbers, from the neighbours that words have in all texts."""
    shared, width = docs.sparkSession.sparkContext.broadcast(model), 2 * model.singles
    rest = len(model.frequent) - model.singles
    if rest <= 0:
        return model.classes

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(rest * width, np.int32)
        for tokens, before in _numbered(shared.value, frames):
            cells, n = np.unique(shared.value.neighbours(tokens, before), return_counts=True)
            table[cells] += n.astype(np.int32)
        cells = np.flatnonzero(table)
        cuts = np.searchsorted(cells, np.arange(0, rest + CHUNK, CHUNK) * width)
        out = [(c, (cells[a:b] - c * CHUNK * width).astype(np.int32).tobytes(), table[cells[a:b]].tobytes()) for c, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        yield pd.DataFrame(out, columns=["chunk", "cells", "n"])

    def added(frame: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros(CHUNK * width)
        for cells, n in zip(frame["cells"], frame["n"]):
            table[np.frombuffer(cells, np.int32)] += np.frombuffer(n, np.int32)
        return pd.DataFrame({"chunk": frame["chunk"][:1], "roots": [np.sqrt(table).astype(np.float32).tobytes()]})

    def grouped(frame: pd.DataFrame) -> pd.DataFrame:
        profile = np.zeros((-(-rest // CHUNK), CHUNK * width), np.float32)
        for chunk, roots in zip(frame["chunk"], frame["roots"]):
            profile[chunk] = np.frombuffer(roots, np.float32)
        return pd.DataFrame({"classes": [shared.value.grouped(profile.reshape(-1, width)[:rest]).astype(np.int64).tobytes()]})

    tables = docs.select("text").mapInPandas(counted, "chunk int, cells binary, n binary").groupBy("chunk").applyInPandas(added, "chunk int, roots binary")
    found = tables.withColumn("task", F.lit(0)).groupBy("task").applyInPandas(grouped, "classes binary").first()
    return np.frombuffer(found.classes, np.int64) if found else model.classes


def _epoch(docs: DataFrame, model: LogBilinear) -> None:
    """Let every task learn from its own texts, and take the mean of what they found."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def learned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = copy.deepcopy(shared.value)  # later tasks of this process start from the shared one
        met, n = np.zeros(own.inputs), 0
        for tokens, before in _numbered(own, frames):
            own.learn(tokens, before)
            met += np.bincount(before.ravel(), minlength=own.inputs)
            n += len(tokens)
        if not n:
            return
        rows = np.flatnonzero(met)
        values = np.hstack([own.words[rows], own.sums["words"][rows]])
        cuts = np.searchsorted(rows, np.arange(0, own.inputs + CHUNK, CHUNK))
        out = [(c, (rows[a:b] % CHUNK).tobytes(), met[rows[a:b]].tobytes(), values[a:b].tobytes()) for c, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        out.append((-1, np.zeros(1, np.int64).tobytes(), np.array([float(n)]).tobytes(), np.concatenate([x.ravel() for x in own.small()]).tobytes()))
        yield pd.DataFrame(out, columns=["chunk", "rows", "weights", "values"])

    def mean(frame: pd.DataFrame) -> pd.DataFrame:
        chunk = int(frame["chunk"].iloc[0])
        weights, sums = np.zeros(CHUNK if chunk >= 0 else 1), 0.0
        for rows, weight, values in zip(frame["rows"], frame["weights"], frame["values"]):
            rows, weight = np.frombuffer(rows, np.int64), np.frombuffer(weight)
            values = np.frombuffer(values, np.float32).reshape(len(rows), -1)
            if not weights.any():
                sums = np.zeros((len(weights), values.shape[1]))
            weights[rows] += weight
            sums[rows] += values * weight[:, None]
        rows = np.flatnonzero(weights)
        return pd.DataFrame({"chunk": [chunk], "rows": [rows.tobytes()], "values": [(sums[rows] / weights[rows, None]).astype(np.float32).tobytes()]})

    found = docs.select("text").mapInPandas(learned, "chunk int, rows binary, weights binary, values binary")
    for r in found.groupBy("chunk").applyInPandas(mean, "chunk int, rows binary, values binary").collect():
        rows, values = np.frombuffer(r["rows"], np.int64), np.frombuffer(r["values"], np.float32)
        if r.chunk >= 0:
            model.words[r.chunk * CHUNK + rows], model.sums["words"][r.chunk * CHUNK + rows] = np.hsplit(values.reshape(len(rows), -1), 2)
            continue
        for x in model.small():
            x[...], values = values[: x.size].reshape(x.shape), values[x.size :]
    shared.unpersist()


def fit(docs: DataFrame, counts: DataFrame) -> tuple[DataFrame, LogBilinear]:
    """The counts of all but the frequent words, and the trained model."""
    top = counts.where(F.length("word") <= LONGEST).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent, held = [bytes(r.word) for r in top], np.array([r.n for r in top], float)
    least = (int(top[-1].n), bytes(top[-1].word)) if len(top) == FREQUENT else (0, b"")
    later = (F.col("n") < least[0]) | ((F.col("n") == least[0]) & (F.col("word") > F.lit(least[1]))) | (F.length("word") > LONGEST)
    others = counts.where(later).withColumn("ending", _ending_of(F.col("word")))
    masses = np.zeros((2, ENDINGS))
    for r in others.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        masses[:, r.ending] = r.n, r.kinds
    model = LogBilinear(frequent, held, masses[0] + _PSEUDO * masses[1])
    docs = docs.coalesce(parts_for(docs, F.length("text"), TASK_CHARS))
    model.classes = _classes(docs, model)
    model.start()
    for _ in range(EPOCHS):
        _epoch(docs, model)
    model.prepare()
    del model.sums
    model.other_mass = masses[0] + _PSEUDO * (masses[1] + 1)
    return others, model


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row's ``text``, learning from the rows where ``training`` holds.

    Adds ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (unigram
    counts with 0.1 added to each) and ``score`` (the model) to ``doc_id``, both
    as log10 of the whole text's probability. Every text ends with one token
    more than its words, null and empty ones included. Repeated rows are scored
    one by one. Columns other than ``doc_id`` and ``text`` are not returned.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    counts = saved(count_words(docs.where("training")), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    others, model = fit(docs.where("training"), counts)
    shared = spark.sparkContext.broadcast(model)
    mass = float(np.log10(total + _PSEUDO * (kinds + 1)))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        numbers, known = model.numbers(), len(model.frequent)
        base = np.append(np.log10(model.counts[:known] + _PSEUDO) - mass, np.full(ENDINGS, -mass))
        for frame in frames:
            for part in slices(frame, "text", _CHARS):
                split = [[*words(t, lower=True), END] for t in part["text"]]
                texts = [np.fromiter(map(numbers.__getitem__, t), np.int64, len(t)) for t in split]
                tokens, before = model.contexts(texts)
                ends = np.cumsum([len(t) for t in texts])
                begins = np.concatenate([[0], ends[:-1]])
                yield part[["row", "doc_id"]].assign(
                    n_tokens=ends - begins,
                    known=np.add.reduceat((tokens < known).astype(np.int64), begins),
                    base=np.add.reduceat(base[tokens], begins),
                    own=np.add.reduceat(model.log10(tokens, before), begins),
                    rare=[[t[i] for i in np.flatnonzero(n >= known)] for t, n in zip(split, texts)],
                )

    fields = "row long, doc_id long, n_tokens long, known long, base double, own double, rare array<binary>"
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = saved(numbered.mapInPandas(run, fields), "scored-texts")
    masses = F.array(*[F.lit(float(m)) for m in np.log10(model.other_mass)])
    rare = scored.select("row", F.explode("rare").alias("word")).join(others.select("word", "n"), "word", "left")
    seen = F.log10(F.coalesce("n", F.lit(0)) + _PSEUDO)
    rare = rare.groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(seen).alias("more_base"), F.sum(seen - F.element_at(masses, _ending_of(F.col("word")) + 1)).alias("more_own")
    )
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("own") + F.coalesce("more_own", F.lit(0.0))).alias("score"),
    )


def held_out() -> Column:
    """One document in ten, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned from nine in ten of them."""
    scored = score_texts(load(spark, root, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
