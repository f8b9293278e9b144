"""Importance resampling against a plain count of every run of words."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

from tabcycle.context import load
from tabcycle.llm.common import LOWER_CASE
from tabcycle.llm.target_resampling import BUCKETS, features, resample


def runs(text):
    own = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().translate(LOWER_CASE))
    return len(own), [b" ".join(own[i : i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1)]


def plain(docs, target, percent=5):
    s = Counter(zlib.crc32(f) % BUCKETS for _, t in docs for f in runs(t)[1])
    t = Counter(zlib.crc32(f) % BUCKETS for x in target for f in runs(x)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    out, eligible = [], []
    for doc_id, text in docs:
        n_words, own = runs(text)
        gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + BUCKETS) / ((s[b] + 1) * (all_t + BUCKETS)))) for b in (zlib.crc32(f) % BUCKETS for f in own)]
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = sum(gain) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(own), sum(gain), score, None])
        if n_words >= 20:
            eligible.append(out[-1])
    eligible.sort(key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100]):
        row[4] = rank + 1
    return sorted(map(tuple, out), key=str)


def test_same_as_plain_count(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs, target = load(spark, root, "documents"), load(spark, root, "benchmark")
    want = plain([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    assert sorted(map(tuple, resample(docs, target).collect()), key=str) == want


def test_odd_documents(spark, documents):
    rows = [(1, None), (2, ""), (3, "?!"), (4, "One"), (None, "two words " * 15), (5, "Énorme x9 " * 15), (5, "Énorme x9 " * 15), (6, "w" * 70 + " " + "é" * 5000 + " ab")]
    rows += [(10 + i, "some words of a text that is long enough to be drawn " * 3 + str(i)) for i in range(20)]
    target = ["long enough", None]
    docs = documents(rows).withColumnRenamed("source", "rank")  # a column named like a result
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=50)
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows, target, 50)
    assert resample(documents([]), documents([])).count() == 0


def test_runs_stay_in_their_document():
    words, owner, bucket = features([b"a b", b"", b"c"])
    assert words.tolist() == [2, 0, 1]
    want = [(0, b"a"), (0, b"b"), (2, b"c"), (0, b"a b")]
    assert list(zip(owner.tolist(), bucket.tolist())) == [(i, zlib.crc32(f) % BUCKETS) for i, f in want]
