"""Repeated passages against a brute-force search over made-up texts."""

import hashlib
import random

import pandas as pd

from tabcycle.llm.repeated_spans import _later_places, _places, _unpacked, remove_repeats, repeated_passages


def brute(rows, width):
    """Kept words by (id, text), with all windows in a dictionary."""
    first, out = {}, {}
    keys = sorted({(i is not None, i or 0, t or "") for i, t in rows})
    split = {k: k[2].encode().split() for k in keys}
    for k in keys:
        for s in range(len(split[k]) - width + 1):
            first.setdefault(tuple(split[k][s : s + width]), (k, s))
    for k in keys:
        gone = set()
        for s in range(len(split[k]) - width + 1):
            if first[tuple(split[k][s : s + width])] != (k, s):
                gone |= set(range(s, s + width))
        out[k] = (len(split[k]), len(gone), b" ".join(w for i, w in enumerate(split[k]) if i not in gone).decode())
    return out


def test_same_as_brute_force(documents):
    rnd = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(9))
    texts = []
    for i in range(120):
        own = [rnd.choice("abcé") for _ in range(rnd.randint(0, 40))]
        if i % 3 == 0:
            own.insert(rnd.randint(0, len(own)), passage)
        texts.append((i, rnd.choice([" ", "\n", "\t ", "  "]).join(own)))
    texts += [(500, None), (501, ""), (502, " \n "), (None, passage + " tail"), (503, passage), (503, passage), (503, passage + " x"), (504, "a " * 3000)]
    got = remove_repeats(documents(texts).repartition(5), 5)
    assert got.columns == ["doc_id", "text", "source", "n_words", "n_removed", "removed_spans", "kept_text"]
    rows = got.collect()
    assert len(rows) == len(texts)
    want = brute(texts, 5)
    for r in rows:
        assert (r.n_words, r.n_removed, r.kept_text) == want[(r.doc_id is not None, r.doc_id or 0, r.text or "")], r
        assert sum(s.end - s.start for s in r.removed_spans) == r.n_removed


def test_copies_of_one_text_go_to_all_parts():
    copies = pd.DataFrame({"doc_order": range(800), "text_key": 7, "text": " ".join(map(str, range(30)))})
    repeats = _later_places(8)(pd.concat(_places(20, 1)([copies])))
    held = [set(_unpacked(d)[0].tolist()) for d in repeats["documents"]]
    assert repeats["part"].nunique() == 8 and max(map(len, held)) < 200
    assert sum(map(len, held)) == len(set.union(*held)) == 799  # each document but the first, in one part


def test_empty_table_and_clashing_names(spark, documents):
    assert remove_repeats(documents([])).count() == 0
    df = spark.createDataFrame([(1, "a b", 7, "k")], "doc_id long, text string, n_words int, kept_text string")
    assert remove_repeats(df).collect()[0].asDict() == {"doc_id": 1, "text": "a b", "n_words": 2, "n_removed": 0, "removed_spans": [], "kept_text": "a b"}


def test_query(spark, documents, stored):
    line = " ".join(map(str, range(25)))
    got = {r.doc_id: r for r in repeated_passages(spark, stored(documents=documents([(1, line), (2, "new " + line)]))).collect()}
    assert got[1].n_removed == 0 and got[2].n_removed == 25
    assert got[2].kept_sha256 == hashlib.sha256(b"new").hexdigest()
