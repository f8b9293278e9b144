"""SimHash groups against brute force over made-up fingerprints and texts."""

import random
from collections import Counter

import pytest
import xxhash

from tabcycle.llm import simhash
from tabcycle.llm.components import components
from tabcycle.llm.simhash import fingerprint, near_duplicates, near_fingerprints, simhash_groups


def roots(nodes, linked):
    """Smallest node reachable from each, by repeated merging."""
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def plain_fingerprint(text):
    own = (text or "").lower().split()
    grams = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint_is_the_majority_of_each_bit():
    for text in [None, "", " ", "one", "One two", "a b c", "the same the same the same", "x y z " * 50 + "end"]:
        assert fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
@pytest.mark.parametrize("paired", [2, 1000])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, max_bits, paired):
    monkeypatch.setattr(simhash, "PAIRED_GROUP", paired)
    rnd = random.Random(max_bits)
    values = {0, 2**64 - 1}
    for _ in range(25):
        v = rnd.getrandbits(64)
        for _ in range(6):
            values.add(v)
            for _ in range(rnd.randint(1, 3)):
                v ^= 1 << rnd.randrange(64)
    values = sorted(values)
    prints = spark.createDataFrame([(v - 2**64 if v >> 63 else v, i) for i, v in enumerate(values)], "simhash long, rep long")
    links = [tuple(r) for r in near_fingerprints(prints, max_bits).collect()]
    near = [(i, j) for i, a in enumerate(values) for j, b in enumerate(values[:i]) if (a ^ b).bit_count() <= max_bits]
    assert roots(range(len(values)), links) == roots(range(len(values)), near)


def test_components_of_long_paths_and_stars(spark):
    rnd = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(50, 50), (60, 61), (61, 60)]
    rnd.shuffle(links)
    got = {r.node: r.component_id for r in components(spark.createDataFrame(links + [(None, 3)], "x long, y long")).collect()}
    want = roots({n for p in links for n in p}, links)
    assert got == {n: r for n, r in want.items() if n != 50}


def test_documents(spark, documents, stored):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(7, text), (3, text.upper()), (9, text.replace(" ", " \n")), (20, None), (21, ""), (22, "other words here"), (22, "other words here"), (None, "alone in this text"), (None, text)]
    df = documents(rows)
    got = Counter((r.doc_id, r.component_id) for r in near_duplicates(df).collect())
    assert got == Counter({(None, 3): 1, (None, None): 1, (3, 3): 1, (7, 3): 1, (9, 3): 1, (20, 20): 1, (21, 20): 1, (22, 22): 2})
    out = simhash_groups(spark, stored(documents=df)).where("doc_id = 20").first()
    assert out.fingerprint == "0" * 16
    assert near_duplicates(documents([])).count() == 0
