"""Vector links against brute force on made-up clusters."""

import numpy as np

from tabcycle.llm import vector_links
from tabcycle.llm.vector_links import link_vectors, linked_embeddings


def brute(rows, cosine):
    good = [(i, l, np.array(v, float)) for i, l, v in rows if i is not None and l is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    links = {i: set() for i, *_ in rows}
    for i, a, u in good:
        for j, b, v in good:
            if i != j and a == b and len(u) == len(v) and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= cosine:
                links[i].add(j)
    root = {i: i for i in links}
    for _ in rows:
        root = {i: min([root[i], *[root[j] for j in links[i]]]) if i is not None else None for i in root}
    return {i: (len(links[i]), root[i]) for i in links}


def made(n=500):
    rnd = np.random.default_rng(3)
    rows, centre = [], rnd.normal(size=64)
    for i in range(n):
        if i % 4 == 0:
            centre = rnd.normal(size=64)
        rows.append((i, i % 40 // 20, (centre + rnd.normal(size=64) * rnd.choice([0.0, 0.15, 0.25])).tolist()))
    dense = rnd.normal(size=64)
    rows += [(1000 + i, 0, (dense + rnd.normal(size=64) * 0.2).tolist()) for i in range(120)]
    return rows + [(2000, 0, None), (2001, 0, [0.0] * 64), (2002, 0, [float("nan")] * 64), (2003, None, rows[0][2]), (2004, 0, []), (2005, 0, [None, 1.0]), (2006, 0, [1.0, 2.0]), (2007, 0, [2.0, 4.0]), (None, 0, rows[0][2])]


def test_same_as_brute_force(spark, stored, monkeypatch):
    rows = made()
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    want = brute(rows, 0.93)
    total = sum(n for n, _ in want.values())
    for tile in (1000, 30):
        monkeypatch.setattr(vector_links, "TILE", tile)
        got = {r.vec_id: r for r in (linked_embeddings(spark, stored(embeddings=df)) if tile == 1000 else link_vectors(df)).collect()}
        assert got.keys() == want.keys()
        assert all(r.n_links <= want[i][0] and r.kept == (i is None or i == r.component_id) for i, r in got.items())
        assert sum(r.n_links for r in got.values()) >= 0.98 * total
        assert np.mean([r.component_id == want[i][1] for i, r in got.items()]) > 0.98
    assert link_vectors(df.limit(0)).count() == 0
