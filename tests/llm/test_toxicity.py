"""Nearest examples against brute force, and accuracy on made-up labelled texts."""

import random

import numpy as np

from tabcycle.llm.toxicity import NearestExamples, fit, held_out, score_toxicity, scored_documents


def test_nearest_is_exact():
    rnd = random.Random(4)
    terms = [f"t{i}".encode() for i in range(60)]
    idf = np.array([1 + rnd.random() for _ in terms])
    counts = [{t: rnd.randint(1, 4) for t in rnd.sample(range(60), rnd.randint(1, 6))} for _ in range(900)]
    n = len(counts)
    index = NearestExamples(terms, idf, np.arange(n), np.zeros(n), np.ones(n), counts, 0.1)
    dense = np.zeros((n, 60))
    for i, c in enumerate(counts):
        for t, k in c.items():
            dense[i, t] = (1 + np.log(k)) * idf[t]
    dense /= np.linalg.norm(dense, axis=1)[:, None]
    queries = [*range(0, n, 9)]
    for q, rows, cosines in zip(queries, *index.nearest([counts[q] for q in queries], 20)):
        want = np.sort(dense @ dense[q])[::-1][:20]
        known = cosines > 0
        assert np.allclose(cosines, want) and np.allclose(dense[index.ids[rows[known]]] @ dense[q], cosines[known])
        assert len(set(rows[known])) == known.sum()
    assert not index.nearest([{}], 20)[1].any()


def test_held_out_accuracy(spark, documents, stored):
    """Insults here are made up: words that start with ``zork``."""
    rnd = random.Random(8)
    rows, labels = [], []
    for i in range(1200):
        own = [rnd.choice("abcdefghij") * rnd.randint(1, 3) for _ in range(rnd.randint(5, 60))]
        toxic = i % 8 == 0
        if toxic:
            own[:2] = [f"zork{rnd.choice('xyz')}{rnd.choice('abc')}!" for _ in range(2)]
        rnd.shuffle(own)
        rows.append((i, " ".join(own)))
        labels.append((i, int(toxic)))
    rows += [(5000, None), (5001, ""), (None, "zorkx zorky"), (0, rows[0][1])]
    root = stored(documents=documents(rows), labels=spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, toxic int"))
    got = scored_documents(spark, root).collect()
    assert len(got) == len(rows)
    truth = dict(labels)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 200 and np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)
    assert {r.predicted for r in got if r.doc_id in (5000, 5001)} == {0}


def test_every_marking_term_counts(spark, documents):
    """Insults here are made up: 1,500 words, each in 15 of the toxic texts."""
    insults = [f"{i:04d}zork" for i in range(1500)]
    toxic = [(i, " ".join(insults[j] for j in range(1500) if (j + i) % 4 == 0)) for i in range(60)]
    clean = [(100 + i, f"plain text {i}") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in toxic + clean], "doc_id long, toxic int")
    assert set(map(str.encode, insults)) <= set(fit(documents(toxic + clean), labels).vocabulary.number)


def test_insults_now_and_then_differ_from_many(spark, documents):
    """Insults here are made up. Toxic texts have one in 20 words, clean ones one in 400."""
    rnd = random.Random(3)

    def text(length, every):
        return " ".join("zorka" if j % every == 0 else rnd.choice("uvwxyz") for j in range(length))

    docs = [(i, text(60, 20) if i % 4 == 0 else text(400, 400)) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in docs[:160]], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in score_toxicity(documents(docs), labels).collect()}
    assert all(got[i] == int(i % 4 == 0) for i in range(160, 200))


def test_without_rows_or_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(documents([]), none).count() == 0
    assert score_toxicity(documents([(1, "a")]), none).first().predicted == 0
    assert documents([(None, "a")]).select(held_out()).first()[0] is False
