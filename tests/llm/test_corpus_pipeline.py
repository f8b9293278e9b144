"""The whole pipeline on made-up documents."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, stored):
    """``zork`` stands for insults here."""
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choices("abcdefgh", k=4))
    rows = [(i, " ".join(word() for _ in range(60)) + (" zork zork" if i % 10 == 0 else ""), "en", f"s{i % 3}", 300) for i in range(400)]
    rows += [(1000 + i, rows[1][1].upper(), "en", "s0", 300) for i in range(20)]
    passage = " ".join(word() for _ in range(60))
    rows += [(2000 + i, f"{' '.join(word() for _ in range(50))} {passage}", "en", "s1", 1) for i in range(5)]
    rows += [(3000, None, None, None, None), (3001, "", "en", "", 0), (None, "no id here", "en", "s1", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(400)], "doc_id long, toxic int")
    root = stored(documents=docs, labels=labels)
    kept = docs
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root)
        assert kept.columns == docs.columns
        kept = spark.createDataFrame(kept.collect(), docs.schema)
        seen.append({r.doc_id: r.text for r in kept.collect()})
    toxic, single, cut, _ = seen
    assert not any(i in toxic for i in range(0, 400, 10)) and len(toxic) == len(rows) - 40
    assert 1 in single and not any(1000 + i in single for i in range(20))
    assert sum(passage in (t or "") for t in cut.values()) == 1 and cut[2].count(" ") == 59
    out = corpus_pipeline.run(spark, root).collect()
    assert out and all(r.exact and r.n_tokens == len(r.token_ids) for r in out)


def test_empty_tables(spark, stored):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.run(spark, stored(documents=docs, labels=spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Ids repeat here, and some are missing."""
    one, two, three = ("one text here", "another thing there", "that is a third")
    rows = [(3, two), (5, one), (5, two), (7, one), (7, one), (None, one), (None, three), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == [(3, two), (5, one), (None, three)]
