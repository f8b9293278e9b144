"""Source divergence against SQL over whole tables, and rows made up for each odd case."""

import os

from oracle import assert_same, duck
from tabcycle.llm.source_divergence import AUDITED_SOURCES_SQL, audited_sources, source_divergence


def test_same_as_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert_same(audited_sources(spark, root), duck(root), AUDITED_SOURCES_SQL)


def test_odd_rows_same_as_sql(spark, stored):
    rows = [(1, "Straße É a1b", "en", "x", 1), (1, "Straße É a1b", "en", "x", 1), (2, None, "en", None, 2), (3, "", None, "y", 3)]
    rows += [(10 + i, "same Words, words " + "long " * 3000, "en", "xyz"[i % 3], i) for i in range(30)]
    rows += [(50 + i, "É é-tie tie2tie", "fr", "b" if i % 2 else "a", i) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n int")
    root = stored(documents=docs.withColumnRenamed("n", "value"))  # a column named like a result
    assert_same(audited_sources(spark, root), duck(root), AUDITED_SOURCES_SQL)


def test_rare_terms_and_empty_table(spark):
    schema = "text string, lang string, source string"
    got = source_divergence(spark.createDataFrame([("rare", "en", "a"), ("words", "en", "b")], schema)).collect()
    assert sorted(tuple(r) for r in got) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert source_divergence(spark.createDataFrame([], schema)).count() == 0
