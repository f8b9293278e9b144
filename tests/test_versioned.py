"""Tables kept between runs: commits are seen whole, changes rewrite only matching parts."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tabcycle.sources.versioned import VersionedTables, matching, referring


@pytest.fixture()
def people(spark):
    return lambda *rows: spark.createDataFrame(rows, "id long, name string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_parts_show_up_once_committed(spark, tmp_path, people):
    store = VersionedTables(spark, str(tmp_path))
    first, other = store.stage("people", people((1, "a"), (2, "b"))), store.stage("others", people())
    assert first.rows == 2 and other.rows == 0 and "people" not in VersionedTables(spark, str(tmp_path))
    store.commit(append=[first, other])
    store.stage("people", people((9, "stopped before the commit")))
    again = VersionedTables(spark, str(tmp_path))
    assert again.version == 1 and rows(again.read("people")) == [(1, "a"), (2, "b")] and rows(again.read("others")) == []
    again.commit(append=[again.stage("people", people((3, None)))], replace=[again.stage("others", people((4, "d")))])
    assert len(rows(again.read("people"))) == 3 and rows(again.read("others")) == [(4, "d")]


def test_changes_write_only_parts_with_matching_rows(spark, tmp_path, people):
    people((1, "a"), (2, "b")).write.parquet(str(tmp_path / "given"))
    store = VersionedTables(spark, str(tmp_path / "store"))
    store.adopt({"people": str(tmp_path / "given")})
    store.commit(append=[store.stage("people", people((3, "c"), (4, None)))])
    before = store._tables["people"][1]
    assert store.change({"people": (matching(F.col("name") == "c"), {"name": F.lit("C")})}) == {"people": 1}
    after = store._tables["people"][1]
    assert before[0] == after[0] and before[1] not in after
    keys = people((1, ""), (4, ""), (4, "")).select("id")
    assert store.change({"people": (referring("id", keys), None)}) == {"people": 2}
    assert rows(store.read("people")) == [(2, "b"), (3, "C")]
    assert rows(spark.read.parquet(str(tmp_path / "given"))) == [(1, "a"), (2, "b")]
    version = store.version
    assert store.change({"people": (referring("id", keys), None)}) == {"people": 0} and store.version == version


def test_other_errors_are_not_taken_for_a_new_store(spark, tmp_path, people):
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / "part.parquet").write_text("not a table")
    with pytest.raises(Exception):
        VersionedTables(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        VersionedTables(spark, str(tmp_path / "new")).adopt({"people": str(tmp_path / "nowhere")})
