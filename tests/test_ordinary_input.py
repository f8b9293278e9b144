"""Jobs on input that polls often bring: nothing new, repeats, odd text."""

from pyspark.sql import functions as F

from tabcycle.functions.scalar import parse_number
from tabcycle.operators.models import training_levels
from tabcycle.sources.tables import append_table, write_csv


def test_append_keeps_types(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "batch_id long, x string")
    assert dict(append_table(df, str(tmp_path / "t"), "batch_id").dtypes) == dict(df.dtypes)


def test_csv_keeps_spaces(spark, tmp_path):
    df = spark.createDataFrame([(" two words ",)], "x string")
    write_csv(df, str(tmp_path / "c"))
    assert spark.read.option("header", True).csv(str(tmp_path / "c")).first().x == " two words "


def test_numbers_with_type_letters_are_text(spark):
    df = spark.createDataFrame([("5d",), ("7f",), (" 1e3 ",), ("-7.9",), (".5",), ("",)], "x string")
    assert [r[0] for r in df.select(parse_number(F.col("x"))).collect()] == [None, None, 1000.0, -7.9, 0.5, None]


def test_rare_levels_keep_their_slot(spark):
    df = spark.createDataFrame([("a",)] * 9 + [("rare",), (None,)], "city string")
    assert training_levels(df, ["city"]) == {"city": ["a", "rare"]}
