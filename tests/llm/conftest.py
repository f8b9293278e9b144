import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a ``documents`` table of made-up rows ``(doc_id, text)`` with an extra column."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string")

    return make


@pytest.fixture()
def stored(spark, tmp_path):
    """Write tables as Parquet under one folder and give its path."""

    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write
