"""Table sources and sinks: scans, appends, refreshes, CSV export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType
from pyspark.sql.utils import AnalysisException


def read_table(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, where=None
) -> DataFrame:
    """Parquet scan with projection and predicate; both reach the reader."""
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN in float columns becomes NULL, as a relational table stores it."""
    return df.select(
        *[
            F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def append_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Append rows to a Parquet table (partitioned when asked) and return the
    table as it now stands on storage."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    # the schema is given, since a table without files has none to infer
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``df``: replaying a batch
    replaces its rows instead of adding them twice."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def refresh_table(df: DataFrame, path: str) -> DataFrame:
    """Full refresh: replace the table and verify the reloaded row count."""
    expected = df.count()
    df.write.mode("overwrite").parquet(path)
    out = df.sparkSession.read.parquet(path)
    got = out.count()
    if got != expected:
        raise RuntimeError(f"refresh of {path} wrote {got} rows, expected {expected}")
    return out


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create the table when absent; add missing columns as NULL when present."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    current = spark.read.parquet(path)
    missing = [f for f in schema.fields if f.name not in current.columns]
    if not missing:
        return current
    widened = current.select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing]
    )
    new_path = path.rstrip("/") + "_v2"
    widened.write.mode("overwrite").parquet(new_path)
    return spark.read.parquet(new_path)


def seed_if_empty(target: DataFrame, source: DataFrame, path: str) -> DataFrame:
    """Load ``source`` into the table at ``path`` only when it has no rows."""
    if not target.isEmpty():
        return target
    source.select(*target.columns).write.mode("append").parquet(path)
    return source.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Header CSV; NULL is an empty field, timestamps are ISO 8601 in UTC with
    microseconds so that reading back with the schema is exact."""
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timeZone", "UTC")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
