"""Helpers that several corpus operators share."""

from __future__ import annotations

import gc
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabcycle.context import workspace

#: ASCII letters A-Z to a-z; every other byte stays.
LOWER_CASE = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a missing text is empty."""
    return text.encode("utf-8", "replace") if isinstance(text, str) else b""


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """Runs of bytes other than space and ``\\t \\n \\v \\f \\r``."""
    raw = utf8(text)
    return (raw.translate(LOWER_CASE) if lower else raw).split()


def give_back_memory() -> None:
    """Return freed memory to the system.

    Spark reuses Python workers, so what they keep for later would add to the needs of the next stages.
    """
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later jobs then start from files that every executor sees, so a lost
    executor costs no recomputation of what came before.
    """
    path = workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(frame: pd.DataFrame, column: str, most: int) -> Iterator[pd.DataFrame]:
    """Consecutive rows of ``frame`` with about ``most`` characters of ``column`` each.

    A single longer text forms a slice of its own.
    """
    sizes = frame[column].str.len().fillna(0).to_numpy()
    begin, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield frame.iloc[begin:i]
            begin, held = i, 0
        held += size
    if begin < len(frame):
        yield frame.iloc[begin:]


def batch_slices(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """Like ``slices`` for an Arrow batch, by a size given for each row."""
    begin, held = 0, 0
    for i, size in enumerate(pc.fill_null(sizes, 0).to_pylist()):
        if held and held + size > most:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += size
    if begin < batch.num_rows:
        yield batch.slice(begin)


def fresh_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns of ``df`` that an operator is about to add under ``names``."""
    taken = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def parts_for(df: DataFrame, size: Column, per_part: int) -> int:
    """How many parts keep the sum of ``size`` in each near ``per_part``."""
    total = df.agg(F.sum(size.cast("long"))).first()[0] or 0
    return max(1, -(-int(total) // per_part))


def schema_with(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` followed by the fields that the DDL text ``added`` lists."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])
