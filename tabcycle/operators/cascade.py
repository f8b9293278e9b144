"""Deletion that follows references from table to table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.sources.versioned import VersionedTables


@dataclass(frozen=True)
class Reference:
    """``table.column`` holds values of ``parent.key``."""

    table: str
    column: str
    parent: str
    key: str


def delete_cascade(store: VersionedTables, faulty: Mapping[str, Column], references: Sequence[Reference]) -> dict[str, int]:
    """Delete faulty rows and all rows that refer to them, in one commit.

    ``faulty`` has a condition for each table where deletion starts. References
    are listed from the parents down. A reference to a row that was missing before
    is no reason to delete. Returns the number of deleted rows by table.
    """
    marks: dict[str, Callable[[DataFrame], DataFrame]] = {}

    def marker(table: str) -> Callable[[DataFrame], DataFrame]:
        own = [
            marks[r.parent](store.read(r.parent)).where("_hit").select(F.col(r.key).alias(r.column)).distinct().withColumn(f"_gone{i}", F.lit(True))
            for i, r in enumerate(references)
            if r.table == table
        ]

        def mark(rows: DataFrame) -> DataFrame:
            hit = F.coalesce(faulty.get(table, F.lit(False)), F.lit(False))
            for keys in own:
                column, gone = keys.columns
                rows = rows.join(keys, column, "left")
                hit = hit | F.coalesce(F.col(gone), F.lit(False))
            return rows.withColumn("_hit", hit)

        return mark

    for table in dict.fromkeys([*[t for r in references for t in (r.parent, r.table)], *faulty]):
        marks[table] = marker(table)
    return store.change({table: (mark, None) for table, mark in marks.items()})
