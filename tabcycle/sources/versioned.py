"""Tables kept between runs, changed together by one commit record.

A store is a folder with any number of Parquet tables. Each table is a list of
parts, which are folders of files that never change. A commit record names the
parts of every table. It is one small file that is written last, so readers see
either all changes of a commit or none, and a stopped run leaves only parts that
no record names. The next run starts from the last record.

Appending writes only the new rows, and a change writes only parts that hold
matching rows. One job writes to a store at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RECORD = "version long, tables map<string,struct<schema:string,parts:array<string>>>"
_HIT = "_hit"
#: Name of a part's folder.
_PART = "[0-9a-f]{32}"


def path_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored there, and not for another reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


@dataclass(frozen=True)
class Part:
    """Rows written for a table but not committed yet."""

    table: str
    path: str
    data: DataFrame

    @cached_property
    def rows(self) -> int:
        """Number of rows, from the footers of the files."""
        return self.data.count()


class VersionedTables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._version, self._tables = self._latest()

    def _latest(self) -> tuple[int, dict[str, tuple[str, list[str]]]]:
        try:
            records = self.spark.read.schema(_RECORD).parquet(f"{self.folder}/commits")
        except AnalysisException as error:
            if path_missing(error):
                return 0, {}
            raise
        last = records.orderBy(F.desc("version")).first()
        return (last.version, {name: (t.schema, list(t.parts)) for name, t in last.tables.items()}) if last else (0, {})

    @property
    def version(self) -> int:
        """Number of the last commit; 0 for a new store."""
        return self._version

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def _scan(self, table: str, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(self._tables[table][0]))
        return self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)

    def read(self, table: str) -> DataFrame:
        """The rows of a table as of the last commit."""
        return self._scan(table, self._tables[table][1])

    def stage(self, table: str, rows: DataFrame) -> Part:
        """Write rows for a table. They show up once committed.

        Rows for a table that exists get its columns and types.
        """
        if table in self:
            rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self._scan(table, []).schema.fields])
        path = f"{self.folder}/{table}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return Part(table, path, self.spark.read.schema(rows.schema).parquet(path))

    def adopt(self, tables: Mapping[str, str]) -> None:
        """Start the tables that the store lacks from existing Parquet files, without a copy.

        These files are only read; changed rows go to the store's own parts.
        """
        new = {name: path for name, path in tables.items() if name not in self}
        if new:
            self._record({name: (self.spark.read.parquet(path).schema.json(), [path]) for name, path in new.items()})

    def commit(self, append: Iterable[Part] = (), replace: Iterable[Part] = ()) -> None:
        """Make staged parts visible, all at once: added to their tables, or in place of them."""
        self._record(self._with({}, append, replace))

    def _with(self, changed: dict[str, tuple[str, list[str]]], append: Iterable[Part], replace: Iterable[Part]) -> dict[str, tuple[str, list[str]]]:
        changed = changed | {p.table: (p.data.schema.json(), [p.path]) for p in replace}
        for p in append:
            schema, parts = changed.get(p.table) or self._tables.get(p.table) or (p.data.schema.json(), [])
            changed[p.table] = schema, [*parts, p.path]
        return changed

    def _record(self, changed: dict[str, tuple[str, list[str]]]) -> None:
        tables = self._tables | changed
        record = self.spark.createDataFrame([(self._version + 1, tables)], _RECORD)
        record.coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        self._version, self._tables = self._version + 1, tables

    def change(
        self,
        changes: Mapping[str, tuple[Callable[[DataFrame], DataFrame], Mapping[str, Column] | None]],
        append: Iterable[Part] = (),
        replace: Iterable[Part] = (),
    ) -> dict[str, int]:
        """Update or delete the matching rows of several tables, and add staged parts, in one commit.

        ``changes`` gives for each table a function that adds the boolean column
        ``_hit`` to its rows, and the new values of columns where it is true, or
        None to delete those rows. Returns the number of changed rows by table. Parts
        without such rows stay as they are; with nothing to change there is no commit.
        """
        counts, tables = {}, {}
        for name, (mark, values) in changes.items():
            schema, parts = self._tables[name]
            touched = {}
            if parts:
                own = F.regexp_extract("_metadata.file_path", f"/({_PART})/[^/]*$", 1)
                hits = mark(self.read(name).withColumn("_part", own)).where(_HIT)
                touched = {r[0]: r[1] for r in hits.groupBy("_part").count().collect()}
            counts[name] = sum(touched.values())
            if not touched:
                continue
            old = [p for p in parts if _part_name(p) in touched]
            rows = mark(self._scan(name, old))
            if values is None:
                rows = rows.where(~F.col(_HIT))
            else:
                rows = rows.withColumns({c: F.when(F.col(_HIT), v).otherwise(F.col(c)) for c, v in values.items()})
            tables[name] = schema, [*[p for p in parts if p not in old], self.stage(name, rows).path]
        tables = self._with(tables, append, replace)
        if tables:
            self._record(tables)
        return counts


def _part_name(path: str) -> str:
    """Name of a part that a store wrote; empty for given files."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name if re.fullmatch(_PART, name) else ""


def matching(condition: Column) -> Callable[[DataFrame], DataFrame]:
    """Mark rows by a condition on their own columns."""
    return lambda rows: rows.withColumn(_HIT, F.coalesce(condition, F.lit(False)))


def referring(column: str, keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Mark rows whose ``column`` is among the keys, the only column of ``keys``."""
    found = keys.select(F.col(keys.columns[0]).alias(column)).distinct().withColumn(_HIT, F.lit(True))
    return lambda rows: rows.join(found, column, "left").withColumn(_HIT, F.coalesce(_HIT, F.lit(False)))
