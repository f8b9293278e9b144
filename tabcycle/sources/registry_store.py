"""A run history and model registry kept as tables between runs.

A new store starts from given ``runs`` and ``model_versions`` tables. Opened
again, it goes on from what was logged and registered before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.operators import registry
from tabcycle.sources.versioned import VersionedTables, matching


class RegistryStore:
    def __init__(self, spark: SparkSession, folder: str, runs: DataFrame, versions: DataFrame):
        self.spark, self.tables = spark, VersionedTables(spark, folder)
        given = {"runs": runs.select(*registry.RUNS_SCHEMA.names), "model_versions": versions.select(*registry.VERSIONS_SCHEMA.names)}
        new = [self.tables.stage(name, rows) for name, rows in given.items() if name not in self.tables]
        if new:
            self.tables.commit(append=new)

    @classmethod
    def of(cls, tables: VersionedTables) -> RegistryStore:
        """The registry in a store that already holds both tables."""
        store = cls.__new__(cls)
        store.spark, store.tables = tables.spark, tables
        return store

    def runs(self) -> DataFrame:
        return self.tables.read("runs")

    def versions(self) -> DataFrame:
        return self.tables.read("model_versions")

    def log_run(self, run: DataFrame) -> None:
        self.tables.commit(append=[self.tables.stage("runs", run)])

    def replace_versions(self, versions: DataFrame) -> None:
        self.tables.commit(replace=[self.tables.stage("model_versions", versions)])

    def register(self, model_name: str, run_id: str, stage: str = "None", description: str | None = None) -> int:
        """Append the next version of ``model_name`` for ``run_id``."""
        version = registry.next_version(self.versions(), model_name)
        row = self.spark.createDataFrame(
            [(model_name, version, run_id, stage, description, {}, None)], registry.VERSIONS_SCHEMA
        ).withColumn("created_at", F.current_timestamp())
        self.tables.commit(append=[self.tables.stage("model_versions", row)])
        return version

    def promote(self, model_name: str, version: int) -> None:
        """Move one version to Production and archive the model's other Production versions."""
        chosen = F.col("version") == version
        moved = (F.col("model_name") == model_name) & (chosen | (F.col("stage") == "Production"))
        self.tables.change({"model_versions": (matching(moved), {"stage": F.when(chosen, "Production").otherwise("Archived")})})
