"""Registry and run-history jobs over the ``runs`` and ``model_versions`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load, workspace
from tabcycle.operators import registry

METRIC_COLUMNS = ["rmse", "mae", "r2", "accuracy", "f1_macro"]


def registry_best_run(spark: SparkSession, root: str, metric: str = "accuracy") -> DataFrame:
    """Per model name, the finished run with the highest value of ``metric``."""
    return registry.best_run(load(spark, root, "runs"), metric)


def registry_experiment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Runs per experiment with first and last run time, busiest first."""
    return (
        load(spark, root, "runs")
        .groupBy("experiment")
        .agg(F.count("*").alias("runs"), F.min("created_at").alias("first_run"), F.max("created_at").alias("last_run"))
        .orderBy(F.desc("runs"), F.asc("experiment"))
    )


def registry_recent_runs(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n newest runs of each experiment, newest first."""
    return registry.recent_runs(load(spark, root, "runs"), n)


def registry_register_versions(spark: SparkSession, root: str) -> DataFrame:
    """Register finished, unregistered runs as the next versions of their models."""
    runs = load(spark, root, "runs")
    versions = load(spark, root, "model_versions")
    new = registry.register_versions(runs, versions)
    path = workspace(spark, "registry") + "/model_versions"
    versions.unionByName(new).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).join(new.select("run_id"), "run_id", "left_semi").select(
        "model_name", "version", "run_id", "stage", "created_at"
    )


def registry_promote(spark: SparkSession, root: str, metric: str = "accuracy") -> DataFrame:
    """Promote each model's best run's version to Production, archiving the rest."""
    versions = load(spark, root, "model_versions")
    out = registry.promote_best(versions, load(spark, root, "runs"), metric)
    path = workspace(spark, "registry") + "/model_versions"
    out.drop("deciding_value").write.mode("overwrite").parquet(path)
    return out.select("model_name", "version", "run_id", "stage", "deciding_value")


def registry_resolve_model(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The version serving each model, with its run's metrics."""
    return registry.resolve_model(load(spark, root, "model_versions"), load(spark, root, "runs"), version)


def registry_model_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version with run metrics as columns, status, reason and creation time."""
    v = load(spark, root, "model_versions")
    r = load(spark, root, "runs").select("run_id", "metrics")
    j = v.join(r, "run_id", "left")
    return j.select(
        "model_name",
        "version",
        "stage",
        "run_id",
        *[F.bround(F.try_element_at("metrics", F.lit(m)), 4).alias(m) for m in METRIC_COLUMNS],
        F.try_element_at("tags", F.lit("status")).alias("status"),
        F.try_element_at("tags", F.lit("reason")).alias("reason"),
        F.date_format(F.to_utc_timestamp("created_at", F.current_timezone()), "yyyy-MM-dd HH:mm:ss").alias("created"),
        (F.col("stage") == "Production").alias("is_production"),
    ).orderBy("model_name", "version")


def registry_model_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Production and Staging versions nested under each model."""
    v = load(spark, root, "model_versions").where(F.col("stage").isin("Production", "Staging"))
    return v.groupBy("model_name").agg(
        F.sort_array(F.collect_list(F.struct("version", "stage", "run_id"))).alias("versions"),
        F.count("*").alias("n_versions"),
        F.count_if(F.col("stage") == "Production").alias("n_production"),
    )


def registry_table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Terrain rows, distinct batches and the time of the last training run."""
    t = load(spark, root, "terrain_raw").agg(
        F.count("*").alias("total_rows"), F.count_distinct("batch_id").alias("batches")
    )
    r = (
        load(spark, root, "runs")
        .where((F.col("experiment") == "terrain-cover") & (F.col("state") == "FINISHED"))
        .agg(F.max("created_at").alias("last_training"))
    )
    return t.crossJoin(r)


def registry_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated run ids, repeated model versions and versions without a run."""
    runs = load(spark, root, "runs")
    v = load(spark, root, "model_versions")
    key = F.concat_ws(":", "model_name", F.col("version").cast("string"))
    dup_run = registry.unique_key_violations(runs, ["run_id"]).select(
        F.lit("duplicate_run").alias("check"), F.col("run_id").alias("key"), F.lit("runs").alias("table"), "rows"
    )
    dup_ver = registry.unique_key_violations(v, ["model_name", "version"]).select(
        F.lit("duplicate_version").alias("check"), key.alias("key"), F.lit("model_versions").alias("table"), "rows"
    )
    orphan = (
        v.where(F.col("run_id").isNotNull())
        .join(runs.select("run_id"), "run_id", "left_anti")
        .select(
            F.lit("orphan_run").alias("check"), key.alias("key"), F.lit("model_versions").alias("table"),
            F.lit(1).cast("long").alias("rows"),
        )
    )
    return dup_run.unionByName(dup_ver).unionByName(orphan)


REGISTRY_BEST_RUN_SQL = """
WITH s AS (
  SELECT model_name, run_id, created_at, metrics['accuracy'] AS value FROM runs
  WHERE state = 'FINISHED' AND metrics['accuracy'] IS NOT NULL AND NOT isnan(metrics['accuracy'])
)
SELECT model_name, arg_min(run_id, (-value, created_at, run_id)) AS run_id, max(value) AS value,
  arg_min(created_at, (-value, created_at, run_id)) AS created_at, count(*) AS runs_considered
FROM s GROUP BY model_name
"""

REGISTRY_EXPERIMENT_STATS_SQL = """
SELECT experiment, count(*) AS runs, min(created_at) AS first_run, max(created_at) AS last_run
FROM runs GROUP BY experiment
"""

REGISTRY_RECENT_RUNS_SQL = """
SELECT * FROM (
  SELECT experiment, CAST(row_number() OVER (PARTITION BY experiment ORDER BY created_at DESC, run_id DESC) AS INTEGER) AS rank,
    run_id, model_name, state, created_at, metrics FROM runs
) WHERE rank <= 20
"""

REGISTRY_RESOLVE_MODEL_SQL = """
WITH c AS (
  SELECT model_name, arg_max(version, (CASE stage WHEN 'Production' THEN 2 ELSE 1 END, version)) AS version
  FROM model_versions WHERE stage IN ('Production', 'Staging') GROUP BY model_name
)
SELECT v.model_name, v.version, v.stage, v.run_id, r.metrics
FROM c JOIN model_versions v USING (model_name, version) LEFT JOIN runs r USING (run_id)
"""

REGISTRY_MODEL_HISTORY_SQL = """
SELECT v.model_name, v.version, v.stage, v.run_id,
  round_even(r.metrics['rmse'], 4) AS rmse, round_even(r.metrics['mae'], 4) AS mae, round_even(r.metrics['r2'], 4) AS r2,
  round_even(r.metrics['accuracy'], 4) AS accuracy, round_even(r.metrics['f1_macro'], 4) AS f1_macro,
  v.tags['status'] AS status, v.tags['reason'] AS reason,
  strftime(v.created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS created, v.stage = 'Production' AS is_production
FROM model_versions v LEFT JOIN runs r USING (run_id)
"""

REGISTRY_MODEL_CATALOG_SQL = """
SELECT model_name, list_sort(list({'version': version, 'stage': stage, 'run_id': run_id})) AS versions,
  count(*) AS n_versions, count(*) FILTER (WHERE stage = 'Production') AS n_production
FROM model_versions WHERE stage IN ('Production', 'Staging') GROUP BY model_name
"""

REGISTRY_TABLE_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM terrain_raw) AS total_rows, (SELECT count(DISTINCT batch_id) FROM terrain_raw) AS batches,
  (SELECT max(created_at) FROM runs WHERE experiment = 'terrain-cover' AND state = 'FINISHED') AS last_training
"""

REGISTRY_KEY_CHECK_SQL = """
SELECT 'duplicate_run' AS "check", run_id AS key, 'runs' AS "table", count(*) AS rows FROM runs GROUP BY run_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_version', model_name || ':' || version, 'model_versions', count(*) FROM model_versions
GROUP BY model_name, version HAVING count(*) > 1
UNION ALL
SELECT 'orphan_run', model_name || ':' || version, 'model_versions', 1 FROM model_versions v
WHERE run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM runs r WHERE r.run_id = v.run_id)
"""

REGISTRY_REGISTER_VERSIONS_SQL = """
WITH new AS (
  SELECT * FROM runs r WHERE state = 'FINISHED' AND NOT EXISTS (SELECT 1 FROM model_versions v WHERE v.run_id = r.run_id)
), top AS (SELECT model_name, max(version) AS top FROM model_versions GROUP BY model_name)
SELECT n.model_name, CAST(coalesce(t.top, 0) + row_number() OVER (PARTITION BY n.model_name ORDER BY n.created_at, n.run_id) AS INTEGER) AS version,
  n.run_id, 'None' AS stage, n.created_at
FROM new n LEFT JOIN top t USING (model_name)
"""

REGISTRY_PROMOTE_SQL = """
WITH reg AS (
  SELECT r.* FROM runs r WHERE EXISTS (SELECT 1 FROM model_versions v WHERE v.run_id = r.run_id AND v.model_name = r.model_name)
), s AS (
  SELECT model_name, run_id, created_at, metrics['accuracy'] AS value FROM reg
  WHERE state = 'FINISHED' AND metrics['accuracy'] IS NOT NULL AND NOT isnan(metrics['accuracy'])
), w AS (
  SELECT model_name, arg_min(run_id, (-value, created_at, run_id)) AS run_id, max(value) AS value FROM s GROUP BY model_name
), wv AS (
  SELECT v.model_name, max(v.version) AS version, max(w.value) AS value
  FROM model_versions v JOIN w ON v.model_name = w.model_name AND v.run_id = w.run_id GROUP BY v.model_name
)
SELECT v.model_name, v.version, v.run_id,
  CASE WHEN wv.version IS NULL THEN v.stage WHEN v.version = wv.version THEN 'Production'
       WHEN v.stage = 'Production' THEN 'Archived' ELSE v.stage END AS stage,
  CASE WHEN v.version = wv.version THEN wv.value END AS deciding_value
FROM model_versions v LEFT JOIN wv USING (model_name)
"""
