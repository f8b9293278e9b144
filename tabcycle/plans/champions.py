"""Second looks at the models in service: would their holdout predictions choose
them again, and do they still answer live requests?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load, workspace
from tabcycle.operators import metrics, registry

#: Share of failed requests, in hundredths of a percent, from which a version fails.
FAILING = 500


def _in_service(versions: DataFrame, *columns: str | Column) -> DataFrame:
    """Per model its highest version in stage Production."""
    serving = versions.where(F.col("stage") == "Production")
    return serving.groupBy("model_name").agg(F.max_by(F.struct("version", *columns), "version").alias("champion"))


def registry_recheck_champions(spark: SparkSession, root: str) -> DataFrame:
    """Per model and task, the version that stored holdout predictions favour, beside the champion."""
    versions, runs = load(spark, root, "model_versions"), load(spark, root, "runs")
    scores = load(spark, root, "holdout_scores")
    accuracy = metrics.classification_summary(scores.where("task = 'classification'"), ["run_id"])
    rmse = metrics.regression_metrics(scores.where("task = 'regression'"), ["run_id"])
    measured = accuracy.select("run_id", F.lit("classification").alias("task"), F.col("accuracy").alias("value"), F.col("accuracy").alias("merit"))
    measured = measured.union(rmse.select("run_id", F.lit("regression"), "rmse", -F.col("rmse")))
    compared = versions.join(runs.where("state = 'FINISHED'"), "run_id", "left_semi").join(measured, "run_id")
    is_champion = F.col("version") == F.col("champion.version")
    best = F.max_by(F.struct("version", "value"), F.struct("merit", is_champion, -F.col("version")))
    found = (
        compared.join(_in_service(versions, "run_id"), "model_name")
        .groupBy("model_name", "task", "champion")
        .agg(best.alias("best"), F.max(F.when(is_champion, F.col("value"))).alias("champion_value"), F.count("*").alias("compared"))
    )
    logged = runs.select(F.col("run_id").alias("_run"), *[registry.metric_value(m).alias(f"_{m}") for m in ("accuracy", "rmse")])
    return found.join(logged, F.col("champion.run_id") == F.col("_run"), "left").select(
        "model_name",
        "task",
        F.col("champion.version").alias("champion_version"),
        F.when(F.col("task") == "classification", F.col("_accuracy")).otherwise(F.col("_rmse")).alias("logged_value"),
        "champion_value",
        F.col("best.version").alias("best_version"),
        F.col("best.value").alias("best_value"),
        "compared",
        F.when(F.col("champion_value").isNotNull(), F.col("best.version") == F.col("champion.version")).alias("upheld"),
    )


def roll_back(versions: DataFrame, log: DataFrame, min_requests: int = 10) -> tuple[DataFrame, DataFrame]:
    """The report on each serving version, and the model versions after all rollbacks.

    A version fails if at least 5 % of at least ``min_requests`` requests failed.
    The newest earlier champion that does not fail takes its place.
    """
    requests = log.groupBy("model_name", F.col("model_version").alias("version")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("error_type").isNotNull()).alias("failures")
    )
    state = versions.join(requests, ["model_name", "version"], "left").na.fill(0, ["requests", "failures"])
    # whole hundredths of a percent, rounded half up without binary fractions
    state = state.withColumn("share", F.when(F.col("requests") > 0, F.expr("(failures * 20000 + requests) div (2 * nullif(requests, 0))")))
    state = state.withColumn("failing", (F.col("requests") >= min_requests) & F.coalesce(F.col("share") >= FAILING, F.lit(False)))
    replaced = (F.col("stage") == "Archived") & (F.try_element_at("tags", F.lit("reason")) == "replaced_by_better_model")
    earlier = state.where(((F.col("stage") == "Production") | replaced) & ~F.col("failing")).select("model_name", "version")
    serving = _in_service(state, "requests", "failures", "share", "failing").select("model_name", "champion.*")
    fallback = (
        earlier.join(serving.where("failing").select("model_name", F.col("version").alias("_top")), "model_name")
        .where("version < _top").groupBy("model_name").agg(F.max("version").alias("fallback_version"))
    )
    outcome = F.when(~F.col("failing"), "kept").when(F.col("fallback_version").isNotNull(), "rolled_back").otherwise("no_fallback")
    report = serving.join(fallback, "model_name", "left").select(
        "model_name", "version", "requests", "failures", (F.col("share").cast("decimal(7,0)") / 100).cast("decimal(5,2)").alias("error_pct"),
        outcome.alias("outcome"), "fallback_version",
    )
    back = (F.col("version") == F.col("fallback_version")) & (F.col("stage") != "Production")
    out = (F.col("version") > F.col("fallback_version")) & (F.col("stage") == "Production")

    def tagged(status: str, reason: str) -> Column:
        kept = F.map_filter(F.coalesce("tags", F.create_map().cast("map<string,string>")), lambda k, _: ~k.isin("status", "reason"))
        return F.map_concat(kept, F.create_map(F.lit("status"), F.lit(status), F.lit("reason"), F.lit(reason)))

    after = versions.join(fallback, "model_name", "left").withColumns({
        "stage": F.when(back, "Production").when(out, "Archived").otherwise(F.col("stage")),
        "tags": F.when(back, tagged("champion", "restored")).when(out, tagged("archived", "failed_requests")).otherwise(F.col("tags")),
    })
    return report, after.select(*versions.columns)


def registry_roll_back(spark: SparkSession, root: str, min_requests: int = 10) -> DataFrame:
    """Replace each serving version that fails on live requests, and write the new versions table."""
    report, after = roll_back(load(spark, root, "model_versions"), load(spark, root, "prediction_log"), min_requests)
    after.write.parquet(workspace(spark, "registry_roll_back") + "/model_versions")
    return report


REGISTRY_RECHECK_CHAMPIONS_SQL = """
WITH s AS (SELECT * FROM holdout_scores WHERE label IS NOT NULL AND prediction IS NOT NULL),
m AS (
  SELECT run_id, task, CASE task WHEN 'classification' THEN avg(CAST(label = prediction AS INTEGER)) ELSE sqrt(avg((prediction - label) ^ 2)) END AS value
  FROM s WHERE task IN ('classification', 'regression') GROUP BY run_id, task
), champ AS (
  SELECT model_name, max(version) AS cv, arg_max(run_id, version) AS crun FROM model_versions WHERE stage = 'Production' GROUP BY model_name
), c AS (
  SELECT v.model_name, v.version, m.task, m.value, champ.cv, champ.crun,
    row_number() OVER (PARTITION BY v.model_name, m.task
      ORDER BY CASE m.task WHEN 'classification' THEN -m.value ELSE m.value END, v.version <> champ.cv, v.version) AS place
  FROM model_versions v JOIN m USING (run_id) JOIN champ USING (model_name)
  WHERE EXISTS (SELECT 1 FROM runs r WHERE r.run_id = v.run_id AND r.state = 'FINISHED')
), g AS (
  SELECT model_name, task, cv, crun, max(value) FILTER (WHERE version = cv) AS champion_value,
    max(version) FILTER (WHERE place = 1) AS best_version, max(value) FILTER (WHERE place = 1) AS best_value, count(*) AS compared
  FROM c GROUP BY model_name, task, cv, crun
), l AS (SELECT g.*, r.metrics[CASE task WHEN 'classification' THEN 'accuracy' ELSE 'rmse' END] AS logged FROM g LEFT JOIN runs r ON r.run_id = g.crun)
SELECT model_name, task, cv AS champion_version, CASE WHEN NOT isnan(logged) THEN logged END AS logged_value, champion_value,
  best_version, best_value, compared, CASE WHEN champion_value IS NOT NULL THEN best_version = cv END AS upheld
FROM l
"""

REGISTRY_ROLL_BACK_SQL = """
WITH s AS (
  SELECT v.model_name, v.version, v.stage, v.tags['reason'] AS reason, count(p.model_name) AS requests, count(p.error_type) AS failures
  FROM model_versions v LEFT JOIN prediction_log p ON p.model_name = v.model_name AND p.model_version = v.version GROUP BY ALL
), e AS (
  SELECT *, CASE WHEN requests > 0 THEN CAST((failures * 20000 + requests) // (2 * requests) AS INTEGER) END AS share FROM s
), f AS (SELECT *, requests >= 10 AND share >= 500 AS failing FROM e),
top AS (SELECT * FROM f WHERE stage = 'Production' QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC) = 1),
r AS (
  SELECT top.*, (
    SELECT max(o.version) FROM f o WHERE top.failing AND o.model_name = top.model_name AND o.version < top.version AND NOT o.failing
      AND (o.stage = 'Production' OR (o.stage = 'Archived' AND o.reason = 'replaced_by_better_model'))
  ) AS fallback_version FROM top
)
SELECT model_name, version, requests, failures, CAST(share / 100 AS DECIMAL(5,2)) AS error_pct,
  CASE WHEN NOT failing THEN 'kept' WHEN fallback_version IS NOT NULL THEN 'rolled_back' ELSE 'no_fallback' END AS outcome, fallback_version
FROM r
"""
