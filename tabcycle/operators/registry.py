"""Run history and model registry as table operations.

``runs`` and ``model_versions`` are ordinary tables; every decision
(best run, next version, promotion, champion/challenger) is a grouped
aggregate or window per model name, so one job handles any number of models.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RUNS_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("experiment", StringType()),
        StructField("model_name", StringType()),
        StructField("batch_id", StringType()),
        StructField("state", StringType()),
        StructField("params", MapType(StringType(), StringType())),
        StructField("metrics", MapType(StringType(), DoubleType())),
        StructField("tags", MapType(StringType(), StringType())),
        StructField("n_train", LongType()),
        StructField("n_test", LongType()),
        StructField("artifact_path", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

VERSIONS_SCHEMA = StructType(
    [
        StructField("model_name", StringType()),
        StructField("version", IntegerType()),
        StructField("run_id", StringType()),
        StructField("stage", StringType()),
        StructField("description", StringType()),
        StructField("tags", MapType(StringType(), StringType())),
        StructField("created_at", TimestampType()),
    ]
)


def metric_value(name: str):
    """``metrics[name]`` with NaN treated as missing."""
    v = F.try_element_at(F.col("metrics"), F.lit(name))
    return F.when(~F.isnan(v), v)


def new_run(
    spark: SparkSession,
    experiment: str,
    model_name: str,
    params: Mapping[str, str],
    metrics: Mapping[str, float],
    tags: Mapping[str, str],
    n_train: int | None,
    n_test: int | None,
    artifact_path: str | None,
    batch_id: str | None = None,
    state: str = "FINISHED",
    run_id: str | None = None,
) -> DataFrame:
    """A one-row runs table for a finished fit."""
    rid = run_id or uuid.uuid4().hex
    row = (
        rid, experiment, model_name, batch_id, state,
        {k: str(v) for k, v in params.items()},
        {k: float(v) for k, v in metrics.items()},
        dict(tags), n_train, n_test, artifact_path, None,
    )
    return spark.createDataFrame([row], RUNS_SCHEMA).withColumn("created_at", F.current_timestamp())


def next_version(versions: DataFrame, model_name: str) -> int:
    top = versions.where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
    return (top or 0) + 1


def register_versions(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Finished runs with no version yet become versions max + 1, max + 2, ...
    of their model, in created_at order (ties by run_id), stage ``None``."""
    new = runs.where(F.col("state") == "FINISHED").join(versions.select("run_id"), "run_id", "left_anti")
    top = versions.groupBy("model_name").agg(F.max("version").alias("_top"))
    w = Window.partitionBy("model_name").orderBy("created_at", "run_id")
    return (
        new.join(top, "model_name", "left")
        .withColumn("version", (F.coalesce("_top", F.lit(0)) + F.row_number().over(w)).cast("int"))
        .select(
            "model_name",
            "version",
            "run_id",
            F.lit("None").alias("stage"),
            F.lit(None).cast("string").alias("description"),
            F.create_map().cast("map<string,string>").alias("tags"),
            "created_at",
        )
    )


def best_run(runs: DataFrame, metric: str, by: str = "model_name") -> DataFrame:
    """Per group, the finished run with the highest metric (ties: earlier
    created_at, then smaller run_id), found by one aggregate."""
    scored = runs.where(F.col("state") == "FINISHED").withColumn("value", metric_value(metric)).where(
        F.col("value").isNotNull()
    )
    # the smallest (-value, created_at, run_id) is the winner
    order = F.struct((-F.col("value")).alias("v"), F.col("created_at"), F.col("run_id"))
    agg = scored.groupBy(by).agg(
        F.min_by(F.struct("run_id", "value", "created_at"), order).alias("w"),
        F.count("*").alias("runs_considered"),
    )
    return agg.select(by, "w.run_id", "w.value", "w.created_at", F.col("runs_considered").cast("long"))


def resolve_model(versions: DataFrame, runs: DataFrame, version: int | None = None) -> DataFrame:
    """Which version serves each model: an explicit version, else the highest
    Production, else the highest Staging; with its run's metrics."""
    if version is not None:
        chosen = versions.where(F.col("version") == version).groupBy("model_name").agg(
            F.max_by(F.struct("version", "stage", "run_id"), "version").alias("v")
        )
    else:
        prio = F.when(F.col("stage") == "Production", 2).when(F.col("stage") == "Staging", 1)
        chosen = (
            versions.withColumn("_p", prio)
            .where(F.col("_p").isNotNull())
            .groupBy("model_name")
            .agg(F.max_by(F.struct("version", "stage", "run_id"), F.struct("_p", "version")).alias("v"))
        )
    chosen = chosen.select("model_name", "v.version", "v.stage", "v.run_id")
    return chosen.join(runs.select("run_id", "metrics"), "run_id", "left").select(
        "model_name", "version", "stage", "run_id", "metrics"
    )


def promote_best(versions: DataFrame, runs: DataFrame, metric: str) -> DataFrame:
    """The best run among runs with a version of each model gets that version
    (its highest) promoted to Production; other Production versions of the
    model are archived. Adds ``deciding_value`` on the winner's row."""
    registered = runs.join(versions.select("run_id", "model_name").distinct(), ["run_id", "model_name"], "left_semi")
    winners = best_run(registered, metric).select(
        "model_name", F.col("run_id").alias("_win_run"), F.col("value").alias("_win_value")
    )
    win_version = (
        versions.join(winners, (versions.model_name == winners.model_name) & (versions.run_id == winners._win_run))
        .groupBy(versions.model_name)
        .agg(F.max("version").alias("_win_version"), F.first("_win_value").alias("_win_value"))
    )
    v = versions.join(win_version, "model_name", "left")
    is_win = F.col("version") == F.col("_win_version")
    stage = (
        F.when(F.col("_win_version").isNull(), F.col("stage"))
        .when(is_win, F.lit("Production"))
        .when(F.col("stage") == "Production", F.lit("Archived"))
        .otherwise(F.col("stage"))
    )
    earlier = F.map_filter(
        F.coalesce(F.col("tags"), F.create_map().cast("map<string,string>")), lambda k, _v: k != f"deciding_{metric}"
    )
    return v.select(
        "model_name",
        "version",
        "run_id",
        stage.alias("stage"),
        F.when(is_win, F.col("_win_value")).alias("deciding_value"),
        "description",
        F.when(is_win, F.map_concat(earlier, F.create_map(F.lit(f"deciding_{metric}"), F.col("_win_value").cast("string"))))
        .otherwise(F.col("tags"))
        .alias("tags"),
        "created_at",
    )


def challenge(
    versions: DataFrame,
    runs: DataFrame,
    name_prefix: str,
    metric: str = "rmse",
    min_improvement: float = 0.05,
) -> tuple[DataFrame, DataFrame]:
    """Champion/challenger per model: the newest ``None`` version challenges
    the highest ``Production`` one on a lower-is-better metric.

    Returns ``(decisions, new_versions)``; the loser is archived and both get
    ``status`` and ``reason`` tags.
    """
    mine = versions.where(F.col("model_name").startswith(name_prefix))
    with_metric = mine.join(
        runs.select("run_id", metric_value(metric).alias("m")), "run_id", "left"
    )
    cand = (
        with_metric.where(F.col("stage") == "None")
        .groupBy("model_name")
        .agg(F.max_by(F.struct("version", "m"), "version").alias("c"))
    )
    champ = (
        with_metric.where(F.col("stage") == "Production")
        .groupBy("model_name")
        .agg(F.max_by(F.struct("version", "m"), "version").alias("p"))
    )
    d = cand.join(champ, "model_name", "left").where(F.col("c.m").isNotNull())
    outcome = (
        F.when(F.col("p").isNull(), "promoted_first_model")
        .when(F.col("p.m").isNull(), "promoted_no_metric_in_prod")
        .when(F.col("c.m") < F.col("p.m") * (1 - min_improvement), "promoted")
        .otherwise("not_promoted")
    )
    promoted = F.col("outcome") != "not_promoted"
    decisions = d.select(
        "model_name",
        F.col("c.version").alias("candidate_version"),
        F.col("p.version").alias("champion_version"),
        F.col("c.m").alias("candidate_rmse" if metric == "rmse" else f"candidate_{metric}"),
        F.col("p.m").alias("champion_rmse" if metric == "rmse" else f"champion_{metric}"),
        outcome.alias("outcome"),
    ).select(
        "*",
        F.when(promoted, "Production").otherwise("Archived").alias("candidate_stage"),
        F.when(F.col("champion_version").isNull(), F.lit(None))
        .when(promoted, "Archived")
        .otherwise("Production")
        .alias("champion_stage"),
    )
    upd = decisions.select(
        "model_name", "candidate_version", "champion_version", "outcome", "candidate_stage", "champion_stage"
    )
    v = versions.join(upd, "model_name", "left")
    is_cand = F.col("version") == F.col("candidate_version")
    is_champ = F.col("version") == F.col("champion_version")
    kept = F.map_filter(
        F.coalesce(F.col("tags"), F.create_map().cast("map<string,string>")), lambda k, _v: ~k.isin("status", "reason")
    )
    status_c = F.when(F.col("candidate_stage") == "Production", "promoted").otherwise("rejected")
    status_p = F.when(F.col("champion_stage") == "Archived", "replaced").otherwise("champion")
    new_versions = v.select(
        "model_name",
        "version",
        "run_id",
        F.when(is_cand, F.col("candidate_stage"))
        .when(is_champ, F.col("champion_stage"))
        .otherwise(F.col("stage"))
        .alias("stage"),
        "description",
        F.when(is_cand, F.map_concat(kept, F.create_map(F.lit("status"), status_c, F.lit("reason"), F.col("outcome"))))
        .when(is_champ, F.map_concat(kept, F.create_map(F.lit("status"), status_p, F.lit("reason"), F.col("outcome"))))
        .otherwise(F.col("tags"))
        .alias("tags"),
        "created_at",
    )
    return decisions, new_versions


def recent_runs(runs: DataFrame, n: int = 20, by: str = "experiment") -> DataFrame:
    """The n newest runs per group (ties by run_id descending), ranked from 1."""
    w = Window.partitionBy(by).orderBy(F.desc("created_at"), F.desc("run_id"))
    return (
        runs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(by, F.col("rank").cast("int"), "run_id", "model_name", "state", "created_at", "metrics")
    )


def merge_versions(versions: DataFrame, changed: DataFrame) -> DataFrame:
    """Replace rows of ``versions`` by (model_name, version) with ``changed``."""
    keep = versions.join(changed.select("model_name", "version"), ["model_name", "version"], "left_anti")
    return keep.unionByName(changed.select(*versions.columns))


def unique_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
