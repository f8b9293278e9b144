"""Monitoring jobs over the prediction log and the load-test request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcycle.context import load, workspace
from tabcycle.operators.ranking import rank_within

# Standard latency bucket bounds of the scoring service, in seconds, as text.
LATENCY_BOUNDS = ["0.005", "0.01", "0.025", "0.05", "0.075", "0.1", "0.25", "0.5", "0.75", "1", "2.5", "5", "7.5", "10"]


def prediction_counts(log: DataFrame) -> DataFrame:
    """Predictions per (model, version, predicted value) and errors per type."""
    ok = log.where(F.col("error_type").isNull())
    err = log.where(F.col("error_type").isNotNull())
    preds = ok.groupBy("model_name", "model_version", F.col("prediction").alias("value")).agg(
        F.count("*").alias("rows")
    )
    errs = err.groupBy(F.col("error_type").alias("value")).agg(F.count("*").alias("rows"))
    return preds.select(F.lit("prediction").alias("kind"), "model_name", "model_version", "value", "rows").unionByName(
        errs.select(
            F.lit("error").alias("kind"),
            F.lit(None).cast("string").alias("model_name"),
            F.lit(None).cast("int").alias("model_version"),
            "value",
            "rows",
        )
    )


def latency_histogram(log: DataFrame, bounds=LATENCY_BOUNDS) -> DataFrame:
    """Cumulative ``<=`` buckets per model version, one aggregate pass."""
    ok = log.where(F.col("error_type").isNull())
    aggs = [F.count_if(F.col("duration_s") <= F.lit(float(b))).alias(f"b{i}") for i, b in enumerate(bounds)]
    wide = ok.groupBy("model_name", "model_version").agg(
        *aggs, F.sum("duration_s").alias("sum_s"), F.count("*").alias("count")
    )
    pairs = ", ".join(f"'{b}', b{i}" for i, b in enumerate(bounds)) + ", '+Inf', `count`"
    return wide.selectExpr(
        "model_name", "model_version", f"stack({len(bounds) + 1}, {pairs}) as (le, bucket_count)", "sum_s", "`count`"
    ).select("model_name", "model_version", "le", F.col("bucket_count").cast("long"), "sum_s", F.col("count").cast("long"))


def exact_p95(requests: DataFrame) -> DataFrame:
    """Nearest-rank 95th percentile of the latency per scenario.

    Latencies are ranked across range partitions, so one busy scenario never
    has to fit a single task.
    """
    known = requests.where(F.col("latency_ms").isNotNull()).select("scenario", "latency_ms")
    ranked = rank_within(known, ["scenario"], ["latency_ms"], "rank")
    sizes = ranked.groupBy(F.col("scenario").alias("_scenario")).agg(F.max("rank").alias("n"))
    return (
        ranked.join(sizes, F.col("scenario").eqNullSafe(F.col("_scenario")))
        .where(F.col("rank") * 100 >= F.col("n") * 95)
        .groupBy("_scenario")
        .agg(F.min("latency_ms").cast("double").alias("p95_ms"))
    )


def load_summary(requests: DataFrame, exact: bool = True) -> DataFrame:
    """Per scenario: requests, failures, error %, requests/s, mean and p95 latency.

    The exact p95 is the nearest-rank value; the approximate one is
    ``percentile_approx`` with accuracy 10,000, whose rank error is at most
    n / 10,000.
    """
    p95 = [] if exact else [F.percentile_approx("latency_ms", 0.95, 10000).cast("double").alias("p95_ms")]
    span = F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))
    agg = requests.groupBy("scenario").agg(
        F.first("users").alias("users"),
        F.first("replicas").alias("replicas"),
        F.first("cpu").alias("cpu"),
        F.first("memory_mb").alias("memory_mb"),
        F.count("*").alias("requests"),
        F.count_if("failed").alias("failures"),
        (span / 1e6).alias("_span"),
        F.avg("latency_ms").alias("mean_ms"),
        *p95,
    )
    if exact:
        agg = agg.join(exact_p95(requests), F.col("scenario").eqNullSafe(F.col("_scenario")), "left")
    return agg.select(
        "scenario", "users", "replicas", "cpu", "memory_mb",
        F.col("requests").cast("long"),
        F.col("failures").cast("long"),
        F.round(F.lit(100.0).cast("decimal(20,6)") * F.col("failures") / F.col("requests"), 2).cast("decimal(5,2)").alias("error_pct"),
        F.when(F.col("_span") > 0, F.col("requests") / F.col("_span")).alias("rps"),
        "mean_ms",
        "p95_ms",
    )


def grade_load(summary: DataFrame) -> DataFrame:
    """Grade error %, highest load under 5 % per configuration, and the error
    change against the next lower CPU at the same users and replicas."""
    cfg = Window.partitionBy("replicas", "cpu", "memory_mb")
    graded = summary.select(
        "scenario", "users", "replicas", "cpu", "memory_mb", "error_pct",
        F.when(F.col("error_pct") < 1, "ok").when(F.col("error_pct") < 5, "warn").otherwise("fail").alias("grade"),
        F.max(F.when(F.col("error_pct") < 5, F.col("users"))).over(cfg).cast("int").alias("max_users_under_5"),
    )
    lower = summary.select(
        F.col("users").alias("_u"), F.col("replicas").alias("_r"), F.col("cpu").alias("_cpu"),
        F.col("error_pct").alias("_e"),
    )
    j = graded.join(lower, (F.col("_u") == F.col("users")) & (F.col("_r") == F.col("replicas")) & (F.col("_cpu") < F.col("cpu")), "left")
    best = j.groupBy("scenario", "error_pct", "grade", "max_users_under_5").agg(
        F.max_by("_e", "_cpu").alias("_prev")
    )
    return best.select(
        "scenario", "error_pct", "grade", "max_users_under_5",
        (F.col("error_pct") - F.col("_prev")).cast("decimal(6,2)").alias("error_change"),
    )


def monitor_prediction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Logged predictions per model version and value, and errors per type."""
    return prediction_counts(load(spark, root, "prediction_log"))


def monitor_latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative scoring-latency histograms per model version."""
    return latency_histogram(load(spark, root, "prediction_log"))


def monitor_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per load-test scenario: volume, rate, mean and true p95 latency, error %."""
    return load_summary(load(spark, root, "load_requests"), exact=True)


def monitor_load_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    """As the exact summary, with a bounded-rank-error p95."""
    return load_summary(load(spark, root, "load_requests"), exact=False).drop("users", "replicas", "cpu", "memory_mb")


def monitor_load_grading(spark: SparkSession, root: str) -> DataFrame:
    """Grade each scenario's error rate and compare configurations."""
    return grade_load(load_summary(load(spark, root, "load_requests"), exact=False))


def monitor_prediction_retention(
    spark: SparkSession, root: str, now: dt.datetime | None = None, days: int = 30
) -> DataFrame:
    """Keep predictions at most ``days`` old (and runs ``2 * days``); rewrite both logs.

    Without ``now`` the newest logged time is used.
    """
    log = load(spark, root, "prediction_log")
    runs = load(spark, root, "runs")
    now_col = F.lit(now) if now is not None else F.lit(log.agg(F.max("ts")).first()[0])

    def keep(df, col, d):
        return df.where(F.col(col).isNull() | (F.col(col) >= now_col - F.make_dt_interval(F.lit(d))))

    ws = workspace(spark, "retention")
    kept = keep(log, "ts", days)
    kept.write.mode("overwrite").parquet(ws + "/prediction_log")
    keep(runs, "created_at", 2 * days).write.mode("overwrite").parquet(ws + "/runs")
    return spark.read.parquet(ws + "/prediction_log").select(
        "prediction_id", "ts", "model_name", "model_version", "prediction", "error_type"
    )


MONITOR_PREDICTION_COUNTS_SQL = """
SELECT 'prediction' AS kind, model_name, model_version, prediction AS value, count(*) AS rows
FROM prediction_log WHERE error_type IS NULL GROUP BY model_name, model_version, prediction
UNION ALL
SELECT 'error', NULL, NULL, error_type, count(*) FROM prediction_log WHERE error_type IS NOT NULL GROUP BY error_type
"""

MONITOR_LATENCY_HISTOGRAM_SQL = """
WITH b(le, bound) AS (VALUES ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05), ('0.075', 0.075),
  ('0.1', 0.1), ('0.25', 0.25), ('0.5', 0.5), ('0.75', 0.75), ('1', 1.0), ('2.5', 2.5), ('5', 5.0), ('7.5', 7.5),
  ('10', 10.0), ('+Inf', 'inf'::DOUBLE)),
ok AS (SELECT * FROM prediction_log WHERE error_type IS NULL),
v AS (SELECT model_name, model_version, sum(duration_s) AS sum_s, count(*) AS cnt FROM ok GROUP BY ALL)
SELECT v.model_name, v.model_version, b.le,
  (SELECT count(*) FROM ok WHERE ok.model_name = v.model_name AND ok.model_version = v.model_version
     AND (b.le = '+Inf' OR ok.duration_s <= b.bound)) AS bucket_count,
  v.sum_s, v.cnt AS count
FROM v, b
"""

MONITOR_LOAD_SUMMARY_SQL = """
SELECT scenario, first(users) AS users, first(replicas) AS replicas, first(cpu) AS cpu, first(memory_mb) AS memory_mb,
  count(*) AS requests, count(*) FILTER (WHERE failed) AS failures,
  CAST(round(100.0 * count(*) FILTER (WHERE failed) / count(*), 2) AS DECIMAL(5,2)) AS error_pct,
  CASE WHEN epoch_us(max(ts)) - epoch_us(min(ts)) > 0 THEN count(*) / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) END AS rps,
  avg(latency_ms) AS mean_ms,
  quantile_disc(latency_ms, 0.95) AS p95_ms
FROM load_requests GROUP BY scenario
"""

MONITOR_LOAD_GRADING_SQL = """
WITH s AS (""" + MONITOR_LOAD_SUMMARY_SQL + """),
g AS (
  SELECT *, CASE WHEN error_pct < 1 THEN 'ok' WHEN error_pct < 5 THEN 'warn' ELSE 'fail' END AS grade,
    max(CASE WHEN error_pct < 5 THEN users END) OVER (PARTITION BY replicas, cpu, memory_mb) AS max_users_under_5
  FROM s
)
SELECT g.scenario, g.error_pct, g.grade, g.max_users_under_5,
  CAST(g.error_pct - (SELECT arg_max(p.error_pct, p.cpu) FROM s p WHERE p.users = g.users AND p.replicas = g.replicas AND p.cpu < g.cpu) AS DECIMAL(6,2)) AS error_change
FROM g
"""

MONITOR_PREDICTION_RETENTION_SQL = """
SELECT prediction_id, ts, model_name, model_version, prediction, error_type FROM prediction_log
WHERE ts IS NULL OR ts >= (SELECT max(ts) FROM prediction_log) - INTERVAL 30 DAY
"""
