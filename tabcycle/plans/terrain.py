"""Terrain workload: collect polled samples without duplicates, type the
dirty text into integers, grow the wilderness-area dictionary, and decide
when enough new rows arrived to retrain."""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load, workspace
from tabcycle.functions.scalar import extract_code, fingerprint, is_sentinel, parse_number, seeded_hash, trunc_int
from tabcycle.operators.clean import Rule, not_in_history, rule_counts, validate_rows
from tabcycle.operators.features import balanced_weights, stratified_split
from tabcycle.operators.ranking import global_rank
from tabcycle.sources.envelopes import unpack_positional

# The 13 positional values of a terrain sample, in feed order; the last is the label.
COLUMNS = [
    "elevation", "aspect", "slope", "horizontal_distance_to_hydrology", "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways", "hillshade_9am", "hillshade_noon", "hillshade_3pm",
    "horizontal_distance_to_fire_points", "wilderness_area", "soil_type", "cover_type",
]
NUMERIC = [c for c in COLUMNS if c not in ("wilderness_area", "soil_type")]
FEATURES = COLUMNS[:-1]
LABEL = "cover_type"
EXPERIMENT = "terrain-cover"
MODEL_NAME = "cover-classifier"


# ---------------------------------------------------------------- collection


def feed_rows(feed: DataFrame) -> DataFrame:
    """Feed envelopes unpacked into positional rows with their fingerprint."""
    rows = unpack_positional(feed, ["served_at", "batch_number"], COLUMNS)
    return rows.withColumn("data_hash", fingerprint([F.col(c) for c in COLUMNS]))


def history_hashes(raw: DataFrame) -> DataFrame:
    return raw.select(fingerprint(COLUMNS).alias("data_hash"))


def collect_new_rows(feed: DataFrame, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``feed`` whose fingerprint is neither in history nor in an
    earlier feed row (served_at, batch_number, position order); rows of other
    than 13 values fail. Returns ``(landed, per_envelope_report)``."""
    rows = feed_rows(feed)
    good = rows.where(F.col("n_values") == len(COLUMNS))
    order = F.struct("served_at", "batch_number", "position")
    first = good.groupBy("data_hash").agg(
        F.min_by(F.struct("served_at", "batch_number", "position", *COLUMNS), order).alias("r")
    )
    unseen = not_in_history(first, history_hashes(raw), "data_hash")
    landed = unseen.select("data_hash", "r.*")
    key = ["served_at", "batch_number"]
    # counted apart, since a re-delivered envelope repeats the place of each landed row
    outcome = F.when(F.col("n_values") != len(COLUMNS), "failed")
    report = (
        rows.select(*key, F.lit(1).alias("row"), outcome.alias("outcome"))
        .unionByName(landed.select(*key, F.lit(0).alias("row"), F.lit("inserted").alias("outcome")))
        .groupBy(*key)
        .agg(
            F.sum("row").alias("received"),
            F.count_if(F.col("outcome") == "inserted").alias("inserted"),
            F.count_if(F.col("outcome") == "failed").alias("failed"),
        )
        .withColumn("duplicated", F.col("received") - F.col("inserted") - F.col("failed"))
    )
    return landed, report


def new_batch_id(now: dt.datetime | None = None) -> str:
    """Date plus eight hex digits, as terrain batches are named."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%d}_{uuid.uuid4().hex[:8]}"


def terrain_collect(spark: SparkSession, root: str) -> DataFrame:
    """Land unseen feed rows into raw terrain with status raw and a new batch id."""
    feed = load(spark, root, "terrain_feed")
    raw = load(spark, root, "terrain_raw")
    landed, report = collect_new_rows(feed, raw)
    ws = workspace(spark, "terrain_collect")
    report.write.mode("overwrite").parquet(ws + "/collect_report")
    top = raw.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    staged = global_rank(landed, ["served_at", "batch_number", "position", "data_hash"], "_n")
    staged.select(
        (F.lit(top) + F.col("_n")).alias("id"),
        F.lit(new_batch_id()).alias("batch_id"),
        F.current_timestamp().alias("created_at"),
        *COLUMNS,
        F.lit("raw").alias("processing_status"),
        "data_hash",
    ).write.mode("append").parquet(ws + "/terrain_raw_landed")
    return staged.select("data_hash", "served_at", "batch_number", "position", *COLUMNS)


# ------------------------------------------------------------- dictionary


def area_values(rows: DataFrame) -> DataFrame:
    """Trimmed, non-sentinel wilderness-area text with its row id."""
    v = F.trim(F.col("wilderness_area"))
    return rows.select("id", v.alias("v")).where(~is_sentinel("v"))


def extend_dictionary(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The dictionary with every unmatched area of ``rows`` appended.

    Matching ignores case; each new case-insensitive value gets the next code
    in order of its lowest row id, spelled as on that row. Existing codes
    never change, and running again adds nothing.
    """
    vals = area_values(rows).groupBy(F.lower("v").alias("k")).agg(
        F.min_by("v", "id").alias("wilderness_area_text"), F.min("id").alias("_first")
    )
    known = dictionary.select(F.lower("wilderness_area_text").alias("k"))
    new = vals.join(known, "k", "left_anti")
    top = dictionary.agg(F.max("wilderness_area_numeric")).first()[0]
    start = -1 if top is None else top
    ranked = global_rank(new, ["_first", "k"], "_r")
    added = ranked.select(
        "wilderness_area_text", (F.lit(start) + F.col("_r")).cast("int").alias("wilderness_area_numeric")
    )
    return dictionary.select("wilderness_area_text", "wilderness_area_numeric").unionByName(added)


def terrain_extend_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Add every new area found in raw rows still marked raw; write the result."""
    raw = load(spark, root, "terrain_raw").where(F.col("processing_status") == "raw")
    out = extend_dictionary(raw, load(spark, root, "wilderness_areas"))
    path = workspace(spark, "terrain_dictionary") + "/wilderness_areas"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ typing


def _numeric(c: str) -> tuple[Column, Column]:
    """(value, failed) for a numeric text column: sentinels give 0, parsed
    numbers are truncated toward zero, unparsable text gives 0 and fails."""
    t = F.trim(F.col(c))
    parsed = trunc_int(parse_number(t))
    sentinel = is_sentinel(t)
    return F.when(sentinel, 0).otherwise(F.coalesce(parsed, F.lit(0))).cast("int"), (~sentinel & parsed.isNull())


def type_rows(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Typed integers for every raw row, with the list of unparsable columns.

    The area code comes from a case-insensitive join against the (already
    extended) dictionary, which is small and broadcast by the planner.
    """
    exprs, errors = [], []
    for c in NUMERIC:
        v, bad = _numeric(c)
        exprs.append(v.alias(c))
        errors.append(F.when(bad, F.lit(c)))
    soil = F.when(is_sentinel(F.trim("soil_type")), 0).otherwise(extract_code(F.trim("soil_type"))).cast("int")
    dct = dictionary.select(F.lower("wilderness_area_text").alias("_k"), F.col("wilderness_area_numeric").alias("_code"))
    keyed = rows.withColumn("_k", F.when(~is_sentinel(F.trim("wilderness_area")), F.lower(F.trim("wilderness_area"))))
    joined = keyed.join(dct, "_k", "left")
    return joined.select(
        F.col("id").cast("long").alias("raw_id"),
        "batch_id",
        *exprs[:10],
        F.coalesce("_code", F.lit(0)).cast("int").alias("wilderness_area"),
        soil.alias("soil_type"),
        exprs[10],
        F.array_compact(F.array(*errors)).alias("errors"),
    ).select("raw_id", "batch_id", *COLUMNS, "errors")


def preprocess(rows: DataFrame, dictionary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extend the dictionary from ``rows`` and type them. Returns ``(typed, dictionary)``."""
    extended = extend_dictionary(rows, dictionary)
    return type_rows(rows, extended), extended


def terrain_preprocess(spark: SparkSession, root: str) -> DataFrame:
    """Type raw rows still marked raw, code their areas, mark them processed."""
    raw = load(spark, root, "terrain_raw")
    todo = raw.where(F.col("processing_status") == "raw")
    typed, extended = preprocess(todo, load(spark, root, "wilderness_areas"))
    ws = workspace(spark, "terrain_preprocess")
    extended.write.mode("overwrite").parquet(ws + "/wilderness_areas")
    extended = spark.read.parquet(ws + "/wilderness_areas")
    typed = type_rows(todo, extended)
    typed.withColumn("processing_status", F.lit("preprocessed")).write.mode("overwrite").parquet(ws + "/terrain_clean")
    out = spark.read.parquet(ws + "/terrain_clean")
    out.agg(F.count_if(~F.col(LABEL).between(0, 6)).alias("cover_type_warnings")).write.mode("overwrite").parquet(
        ws + "/warnings"
    )
    raw.withColumn(
        "processing_status",
        F.when(F.col("processing_status") == "raw", "processed").otherwise(F.col("processing_status")),
    ).write.mode("overwrite").parquet(ws + "/terrain_raw")
    return out.drop("processing_status")


def parse_rejects(rows: DataFrame) -> Column:
    """True when a numeric column holds non-empty, non-sentinel unparsable text."""
    bad = F.lit(False)
    for c in NUMERIC:
        bad = bad | _numeric(c)[1]
    return bad


def terrain_standalone_preprocess(spark: SparkSession, root: str) -> DataFrame:
    """Type every raw row, rejecting rows with unparsable numbers; the
    dictionary grows only from kept rows."""
    raw = load(spark, root, "terrain_raw")
    missing = [c for c in COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"terrain rows lack columns: {missing}")
    kept = raw.where(~parse_rejects(raw))
    typed, extended = preprocess(kept, load(spark, root, "wilderness_areas"))
    ws = workspace(spark, "terrain_standalone")
    extended.write.mode("overwrite").parquet(ws + "/wilderness_areas")
    raw.agg(
        F.count_if(~parse_rejects(raw)).alias("processed"), F.count_if(parse_rejects(raw)).alias("rejected")
    ).write.mode("overwrite").parquet(ws + "/report")
    return typed.drop("batch_id", "errors")


def typed_all(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    raw = load(spark, root, "terrain_raw")
    if where is not None:
        raw = raw.where(where)
    return preprocess(raw, load(spark, root, "wilderness_areas"))[0]


def terrain_rules() -> list[Rule]:
    def out(c, lo, hi):
        return ~F.col(c).between(lo, hi)

    return [
        Rule("aspect_range", out("aspect", 0, 360)),
        Rule("slope_range", out("slope", 0, 90)),
        Rule("hillshade_9am_range", out("hillshade_9am", 0, 255)),
        Rule("hillshade_noon_range", out("hillshade_noon", 0, 255)),
        Rule("hillshade_3pm_range", out("hillshade_3pm", 0, 255)),
        Rule("cover_type_range", out("cover_type", 0, 6), reject=False),
        Rule("parse_error", F.size("errors") > 0, reject=False),
    ]


def terrain_validate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Serving-range checks on typed terrain rows; writes a count per rule."""
    typed = typed_all(spark, root)
    rules = terrain_rules()
    rule_counts(typed, rules).write.mode("overwrite").parquet(workspace(spark, "terrain_validate") + "/rule_counts")
    return validate_rows(typed, "raw_id", rules)


def valid_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of all terrain passing the rejecting serving rules."""
    typed = typed_all(spark, root)
    cond = F.lit(True)
    for r in terrain_rules():
        if r.reject:
            cond = cond & ~F.coalesce(r.broken, F.lit(False))
    return typed.where(cond)


# ------------------------------------------------------------------- gates


def terrain_growth_gate(spark: SparkSession, root: str, min_increment: int = 100) -> DataFrame:
    """Train when processed rows minus the last run's train + test rows reach the minimum."""
    from tabcycle.operators.gates import growth_gate

    trainable = load(spark, root, "terrain_raw").where(F.col("processing_status") == "processed")
    return growth_gate(trainable, load(spark, root, "runs"), EXPERIMENT, min_increment)


def growth_replay(per_batch: DataFrame, min_increment: int) -> DataFrame:
    """Sequential growth gate over batches in order: each training resets the
    baseline. The recurrence runs over the per-batch aggregate (one row per
    batch) as a fold, so no row-level data meets in one task."""
    arr = F.array_sort(F.collect_list(F.struct("batch_id", "cum_rows")))
    acc0 = F.struct(
        F.lit(0).cast("long").alias("baseline"),
        F.array().cast("array<struct<batch_id:string,cum_rows:bigint,increment:bigint,decision:string,baseline_after:bigint>>").alias("out"),
    )

    def step(acc, x):
        inc = x["cum_rows"] - acc["baseline"]
        train = inc >= F.lit(min_increment)
        after = F.when(train, x["cum_rows"]).otherwise(acc["baseline"])
        row = F.struct(
            x["batch_id"].alias("batch_id"),
            x["cum_rows"].alias("cum_rows"),
            inc.alias("increment"),
            F.when(train, "train").otherwise("skip").alias("decision"),
            after.alias("baseline_after"),
        )
        return F.struct(after.alias("baseline"), F.concat(acc["out"], F.array(row)).alias("out"))

    folded = per_batch.agg(F.aggregate(arr, acc0, step).alias("f"))
    return folded.select(F.inline("f.out"))


def terrain_growth_replay(spark: SparkSession, root: str, min_increment: int = 100) -> DataFrame:
    """Which weekly terrain batches would have triggered retraining."""
    raw = load(spark, root, "terrain_raw")
    per = raw.groupBy("batch_id").agg(F.count_if(F.col("processing_status") != "failed").alias("n"))
    from pyspark.sql import Window

    per = per.withColumn(
        "cum_rows", F.sum("n").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)).cast("long")
    )
    return growth_replay(per, min_increment)


# ------------------------------------------------------------------ splits


def trainable_typed(spark: SparkSession, root: str) -> DataFrame:
    return typed_all(spark, root, F.col("processing_status") != "failed")


def split_rows(typed: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return stratified_split(typed, LABEL, "raw_id", test_size, seed)


def terrain_stratified_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Train/test with exact per-cover-type test quotas."""
    return split_rows(trainable_typed(spark, root).select("raw_id", LABEL), test_size, seed).select(
        "raw_id", LABEL, "split"
    )


def terrain_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of the training side."""
    train = split_rows(trainable_typed(spark, root).select("raw_id", LABEL)).where(F.col("split") == "train")
    return balanced_weights(train, LABEL).select(
        F.col(LABEL).cast("int"), F.col("rows").cast("long"), F.col("weight").cast("double")
    )


def slice_sample(df: DataFrame, key: str, index: int, slices: int = 10, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Rows of slice ``index`` of ``slices`` equal slices in key order, then an
    exact-size seeded sample without replacement. Two global ranks, no
    single-task sort."""
    n = df.count()
    size = n // slices
    k = math.floor(size * fraction)
    ranked = global_rank(df.select(key), [key], "_pos")
    part = ranked.where((F.col("_pos") > index * size) & (F.col("_pos") <= (index + 1) * size))
    sampled = global_rank(part, [seeded_hash(seed, key), F.col(key)], "_s")
    return sampled.where(F.col("_s") <= k).select(key)


def terrain_slice_sample(spark: SparkSession, root: str, index: int = 0, seed: int = 42) -> DataFrame:
    """An exact 10 % sample of one of ten equal id-ordered slices."""
    return slice_sample(load(spark, root, "terrain_raw").select(F.col("id").cast("long")), "id", index, 10, 0.1, seed)


_TYPED = """
WITH dict AS (SELECT * FROM wilderness_areas),
src AS (SELECT * FROM terrain_raw {where}),
vals AS (
  SELECT id, trim(wilderness_area, ' ') AS v FROM src
  WHERE wilderness_area IS NOT NULL AND lower(trim(wilderness_area, ' ')) NOT IN ('', 'nan', 'null', 'none')
), newv AS (
  SELECT lower(v) AS k, arg_min(v, id) AS txt, min(id) AS first_id FROM vals GROUP BY lower(v)
  HAVING lower(v) NOT IN (SELECT lower(wilderness_area_text) FROM dict)
), ext AS (
  SELECT wilderness_area_text, wilderness_area_numeric FROM dict
  UNION ALL
  SELECT txt, CAST(coalesce((SELECT max(wilderness_area_numeric) FROM dict), -1) + row_number() OVER (ORDER BY first_id, k) AS INTEGER) FROM newv
), typed AS (
  SELECT id AS raw_id, batch_id,
    {numeric},
    coalesce((SELECT e.wilderness_area_numeric FROM ext e WHERE lower(e.wilderness_area_text) = lower(trim(src.wilderness_area, ' '))
      AND lower(trim(src.wilderness_area, ' ')) NOT IN ('', 'nan', 'null', 'none')), 0) AS wilderness_area,
    CAST(CASE WHEN soil_type IS NULL OR lower(trim(soil_type, ' ')) IN ('', 'nan', 'null', 'none') THEN 0
      ELSE coalesce(TRY_CAST(nullif(regexp_extract(trim(soil_type, ' '), '[Cc]([0-9]+)', 1), '') AS INTEGER),
                    TRY_CAST(trunc(TRY_CAST(trim(soil_type, ' ') AS DOUBLE)) AS INTEGER), 0) END AS INTEGER) AS soil_type,
    list_filter([{errors}], lambda x: x IS NOT NULL) AS errors
  FROM src
)"""


def _num_sql(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (
        f"CAST(CASE WHEN {c} IS NULL OR lower({t}) IN ('', 'nan', 'null', 'none') THEN 0 "
        f"ELSE coalesce(TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER), 0) END AS INTEGER) AS {c}"
    )


def _err_sql(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (
        f"CASE WHEN NOT ({c} IS NULL OR lower({t}) IN ('', 'nan', 'null', 'none')) "
        f"AND TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) IS NULL THEN '{c}' END"
    )


def _typed_sql(where: str) -> str:
    return _TYPED.format(
        where=where,
        numeric=",\n    ".join(_num_sql(c) for c in NUMERIC),
        errors=", ".join(_err_sql(c) for c in NUMERIC),
    )


TERRAIN_PREPROCESS_SQL = _typed_sql("WHERE processing_status = 'raw'") + f"""
SELECT raw_id, batch_id, {', '.join(COLUMNS)}, errors FROM typed
"""

TERRAIN_EXTEND_DICTIONARY_SQL = _typed_sql("WHERE processing_status = 'raw'") + """
SELECT * FROM ext
"""

TERRAIN_VALIDATE_ROWS_SQL = _typed_sql("") + """,
v AS (
  SELECT raw_id, list_sort(list_filter([
    CASE WHEN aspect NOT BETWEEN 0 AND 360 THEN 'aspect_range' END,
    CASE WHEN slope NOT BETWEEN 0 AND 90 THEN 'slope_range' END,
    CASE WHEN hillshade_9am NOT BETWEEN 0 AND 255 THEN 'hillshade_9am_range' END,
    CASE WHEN hillshade_noon NOT BETWEEN 0 AND 255 THEN 'hillshade_noon_range' END,
    CASE WHEN hillshade_3pm NOT BETWEEN 0 AND 255 THEN 'hillshade_3pm_range' END,
    CASE WHEN cover_type NOT BETWEEN 0 AND 6 THEN 'cover_type_range' END,
    CASE WHEN len(errors) > 0 THEN 'parse_error' END], lambda x: x IS NOT NULL)) AS violations
  FROM typed
)
SELECT raw_id, violations, len(list_filter(violations, lambda x: x NOT IN ('cover_type_range', 'parse_error'))) > 0 AS rejected
FROM v WHERE len(violations) > 0
"""

TERRAIN_GROWTH_GATE_SQL = """
WITH last AS (
  SELECT arg_max(run_id, (created_at, run_id)) AS run_id, arg_max(coalesce(n_train + n_test, 0), (created_at, run_id)) AS total
  FROM runs WHERE experiment = 'terrain-cover' AND state = 'FINISHED'
), t AS (SELECT count(*) AS n FROM terrain_raw WHERE processing_status = 'processed')
SELECT t.n AS trainable_rows, last.run_id AS last_run_id, coalesce(last.total, 0) AS last_total,
  t.n - coalesce(last.total, 0) AS increment,
  CASE WHEN t.n - coalesce(last.total, 0) >= 100 THEN 'train' ELSE 'skip' END AS decision
FROM t, last
"""

TERRAIN_GROWTH_REPLAY_SQL = """
WITH RECURSIVE b AS (
  SELECT batch_id, sum(count(*) FILTER (WHERE processing_status <> 'failed')) OVER (ORDER BY batch_id) AS cum_rows,
    row_number() OVER (ORDER BY batch_id) AS rn
  FROM terrain_raw GROUP BY batch_id
), r AS (
  SELECT rn, batch_id, cum_rows, cum_rows AS increment, CASE WHEN cum_rows >= 100 THEN 'train' ELSE 'skip' END AS decision,
    CASE WHEN cum_rows >= 100 THEN cum_rows ELSE 0 END AS baseline_after FROM b WHERE rn = 1
  UNION ALL
  SELECT b.rn, b.batch_id, b.cum_rows, b.cum_rows - r.baseline_after,
    CASE WHEN b.cum_rows - r.baseline_after >= 100 THEN 'train' ELSE 'skip' END,
    CASE WHEN b.cum_rows - r.baseline_after >= 100 THEN b.cum_rows ELSE r.baseline_after END
  FROM r JOIN b ON b.rn = r.rn + 1
)
SELECT batch_id, cum_rows, increment, decision, baseline_after FROM r
"""

TERRAIN_COLLECT_SQL = """
WITH env AS (SELECT served_at, batch_number, data FROM terrain_feed),
rows AS (
  SELECT served_at, batch_number, u.i - 1 AS position, env.data[u.i] AS r
  FROM env, LATERAL (SELECT unnest(range(1, len(env.data) + 1)) AS i) u
), good AS (
  SELECT *, sha256(array_to_string(list_transform(r, lambda x: coalesce(x, 'None')), '|')) AS data_hash FROM rows WHERE len(r) = 13
), hist AS (
  SELECT sha256(concat_ws('|', """ + ", ".join(f"coalesce({c}, 'None')" for c in COLUMNS) + """)) AS data_hash FROM terrain_raw
), firsts AS (
  SELECT data_hash, arg_min(served_at, (served_at, batch_number, position)) AS served_at,
    arg_min(batch_number, (served_at, batch_number, position)) AS batch_number,
    arg_min(position, (served_at, batch_number, position)) AS position,
    arg_min(r, (served_at, batch_number, position)) AS r
  FROM good GROUP BY data_hash
)
SELECT data_hash, served_at, batch_number, CAST(position AS INTEGER) AS position, """ + ", ".join(
    f"r[{i + 1}] AS {c}" for i, c in enumerate(COLUMNS)
) + """
FROM firsts WHERE data_hash NOT IN (SELECT data_hash FROM hist)
"""
