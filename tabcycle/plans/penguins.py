"""Penguins workload: full-refresh cleaning, profiling, encodings and
nearest-neighbour classification of species from field measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load, workspace
from tabcycle.operators import profile
from tabcycle.operators.features import dummy_levels, standardize_apply, standardize_fit
from tabcycle.operators.neighbours import knn_classify
from tabcycle.operators.networks import score_networks
from tabcycle.sources.tables import refresh_table

MEASUREMENTS = ["bill_length_mm", "bill_depth_mm", "flipper_length_mm", "body_mass_g"]
Z_NAMES = {
    "bill_length_mm": "bill_length_z",
    "bill_depth_mm": "bill_depth_z",
    "flipper_length_mm": "flipper_length_z",
    "body_mass_g": "body_mass_z",
}
CATEGORICAL = ["species", "island", "sex"]
# Columns a served species model expects, in order.
MODEL_FEATURES = [
    "bill_length_mm", "bill_depth_mm", "flipper_length_mm", "body_mass_g", "year",
    "island_Basalt", "island_Skerry", "island_Windward", "sex_female", "sex_male",
]
DEFAULT_YEAR = 2008
# Island codes of the externally trained network (anything else is 0).
ISLAND_CODES = {"Basalt": 0, "Skerry": 1, "Windward": 2}


def clean_penguins(raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """Drop rows missing species or a measurement, code species in sorted
    order, fill sex with 'Unknown' and NULL years with the exact median
    year of the kept rows. Returns the rows and the class list."""
    kept = raw.where(F.col("species").isNotNull())
    for c in MEASUREMENTS:
        kept = kept.where(F.col(c).isNotNull() & ~F.isnan(c))
    classes = sorted(r[0] for r in kept.select("species").distinct().collect())
    median = profile.exact_median(kept, "year")
    code = F.create_map(*[x for i, s in enumerate(classes) for x in (F.lit(s), F.lit(i))]) if classes else None
    year = F.coalesce(F.col("year"), F.lit(median).cast("double").cast("int") if median is not None else F.lit(None).cast("int"))
    out = kept.select(
        F.col("id").cast("long"),
        "species",
        "island",
        *MEASUREMENTS,
        F.coalesce("sex", F.lit("Unknown")).alias("sex"),
        year.cast("int").alias("year"),
        "created_at",
        (F.element_at(code, F.col("species")) if code is not None else F.lit(None)).cast("int").alias("species_encoded"),
    )
    return out, classes


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    return clean_penguins(load(spark, root, "penguins_raw"))[0]


def penguins_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the clean table from scratch, verify its count, save the class map."""
    clean, classes = clean_penguins(load(spark, root, "penguins_raw"))
    ws = workspace(spark, "penguins_refresh")
    out = refresh_table(clean, ws + "/penguins_clean")
    spark.createDataFrame([(i, s) for i, s in enumerate(classes)], "species_encoded int, species string").write.mode(
        "overwrite"
    ).parquet(ws + "/class_mapping")
    return out


def layer_row(df: DataFrame, name: str) -> DataFrame:
    def avg_ok(c):
        return F.avg(F.when(~F.isnan(c), F.col(c)))

    return df.agg(
        F.lit(name).alias("data_type"),
        F.count("*").alias("total_records"),
        F.count_distinct("species").alias("unique_species"),
        F.count_distinct("island").alias("unique_islands"),
        avg_ok("bill_length_mm").alias("avg_bill_length"),
        avg_ok("flipper_length_mm").alias("avg_flipper_length"),
        F.min("created_at").alias("first_record"),
        F.max("created_at").alias("last_record"),
    )


def penguins_layer_stats(spark: SparkSession, root: str) -> DataFrame:
    """One summary row each for the raw and the clean layer."""
    raw = load(spark, root, "penguins_raw")
    return layer_row(raw, "raw").unionByName(layer_row(clean_penguins(raw)[0], "clean"))


def penguins_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Clean penguins per species with their percentage, largest first."""
    per = clean_table(spark, root).groupBy("species").agg(F.count("*").alias("count"))
    total = per.agg(F.sum("count").alias("_t"))
    return (
        per.crossJoin(total)
        .select(
            "species",
            F.col("count").cast("long"),
            F.round(F.lit(100).cast("decimal(24,6)") * F.col("count") / F.col("_t"), 2).cast("decimal(5,2)").alias("percentage"),
        )
        .orderBy(F.desc("count"), F.asc("species"))
    )


def penguins_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type and missing count per raw column, and rows missing anything."""
    return profile.null_profile(load(spark, root, "penguins_raw"))


def penguins_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values, missing included, of the categorical raw columns."""
    return profile.distinct_values(load(spark, root, "penguins_raw"), CATEGORICAL)


def penguins_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of raw measurements, pairwise complete."""
    return profile.correlation_pairs(load(spark, root, "penguins_raw"), MEASUREMENTS)


def penguins_class_histogram(spark: SparkSession, root: str) -> DataFrame:
    """20-bin histograms of each measurement per species over its own range."""
    return profile.class_histogram(clean_table(spark, root), MEASUREMENTS, "species", 20)


def dummy_long(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Long-form indicators ``<col>_<level>`` for every level but the first."""
    levels = dummy_levels(df, cols)
    feats = []
    for c in cols:
        for lv in levels[c][1:]:
            feats.append(
                F.struct(F.lit(f"{c}_{lv}").alias("feature"), F.col(c).eqNullSafe(F.lit(lv)).cast("int").alias("value"))
            )
    if not feats:
        return df.select(id_col, F.lit(None).cast("string").alias("feature"), F.lit(None).cast("int").alias("value")).limit(0)
    return df.select(id_col, F.inline(F.array(*feats)))


def penguins_dummy_encode(spark: SparkSession, root: str) -> DataFrame:
    """Named island and sex indicators of clean penguins, first level dropped."""
    return dummy_long(clean_table(spark, root), "id", ["island", "sex"])


def standardized(clean: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    params = standardize_fit(fit_on if fit_on is not None else clean, MEASUREMENTS)
    return standardize_apply(clean, params, Z_NAMES)


def penguins_standardize(spark: SparkSession, root: str) -> DataFrame:
    """The four measurements standardized with the population deviation."""
    return standardized(clean_table(spark, root)).select("id", *Z_NAMES.values())


def penguins_knn_classify(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Leave-one-out vote of the k nearest penguins in standardized space."""
    z = standardized(clean_table(spark, root))
    return knn_classify(z, "id", list(Z_NAMES.values()), "species", k)


def penguins_align_features(spark: SparkSession, root: str) -> DataFrame:
    """Model input columns, in order, from raw penguin rows."""
    raw = load(spark, root, "penguins_raw")
    return raw.select(F.col("id").cast("long"), *aligned_exprs(raw))


def align_features(df: DataFrame, expected: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Exactly the expected columns in order (see ``aligned_exprs``)."""
    return df.select(*aligned_exprs(df, expected))


def aligned_exprs(df: DataFrame, expected: Sequence[str] = MODEL_FEATURES):
    """Island indicators by exact match, sex indicators on lower-cased text,
    year defaulting only when the column is absent, anything else 0."""
    out = []
    for name in expected:
        if name in df.columns:
            out.append(F.col(name).alias(name))
        elif name == "year":
            out.append(F.lit(DEFAULT_YEAR).cast("int").alias("year"))
        elif name.startswith("island_") and "island" in df.columns:
            out.append(F.coalesce(F.col("island") == F.lit(name[len("island_"):]), F.lit(False)).cast("int").alias(name))
        elif name.startswith("sex_") and "sex" in df.columns:
            out.append(F.coalesce(F.lower("sex") == F.lit(name[len("sex_"):]), F.lit(False)).cast("int").alias(name))
        else:
            out.append(F.lit(0).alias(name))
    return out


def ordinal_features(df: DataFrame) -> F.Column:
    """Float32 array: measurements (missing as NaN), year when non-NULL and
    non-zero, island code, sex code."""
    meas = [F.coalesce(F.when(~F.isnan(c), F.col(c)), F.lit(float("nan"))) for c in MEASUREMENTS]
    island = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in ISLAND_CODES.items() for x in (F.lit(k), F.lit(v))]), F.col("island")),
        F.lit(0),
    )
    sex = F.coalesce(F.lower("sex") == F.lit("female"), F.lit(False)).cast("int")
    with_year = F.array(*meas, F.col("year").cast("double"), island.cast("double"), sex.cast("double"))
    without = F.array(*meas, island.cast("double"), sex.cast("double"))
    has_year = F.col("year").isNotNull() & (F.col("year") != 0)
    return F.when(has_year, with_year).otherwise(without).cast("array<float>")


def penguins_ordinal_features(spark: SparkSession, root: str) -> DataFrame:
    """Packed float arrays for the externally trained species network."""
    raw = load(spark, root, "penguins_raw")
    return raw.select(F.col("id").cast("long"), ordinal_features(raw).alias("features"))


def penguins_score_external(spark: SparkSession, root: str) -> DataFrame:
    """Species of each raw penguin by every given network that fits its packed array."""
    return score_networks(penguins_ordinal_features(spark, root), load(spark, root, "species_networks"))


def penguins_audit(spark: SparkSession, root: str, required: Sequence[str] | None = None, fail: bool = True) -> DataFrame:
    """Pass/fail checks: raw and clean rows present and each required model
    registered; fails the run when any check fails. Without ``required``
    every penguin model name in the registry is checked."""
    raw = load(spark, root, "penguins_raw")
    versions = load(spark, root, "model_versions")
    if required is None:
        required = sorted(
            r[0] for r in versions.where(F.col("model_name").startswith("species-")).select("model_name").distinct().collect()
        )
    clean_rows = clean_penguins(raw)[0].count()
    raw_rows = raw.count()
    counts = {r[0]: r[1] for r in versions.where(F.col("model_name").isin(list(required))).groupBy("model_name").count().collect()}
    checks = [("raw_rows", raw_rows, raw_rows > 0), ("clean_rows", clean_rows, clean_rows > 0)]
    checks += [(f"model:{n}", counts.get(n, 0), counts.get(n, 0) > 0) for n in required]
    failed = sum(1 for c in checks if not c[2])
    checks.append(("all", failed, failed == 0))
    if fail and failed:
        raise RuntimeError(f"penguins audit failed {failed} checks")
    return spark.createDataFrame(checks, "check string, value long, passed boolean")


_CLEAN = """
WITH kept AS (
  SELECT * FROM penguins_raw WHERE species IS NOT NULL
    AND bill_length_mm IS NOT NULL AND NOT isnan(bill_length_mm) AND bill_depth_mm IS NOT NULL AND NOT isnan(bill_depth_mm)
    AND flipper_length_mm IS NOT NULL AND NOT isnan(flipper_length_mm) AND body_mass_g IS NOT NULL AND NOT isnan(body_mass_g)
), cls AS (SELECT species, CAST(row_number() OVER (ORDER BY species) - 1 AS INTEGER) AS species_encoded FROM (SELECT DISTINCT species FROM kept)),
clean AS (
  SELECT id, species, island, bill_length_mm, bill_depth_mm, flipper_length_mm, body_mass_g, coalesce(sex, 'Unknown') AS sex,
    CAST(coalesce(year, trunc((SELECT median(year) FROM kept))) AS INTEGER) AS year, created_at, species_encoded
  FROM kept JOIN cls USING (species)
)"""

PENGUINS_FULL_REFRESH_SQL = _CLEAN + "\nSELECT * FROM clean"

PENGUINS_LAYER_STATS_SQL = _CLEAN + """
SELECT 'raw' AS data_type, count(*) AS total_records, count(DISTINCT species) AS unique_species, count(DISTINCT island) AS unique_islands,
  avg(CASE WHEN NOT isnan(bill_length_mm) THEN bill_length_mm END) AS avg_bill_length,
  avg(CASE WHEN NOT isnan(flipper_length_mm) THEN flipper_length_mm END) AS avg_flipper_length,
  min(created_at) AS first_record, max(created_at) AS last_record FROM penguins_raw
UNION ALL
SELECT 'clean', count(*), count(DISTINCT species), count(DISTINCT island), avg(bill_length_mm), avg(flipper_length_mm),
  min(created_at), max(created_at) FROM clean
"""

PENGUINS_CLASS_DISTRIBUTION_SQL = _CLEAN + """
SELECT species, count(*) AS count, CAST(round(100.0 * count(*) / (SELECT count(*) FROM clean), 2) AS DECIMAL(5,2)) AS percentage
FROM clean GROUP BY species
"""

PENGUINS_NULL_PROFILE_SQL = """
SELECT * FROM (VALUES
  (1, 'id', 'bigint', (SELECT count(*) FILTER (WHERE id IS NULL) FROM penguins_raw)),
  (2, 'species', 'string', (SELECT count(*) FILTER (WHERE species IS NULL) FROM penguins_raw)),
  (3, 'island', 'string', (SELECT count(*) FILTER (WHERE island IS NULL) FROM penguins_raw)),
  (4, 'bill_length_mm', 'double', (SELECT count(*) FILTER (WHERE bill_length_mm IS NULL OR isnan(bill_length_mm)) FROM penguins_raw)),
  (5, 'bill_depth_mm', 'double', (SELECT count(*) FILTER (WHERE bill_depth_mm IS NULL OR isnan(bill_depth_mm)) FROM penguins_raw)),
  (6, 'flipper_length_mm', 'double', (SELECT count(*) FILTER (WHERE flipper_length_mm IS NULL OR isnan(flipper_length_mm)) FROM penguins_raw)),
  (7, 'body_mass_g', 'double', (SELECT count(*) FILTER (WHERE body_mass_g IS NULL OR isnan(body_mass_g)) FROM penguins_raw)),
  (8, 'sex', 'string', (SELECT count(*) FILTER (WHERE sex IS NULL) FROM penguins_raw)),
  (9, 'year', 'int', (SELECT count(*) FILTER (WHERE year IS NULL) FROM penguins_raw)),
  (10, 'created_at', 'timestamp', (SELECT count(*) FILTER (WHERE created_at IS NULL) FROM penguins_raw))
) t(position, "column", type, missing),
(SELECT count(*) AS rows_with_missing FROM penguins_raw WHERE id IS NULL OR species IS NULL OR island IS NULL
  OR bill_length_mm IS NULL OR isnan(bill_length_mm) OR bill_depth_mm IS NULL OR isnan(bill_depth_mm)
  OR flipper_length_mm IS NULL OR isnan(flipper_length_mm) OR body_mass_g IS NULL OR isnan(body_mass_g)
  OR sex IS NULL OR year IS NULL OR created_at IS NULL)
"""

PENGUINS_DISTINCT_VALUES_SQL = """
SELECT 'species' AS "column", species AS value, count(*) AS rows FROM penguins_raw GROUP BY species
UNION ALL SELECT 'island', island, count(*) FROM penguins_raw GROUP BY island
UNION ALL SELECT 'sex', sex, count(*) FROM penguins_raw GROUP BY sex
"""

_PAIRS = [(a, b) for i, a in enumerate(MEASUREMENTS) for b in MEASUREMENTS[i:]]

PENGUINS_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS r
FROM penguins_raw WHERE {a} IS NOT NULL AND CAST({a} AS VARCHAR) NOT ILIKE '%nan%'
  AND {b} IS NOT NULL AND CAST({b} AS VARCHAR) NOT ILIKE '%nan%'"""
    for a, b in _PAIRS
)

PENGUINS_CLASS_HISTOGRAM_SQL = _CLEAN + """,
long AS (UNPIVOT (SELECT species, bill_length_mm, bill_depth_mm, flipper_length_mm, body_mass_g FROM clean)
  ON bill_length_mm, bill_depth_mm, flipper_length_mm, body_mass_g INTO NAME col VALUE x),
rng AS (SELECT col, species, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM long GROUP BY col, species),
binned AS (
  SELECT l.col, l.species, CASE WHEN r.w > 0 THEN least(CAST(floor((l.x - r.lo) / r.w) AS INTEGER) + 1, 20) ELSE 1 END AS bin
  FROM long l JOIN rng r USING (col, species)
)
SELECT r.col AS "column", r.species, CAST(b.bin AS INTEGER) AS bin, r.lo + (b.bin - 1) * r.w AS lower, r.lo + b.bin * r.w AS upper,
  (SELECT count(*) FROM binned x WHERE x.col = r.col AND x.species = r.species AND x.bin = b.bin) AS count
FROM rng r, (SELECT unnest(range(1, 21)) AS bin) b
"""

PENGUINS_DUMMY_ENCODE_SQL = _CLEAN + """,
lv AS (
  SELECT 'island' AS col, island AS level FROM clean WHERE island IS NOT NULL
  UNION SELECT 'sex', sex FROM clean WHERE sex IS NOT NULL
), keep_lv AS (
  SELECT col, level FROM (SELECT *, row_number() OVER (PARTITION BY col ORDER BY level COLLATE "binary") AS rn FROM lv) WHERE rn > 1
)
SELECT c.id, k.col || '_' || k.level AS feature,
  CAST(CASE WHEN (k.col = 'island' AND c.island = k.level) OR (k.col = 'sex' AND c.sex = k.level) THEN 1 ELSE 0 END AS INTEGER) AS value
FROM clean c, keep_lv k
"""

PENGUINS_STANDARDIZE_SQL = _CLEAN + """,
s AS (SELECT avg(bill_length_mm) AS m1, coalesce(nullif(stddev_pop(bill_length_mm), 0), 1) AS s1,
  avg(bill_depth_mm) AS m2, coalesce(nullif(stddev_pop(bill_depth_mm), 0), 1) AS s2,
  avg(flipper_length_mm) AS m3, coalesce(nullif(stddev_pop(flipper_length_mm), 0), 1) AS s3,
  avg(body_mass_g) AS m4, coalesce(nullif(stddev_pop(body_mass_g), 0), 1) AS s4 FROM clean)
SELECT id, (bill_length_mm - m1) / s1 AS bill_length_z, (bill_depth_mm - m2) / s2 AS bill_depth_z,
  (flipper_length_mm - m3) / s3 AS flipper_length_z, (body_mass_g - m4) / s4 AS body_mass_z FROM clean, s
"""

PENGUINS_KNN_CLASSIFY_SQL = "WITH z AS (" + PENGUINS_STANDARDIZE_SQL + """), zc AS (SELECT z.*, p.species FROM z JOIN penguins_raw p USING (id)),
nn AS (
  SELECT a.id, b.species, row_number() OVER (PARTITION BY a.id ORDER BY
    sqrt((a.bill_length_z - b.bill_length_z) ^ 2 + (a.bill_depth_z - b.bill_depth_z) ^ 2 + (a.flipper_length_z - b.flipper_length_z) ^ 2
      + (a.body_mass_z - b.body_mass_z) ^ 2), b.id) AS rk
  FROM zc a JOIN zc b ON a.id <> b.id
), votes AS (SELECT id, species, count(*) AS v FROM nn WHERE rk <= 5 GROUP BY id, species)
SELECT id, arg_min(species, (-v, species)) AS prediction, max(v) / 5.0 AS vote_share FROM votes GROUP BY id
"""

PENGUINS_ALIGN_FEATURES_SQL = """
SELECT id, bill_length_mm, bill_depth_mm, flipper_length_mm, body_mass_g, year,
  CAST(coalesce(island = 'Basalt', false) AS INTEGER) AS island_Basalt, CAST(coalesce(island = 'Skerry', false) AS INTEGER) AS island_Skerry,
  CAST(coalesce(island = 'Windward', false) AS INTEGER) AS island_Windward,
  CAST(coalesce(lower(sex) = 'female', false) AS INTEGER) AS sex_female, CAST(coalesce(lower(sex) = 'male', false) AS INTEGER) AS sex_male
FROM penguins_raw
"""
