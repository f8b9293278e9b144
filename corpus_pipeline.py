"""Prepare a document corpus for training a language model, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, repeated
passages are cut, the sources are mixed to their target weights, and the texts
become token ids. Each stage is written to the shared folder as Parquet, and
the next one reads it from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load
from tabcycle.llm import byte_pairs, mixing, repeated_spans, simhash, toxicity
from tabcycle.llm.common import saved


#: Documents that a Python task holds at once. Texts are long, so these are fewer than Spark's default.
BATCH_ROWS = 2000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the nearest labelled examples do not call toxic."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)  # for all stages
    labels = load(spark, sf_dir, "labels").where(~toxicity.held_out())
    return toxicity.score_toxicity(docs, labels).where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of each group: that with the smallest id, then the smallest text key.

    Ids may repeat or be missing. A row without an id stays only if its group has no other.
    """

    def row_key(doc_id: str, text: Column) -> Column:
        return F.xxhash64(F.coalesce(F.col(doc_id).cast("string"), F.lit("none")), text)

    groups = simhash.near_duplicates(docs, simhash.SHINGLE_WORDS, simhash.MAX_BITS)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    kept = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))).agg(first)
    kept = kept.select(row_key("first.doc_id", F.col("first.text_key")).alias("_row"))
    keyed = docs.withColumn("_row", row_key("doc_id", simhash.text_key()))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that already stand earlier. Texts without any stay as they are."""
    cut = repeated_spans.remove_repeats(docs)
    cut = cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop whole documents until each source has its target share."""
    mixed = mixing.choose_copies(docs, mixing.word_count(F.col("text")))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.where("copies > 0").withColumn("copy", copies).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether decoding them gives the text back."""
    encoded = byte_pairs.decode(byte_pairs.encode(docs.select("doc_id", "lang", "source", "text")))
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
