"""Session-level helpers: where tables live and where jobs may write.

Jobs never pick a machine-local folder. Everything they write (state tables,
models, checkpoints of ranked data) goes under the shared folder named by
``spark.checkpoint.dir``, which the cluster configures.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


SCRATCH_KEY = "tabcycle.scratch.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    A session in local mode with no such setting gets a fresh scratch folder
    of its own (its tasks all run on this machine); on a cluster an unset
    folder is an error, since a machine-local folder would lose state when
    an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(SCRATCH_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tabcycle-")
        spark.conf.set(SCRATCH_KEY, root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder to write state to"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{checkpoint_root(spark)}/tabcycle/{job}/{uuid.uuid4().hex}"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
