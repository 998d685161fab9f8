"""Session helpers: a local session for command-line use, and the shared scratch folder for job state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every kestrel job relies on; a cluster session usually has them already.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "kestrel") -> SparkSession:
    """A local session configured like the cluster jobs expect (for command-line runs and tests)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("KESTREL_DRIVER_MEMORY", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> None:
    """Apply the SQL settings the JSON parsing relies on: repeated member names keep the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job state and written intermediates.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only a local session without one gets a
    fresh private folder; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running kestrel jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-checkpoints-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the scratch root for one run of a job."""
    return f"{scratch_root(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"
