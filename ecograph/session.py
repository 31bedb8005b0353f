"""Session settings and the shared working folder for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from measured
# sizes (runtime broadcast only below the threshold, skew splitting above it), and
# all times are read as UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None,
                  driver_memory: str = "12g") -> SparkSession:
    """A session with the recommended settings (for local runs; clusters pass their own)."""
    b = SparkSession.builder.master(master).appName("ecograph").config("spark.driver.memory", driver_memory)
    b = b.config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a fresh local folder is taken and set; on a cluster an unset value
    is an error, because a machine-local folder would not survive executor loss.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ecograph jobs")
    d = tempfile.mkdtemp(prefix="ecograph-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/ecograph-runs/{label}-{uuid.uuid4().hex[:12]}"
