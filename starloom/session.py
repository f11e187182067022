"""Session settings and the shared work folder.

All jobs count time from the UTC epoch, so every entry point calls
``configure`` on the session it is given. Jobs that write intermediate or
final tables put them under the shared folder the cluster names in
``spark.checkpoint.dir``; only a local session without one gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Text that does not convert fails a load instead of turning into null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Put the session in UTC with adaptive execution and skew-join splitting on."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from the session. When none is set, a local session gets a new
    temporary folder; a cluster session must be configured instead, since a
    machine-local folder is not visible to other executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
