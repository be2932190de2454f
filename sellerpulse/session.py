"""Spark session defaults and the shared folder for checkpoints and staging.

Jobs never pick a machine-local folder on a cluster: checkpoints, streaming
progress and staged tables go under the folder named by ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sellerpulse",
                  conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on; cluster settings come from ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``checkpoint()``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="sellerpulse-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint folder for one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/sellerpulse/{purpose}/{uuid.uuid4().hex}"


def reliable_checkpoint(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` fully and cut its lineage with a reliable checkpoint."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)
