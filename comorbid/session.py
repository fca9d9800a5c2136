"""Spark session settings and the shared work folder.

Jobs that store tables or keep streaming state write below the folder the cluster names in
``spark.checkpoint.dir``; that folder must be on shared storage so that any executor, and a
restarted driver, can read it.  ``work_dir`` reads the setting from the session.  Only a
local-mode session without the setting (a laptop or a test) gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the jobs are designed for; builders below apply them, existing sessions keep theirs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "comorbid", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so that one
    partition of the largest shuffle holds roughly 128-256 MB; AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables, checkpoints and streaming state.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A local-mode
    session without one gets a fresh temporary folder, recorded back into the session.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    current = spark.sparkContext.getCheckpointDir()
    if configured and not current:
        spark.sparkContext.setCheckpointDir(configured)
    d = configured or current
    if d:
        return d.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder on shared storage; jobs store tables and "
            "streaming state there"
        )
    d = tempfile.mkdtemp(prefix="comorbid-")
    spark.conf.set(CHECKPOINT_KEY, d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
