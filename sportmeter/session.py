"""Session settings and the shared folder where jobs keep their tables, logs and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Read from `spark.checkpoint.dir` (or the context's checkpoint folder). Only a local session
    without one gets a fresh private folder, which is then also set as its checkpoint folder; a
    cluster session without the setting is an error, because a machine-local folder would not be
    visible to the executors and would not survive the loss of one.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder for job tables and checkpoints")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sportmeter-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), f"{job}-{uuid.uuid4().hex}")


def materialized(df: DataFrame) -> DataFrame:
    """Compute `df` once into the session's checkpoint folder and return the stored rows.

    Used for small aggregates that a job reads more than once (a table joined to its own
    statistics, say): the expensive plan below them then runs once, and the lineage is cut, so
    the loss of an executor later in the job does not recompute it. Spark removes the files once
    nothing refers to them.
    """
    root, context = shared_root(df.sparkSession), df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return df.checkpoint()


def build_session(app: str = "sportmeter", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs rely on: UTC clock, adaptive execution, no web UI."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()
