"""Session helpers: building a session, the shared work folder, and materialization.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``. On a cluster that folder must be on shared storage
(HDFS, S3, ABFS, ...), so the library never invents one there. Only a session
with a ``local`` master and no setting gets a private folder under the system
temporary directory, which is what a single-machine run or a test needs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "starkeep",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``master`` and ``shuffle_partitions`` are left to the cluster manager and
    Spark defaults when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local runs.

    Reads ``spark.checkpoint.dir`` and the SparkContext's checkpoint folder.
    When neither is set and the master is ``local``, a fresh private folder is
    created; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="starkeep-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint folder for one job's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/starkeep-work/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` so later actions see exactly the same rows.

    Used where a plan holds non-deterministic parts (sampled range bounds,
    partition ids, row positions) that must not be recomputed differently, and
    where one result feeds several later actions. The checkpoint files live in
    the session's checkpoint folder, so they survive the loss of executors;
    writing them is one job.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
