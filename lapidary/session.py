"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job expects. Times are UTC throughout; adaptive execution
# re-plans joins and coalesces partitions at run time; skewed sort-merge joins
# are split by AQE.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A union of inputs hash-partitioned on the same key would otherwise zip their
    # partitions; inside foreachBatch the streaming side keeps its state-store
    # partition count while adaptive execution coalesces the other side.
    "spark.sql.unionOutputPartitioning": "false",
    # The event archive has a folder a minute; listing them takes less time than starting a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(master: str | None = None, app_name: str = "lapidary",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with JOB_CONF applied (the master is left to spark-submit when None)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in JOB_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings fixed by the cluster stay as they are
            pass
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; that value always wins.
    Only a local session without it gets a fresh folder of its own, which is then
    recorded in the session. On a cluster, machines could not share such a folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.conf.get("spark.master", "local").split("[")[0] == "local":
        raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="lapidary-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{os.getpid()}-{next(_counter)}"


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()
