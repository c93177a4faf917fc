"""Spark session helpers."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (attendance timestamps are
# UTC), ANSI mode, and adaptive execution for skewed joins and partition
# coalescing.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # The conform and contract projections are large expression trees; with
    # constraint propagation on, optimising a filter above them takes far longer
    # than running the job.  No job relies on inferred filters.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "panelwise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


# Settings a job applies to whatever session it is handed.
RUNTIME_CONF = {"spark.sql.constraintPropagation.enabled": "false"}


def tune_session(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on for fast planning."""
    for k, v in RUNTIME_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write under it.  Fails when
    it is unset: a machine-local default would not survive executor loss.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` where a local session has none.

    On a cluster a machine-local fallback would be lost with its executor, so
    an unset folder is an error there.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        if not spark.sparkContext.master.partition("[")[0] == "local":
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        value = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def side_by_side(spark: SparkSession, *jobs: Callable, most: int = 2) -> list:
    """Results of ``jobs`` that don't need each other; while one waits for its last tasks, another fills the cluster."""
    inherit = inheritable_thread_target(spark)  # the session itself where Python threads share one of the JVM
    with ThreadPoolExecutor(most) as pool:
        return [started.result() for started in [pool.submit(job if inherit is spark else inherit(job)) for job in jobs]]


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The rows are persisted (spilling to disk) while the checkpoint is written,
    so writing it does not recompute the input; later jobs read the
    checkpoint files in ``spark.checkpoint.dir`` instead of re-running the plan.
    """
    from pyspark import StorageLevel

    checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out
