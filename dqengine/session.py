"""Spark session settings and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the engine relies on: UTC time, adaptive execution (partition coalescing and skew-join splitting).
ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "dqengine", conf: dict | None = None) -> SparkSession:
    """Create (or get) a SparkSession with the engine settings plus any extra conf."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**ENGINE_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The reliable shared folder the cluster names in spark.checkpoint.dir.

    Jobs write their outputs and lineage-cutting tables below it, so an executor loss never loses a
    finished step. A local (single-machine) session without one gets a fresh folder of its own; on a
    cluster the folder must be configured.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster to share with: give it a fresh folder of its own.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir=tempfile.gettempdir()))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example an object-store path)")
    return root.rstrip("/")


def output_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """The folder of a named run of a job below the shared folder, which later calls go on with, or a fresh one."""
    return f"{shared_dir(spark)}/dqengine/{job}/{run or uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
