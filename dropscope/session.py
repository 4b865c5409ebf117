"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in the package assumes: UTC session time (timestamps are
# compared with dates), adaptive execution for runtime join and partition
# choices, and skew splitting for the hot section key.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "dropscope",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write persisted tables, models and stream checkpoints below it, so it
    must be a folder every executor can reach (a distributed file system on a
    cluster). The setting is read from the session and never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that persist tables need a "
            "shared folder")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's persisted output below the work folder."""
    return "/".join([work_dir(spark), "dropscope", *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run's intermediate tables below the work folder."""
    return job_dir(spark, *parts, "run-" + uuid.uuid4().hex[:12])
