"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: adaptive execution for runtime join and
# skew decisions, and wall-clock semantics for zone-less timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    The master and the number of shuffle partitions stay as the cluster or
    ``spark-submit`` sets them, unless they are given.
    """
    builder = SparkSession.builder.appName("syllabus_lake")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        conf = {"spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or land tables write below it.  When the setting is
    missing in a local-mode session (tests, a laptop), a fresh folder under the
    system temporary directory is created and recorded in the session, so later
    calls agree; on a cluster a machine-local folder would be wrong, so the
    setting is required there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        import tempfile

        configured = tempfile.mkdtemp(prefix="syllabus-lake-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one written table."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
