"""Session settings and the shared working folder.

Jobs need a shared folder for the tables they publish and for checkpoints: the
one that ``spark.checkpoint.dir`` names (on a cluster, a distributed file system
path that every executor can reach).  It is set when the session is built.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

WORKSPACE_NAME = "fraudlake"
#: Data that a Python task gets at once. Spark's own limit is 10,000 rows, which is tens of MB of texts on both sides.
BATCH_BYTES = "2m"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    Event times are naive UTC, so the session zone is UTC.  Adaptive query
    execution re-plans joins and aggregations at runtime, coalesces small
    shuffle partitions and splits skewed join partitions (one user holds a
    large share of all rows).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # A repeated key in a JSON object is no error; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    return None


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder; an error that names the setting where there is none.

    Every job asks for it first, so the session also learns here how much data to give a Python task at once.
    """
    found = checkpoint_dir(spark)
    if not found:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share when building the session")
    spark.sparkContext.setCheckpointDir(found)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return found


def named_workspace(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder that all runs of a job over one data folder share."""
    return f"{shared_dir(spark)}/{WORKSPACE_NAME}/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:32]}"


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{WORKSPACE_NAME}/{job}/{uuid.uuid4().hex}"
