"""Session settings and shared-storage locations.

Jobs never pick machine-local folders. Anything a job materialises (checkpoints,
stream state, written tables) lives under the shared folder that the cluster names
in ``spark.checkpoint.dir``; callers may also pass explicit paths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library is designed around. UTC keeps every calendar day and hour
# independent of the host; AQE coalesces small shuffles and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Side tables at or below this many rows may be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000
# The same for their size, as characters of all values.
BROADCAST_CHAR_LIMIT = 64 << 20


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (also used for
    ``DataFrame.checkpoint``).

    The session must name one: a job that persists state has no safe default,
    so this raises when none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(e.g. on HDFS or object storage) or pass explicit output paths"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return str(root).rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs (``ensure_checkpoint_dir``)."""
    return ensure_checkpoint_dir(spark)


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/postpulse/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"
