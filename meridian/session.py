"""Session settings and the shared work folder used for materialised tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes: UTC session time, adaptive execution with skew-join
# splitting, and ANSI arithmetic (errors become explicit try_* calls in the code).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (safe to call on a running session)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage. When it is unset (a local run or a test),
    a folder under the SQL warehouse directory is used and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_meridian_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's materialised tables, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/work/{name}-{uuid.uuid4().hex[:12]}"
