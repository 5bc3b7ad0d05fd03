"""Where jobs store intermediate and output tables.

Jobs write under the shared folder the cluster names in `spark.checkpoint.dir`, never a
machine-local temporary folder, so a lost executor or a restarted driver finds them.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that store tables")
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/transitlake/{name}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the shared root that a job always uses for the same source folder."""
    return f"{shared_root(spark)}/transitlake/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"
