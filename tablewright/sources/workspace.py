"""The shared folder jobs write their tables, snapshots and stream checkpoints to.

On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
executor can reach; a cluster session without one is an error. Only a local
session (a local run or a test) without one gets a fresh local folder, set
as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def workspace(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs store their tables and stream state there"
        )
    local = tempfile.mkdtemp(prefix="tablewright-")
    sc.setCheckpointDir(local)
    return local


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh path under the workspace for one run of a job."""
    return f"{workspace(spark)}/{name}-{uuid.uuid4().hex[:12]}"
