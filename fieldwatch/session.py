"""Where jobs put the files they write.

Jobs that write (lakes, reports, outboxes, stream checkpoints) place their output under
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, which every executor
can reach. A folder is only invented when the session runs in local mode and names
none; on a cluster a missing setting is an error, because a machine-local folder would
not survive the loss of that machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="fieldwatch-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, "fieldwatch", f"{purpose}-{uuid.uuid4().hex}")
