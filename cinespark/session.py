"""Shared locations for written tables, checkpoints and stream state.

Jobs that write tables (clean catalog, quarantine, recommendations, stream
output) put them under the cluster's checkpoint folder, which must be on
shared storage so that a lost executor or a restarted driver can still read
them.  The folder is taken from the session (``spark.checkpoint.dir`` or the
SparkContext's checkpoint directory).  Only when neither is set -- a local
session, as in tests -- is a private temporary folder created and registered;
on a cluster an unset folder is an error, never a machine-local fallback.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "cinespark needs spark.checkpoint.dir set to shared storage on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="cinespark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/cinespark/{name}-{uuid.uuid4().hex[:12]}"


def task_count(spark: SparkSession) -> int:
    """Tasks for work that takes much time for little data, which adaptive execution would put into few tasks."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
