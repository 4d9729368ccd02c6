"""Where jobs write their tables.

Jobs that persist results write under a shared folder that every executor
can reach.  By default it is taken from the session's checkpoint folder
(``spark.checkpoint.dir``), never from a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, store_base: str) -> str:
    """A stable folder for one job over one store, so reruns replace their output."""
    tag = hashlib.sha1(store_base.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/logsieve/{job}/{tag}"
