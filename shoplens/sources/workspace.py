"""Where jobs put the datasets they write.

Jobs that write (exports, layouts, streams) place their output in the folder that the
session setting ``spark.shoplens.target`` names, or else under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, which every
executor can reach. Only a local session without that setting gets a fresh
scratch folder of its own; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: The session setting that names the folder for written output.
TARGET = "spark.shoplens.target"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="shoplens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """Where ``job`` writes: its folder under ``spark.shoplens.target``, or a fresh one under the shared root.

    With a target of its own, a rerun replaces the earlier output and a stream goes on
    where it stopped.
    """
    target = spark.conf.get(TARGET, None)
    if target:
        return f"{target.rstrip('/')}/{job}"
    return f"{shared_root(spark)}/shoplens/{job}/{uuid.uuid4().hex}"
