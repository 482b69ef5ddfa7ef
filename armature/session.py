"""Session-level settings the jobs rely on: time zone and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, stream checkpoints and lineage cuts.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. When the setting is missing and the session runs
    in local mode, a fresh folder is made and recorded in the session; a cluster
    session without the setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by the cluster before running jobs"
        )
    root = tempfile.mkdtemp(prefix="armature-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared work folder."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/lineage")
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, below the shared work folder."""
    return f"{work_root(spark)}/armature/{job}/{uuid.uuid4().hex}"
