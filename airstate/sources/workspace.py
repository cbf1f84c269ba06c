"""Shared work folders for jobs that write intermediate or result tables.

Work goes under the cluster's checkpoint folder (``spark.checkpoint.dir`` /
``SparkContext.setCheckpointDir``), which on a cluster is shared storage
that every executor can reach.  Only a local master, whose tasks all run on
one machine, falls back to a temporary folder there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class WorkspaceError(RuntimeError):
    pass


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a local master every task runs on this machine, so when none is set
    a fresh folder under the system temporary directory is set as the
    checkpoint folder; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and (sc.master == "local" or sc.master.startswith("local[")):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airstate-"))
        d = sc.getCheckpointDir()
    if not d:
        raise WorkspaceError("set spark.checkpoint.dir to a shared folder before running this job")
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/airstate/{name}-{uuid.uuid4().hex[:12]}"
