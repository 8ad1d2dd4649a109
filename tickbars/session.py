"""Where jobs keep the tables they write.

Jobs that must persist output (landed trades, quarantines, state between
daily runs, streaming checkpoints) write under the shared folder the cluster
names in ``spark.checkpoint.dir``.  Each run takes a fresh sub-folder, so
reruns never collide and nothing is ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Only a local session without one gets a private temporary folder; on a
    cluster the setting is required, since executors on other machines must
    see what is written.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="tickbars-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tickbars/{job}/{uuid.uuid4().hex}"
