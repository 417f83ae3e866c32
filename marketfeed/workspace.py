"""Where jobs keep the tables, checkpoints and folders they write.

A job that writes (the archive, the topic folder, stream checkpoints, state
tables) gets a fresh folder under the cluster's shared checkpoint directory,
``spark.checkpoint.dir``, so every executor and a restarted driver see the same
files.  Only a local session without that setting gets a private folder of its
own, so tests and laptops work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, set for local sessions if missing."""
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="marketfeed-"))
    return context.getCheckpointDir()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``."""
    return os.path.join(shared_root(spark), "marketfeed", job, uuid.uuid4().hex)


def materialize(df):
    """Write a small intermediate (daily closes, hourly bars, per-symbol stats)
    to the shared checkpoint folder once, so the jobs that use it several
    times do not decode the topic again for each use; it also cuts lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
