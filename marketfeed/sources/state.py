"""Keyed state tables kept as merge-on-read change sets.

An upsert writes the changed rows of one batch into its own folder
``batch_id=<n>``; rewriting the same batch id replaces that folder, so a
replayed micro-batch never doubles its rows.  Reading the table keeps, for
every key, the row of the highest batch id.  Writers touch only the keys that
changed, and readers resolve the current state with one aggregation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfeed.operators.selection import pick_per_group


def upsert(changes: DataFrame, table: str, batch_id: int) -> None:
    """Record the new rows of the changed keys as batch ``batch_id``."""
    changes.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))


def current(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The table's current rows: per key, the row written by the latest batch."""
    changes = spark.read.parquet(table)
    payload = [c for c in changes.columns if c not in keys and c != "batch_id"]
    return pick_per_group(changes, keys, [F.col("batch_id")], payload)
