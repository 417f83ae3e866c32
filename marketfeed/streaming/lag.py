"""Alerts when a consumer group falls behind, from the topic as a stream.

A record raises an alert for a group if the group's lag there is above the
threshold and wasn't at the record before.  Within a micro-batch the records of a
partition form runs of successive offsets, cut at every BLOCK offsets so that a long
partition is spread over many tasks.  Only a run's first and last record can have a
neighbour in another run.  Those whose neighbour is not in the batch wait in a small
state table until it comes.  Each batch reads the state that the one before it left and writes its own,
so the alerts don't depend on how the stream is cut or in which order files are read,
and a repeated batch replaces its own alerts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfeed.operators.asof import latest_before
from marketfeed.workspace import materialize

KEY = ["consumer_group", "topic", "partition"]
#: Successive offsets of a partition that are compared together.
BLOCK = 10_000
#: Tasks for the records of each split that a batch is read in.
TASKS_PER_SPLIT = 8
ALERT_COLUMNS = [*KEY, "offset", "timestamp", "committed", "lag"]


def tasks_for(records: DataFrame) -> int:
    """How many tasks compare a batch's records, so that a larger batch has more of them, not larger ones."""
    return max(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")), TASKS_PER_SPLIT * records.rdd.getNumPartitions())


def lag_at_records(records: DataFrame, commits: DataFrame, groups: list[str], threshold: int, tasks: int | None = None) -> DataFrame:
    """For every record and consumer group: what was committed by then, the lag, and whether it is ``above`` the threshold."""
    asked = records.withColumn("consumer_group", F.explode(F.array(*map(F.lit, groups)).cast("array<string>")))
    facts = commits.select(*KEY, F.col("committed_at").alias("timestamp"), "committed_offset")
    found = latest_before(asked, facts, KEY, "timestamp", "_commit", ["committed_offset"], tasks)
    committed = F.coalesce("_commit.committed_offset", F.lit(0)).cast("long")
    lag = found.select(*KEY, "offset", "timestamp", committed.alias("committed"), (F.col("offset") + 1 - committed).alias("lag"))
    return lag.withColumn("above", F.col("lag") > threshold)


def batch_alerts(lags: DataFrame, waiting: DataFrame | None, tasks: int) -> tuple[DataFrame, DataFrame]:
    """(alerts, run ends that wait for a neighbour) of one micro-batch and the ends that waited before it."""
    block = [*KEY, "_block"]
    along = Window.partitionBy(*block).orderBy("offset")
    lags = lags.withColumn("_block", F.floor(F.col("offset") / BLOCK)).repartition(tasks, *block)
    lags = materialize(lags.dropDuplicates([*block, "offset"]).withColumns({
        "_first": F.coalesce(F.lag("offset").over(along) < F.col("offset") - 1, F.lit(True)),
        "_last": F.coalesce(F.lead("offset").over(along) > F.col("offset") + 1, F.lit(True)),
        "_before": F.lag("above").over(along),
    }).drop("_block"))
    inside = lags.where("above and not _first and not _before")
    ends = lags.where("_first").withColumn("is_last", F.lit(False)).unionByName(lags.where("_last").withColumn("is_last", F.lit(True)))
    ends = ends.drop("_first", "_last", "_before")
    if waiting is not None:
        ends = ends.unionByName(waiting)
    # A run's last record and the next run's first one meet at the latter's offset.
    ends = ends.withColumn("_meet", F.when(F.col("is_last"), F.col("offset") + 1).otherwise(F.col("offset")))
    firsts, lasts = ends.where("not is_last"), ends.where("is_last").select(*KEY, "_meet", F.struct("*").alias("_last"))
    met = materialize(firsts.select(*KEY, "_meet", F.struct("*").alias("_first")).join(lasts, [*KEY, "_meet"], "full"))
    # Offsets start at 0, so nothing comes before it.
    decided = met.where("_first is not null and (_last is not null or _meet = 0)")
    raised = decided.where("_first.above and not coalesce(_last.above, false)").select("_first.*")
    open_ = met.where("(_first is null or _last is null) and not (_first is not null and _meet = 0)")
    open_ = open_.select(F.coalesce("_first", "_last").alias("_end")).select("_end.*").drop("_meet")
    return inside.select(*ALERT_COLUMNS).unionByName(raised.select(*ALERT_COLUMNS)), open_


def write_alerts(commits: DataFrame, groups: list[str], threshold: int, root: str):
    """The ``foreachBatch`` function that appends a batch's alerts under ``root/alerts``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = os.path.join(root, "waiting")
        waiting = batch.sparkSession.read.parquet(os.path.join(state, f"batch_id={batch_id - 1}")) if batch_id else None
        tasks = tasks_for(batch)
        alerts, open_ = batch_alerts(lag_at_records(batch, commits, groups, threshold, tasks), waiting, tasks)
        alerts.write.mode("overwrite").parquet(os.path.join(root, "alerts", f"batch_id={batch_id}"))
        open_.write.mode("overwrite").parquet(os.path.join(state, f"batch_id={batch_id}"))

    return handle


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far.

    Runs that still wait stand next to a gap in the offsets.  Their neighbour is then
    the nearest run below.
    """
    alerts = spark.read.parquet(os.path.join(root, "alerts"))
    waiting = spark.read.parquet(os.path.join(root, "waiting"))
    waiting = waiting.where(F.col("batch_id") == waiting.agg(F.max("batch_id")).scalar())
    below = Window.partitionBy(*KEY).orderBy("offset", "is_last").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.when(F.col("is_last"), F.col("above")), ignorenulls=True).over(below)
    gaps = waiting.withColumn("_before", before).where("above and not is_last and not coalesce(_before, false)")
    return alerts.select(*ALERT_COLUMNS).unionByName(gaps.select(*ALERT_COLUMNS))
