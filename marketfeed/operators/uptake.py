"""When consumer groups take up the records of a topic, from the log of their commits.

A record is taken up by the first commit at or after its time that lies above its offset.
Commits of a group mostly rise, and fall only when the group is set back.  Between two such falls
the commits are ordered by time and offset alike, so an as-of join on the offset finds the first
one above a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfeed.operators.asof import latest_before
from marketfeed.workspace import materialize

KEY = ["consumer_group", "topic", "partition"]


def rising_commits(commits: DataFrame) -> DataFrame:
    """Commits with their ``rise``, numbered per group and partition, its ``top`` offset and the top of ``later`` rises."""
    along = Window.partitionBy(*KEY).orderBy("committed_at", "committed_offset")
    fell = F.coalesce(F.lag("committed_offset").over(along) > F.col("committed_offset"), F.lit(False))
    numbered = commits.select(*KEY, "committed_at", "committed_offset", fell.cast("int").alias("_fell"))
    numbered = materialize(numbered.withColumn("rise", F.sum("_fell").over(along)).drop("_fell"))
    after = Window.partitionBy(*KEY).orderBy("rise").rowsBetween(1, Window.unboundedFollowing)
    tops = numbered.groupBy(*KEY, "rise").agg(F.max("committed_offset").alias("top")).withColumn("later", F.max("top").over(after))
    return materialize(numbered.join(tops, [*KEY, "rise"]))


def taken_up(records: DataFrame, commits: DataFrame) -> DataFrame:
    """(consumer_group, topic, partition, offset, timestamp) with ``taken_at``, NULL for pending records.

    All rows of ``records`` are kept, equal ones too.
    """
    facts = rising_commits(commits)
    # Negated, the latest row before becomes the earliest one after.
    asked = records.select(*KEY, "offset", "timestamp", (-F.unix_micros("timestamp")).alias("_back"))
    back = facts.withColumn("_back", -F.unix_micros("committed_at"))
    near = materialize(latest_before(asked, back, KEY, "_back", "_next", ["committed_offset"]).drop("_back"))
    offset = F.col("offset")
    at_once = F.coalesce(F.col("_next.committed_offset") > offset, F.lit(False))
    same_rise = F.coalesce(F.col("_next.top") > offset, F.lit(False))
    later_rise = ~same_rise & F.coalesce(F.col("_next.later") > offset, F.lit(False))
    names = [*KEY, "offset", "timestamp"]
    decided = near.where(at_once | (~same_rise & ~later_rise)).select(
        *names, F.when(at_once, F.col("_next.committed_at")).alias("taken_at"))
    waiting = near.where(~at_once & same_rise).select(*names, F.col("_next.rise").alias("rise"))
    # A group that was set back: the record's offset comes up again in a later rise.
    tops = facts.select(*KEY, F.col("rise").alias("_rise"), "top").distinct()
    again = near.where(later_rise).select(*names, F.col("_next.rise").alias("rise"), F.monotonically_increasing_id().alias("_id"))
    again = materialize(again).join(tops, KEY).where("_rise > rise and top > offset")
    again = again.groupBy("_id", *names).agg(F.min("_rise").alias("rise")).drop("_id")
    above = facts.select(*KEY, "rise", "committed_at", (-F.col("committed_offset")).alias("_below"), (-F.unix_micros("committed_at")).alias("_early"))
    sought = waiting.unionByName(again).withColumn("_below", -(offset + 1))
    found = latest_before(sought, above, [*KEY, "rise"], "_below", "_commit", ["_early"])
    return decided.unionByName(found.select(*names, F.col("_commit.committed_at").alias("taken_at")))


def delay_by_hour(taken: DataFrame) -> DataFrame:
    """Per group, topic and hour (UTC): records, pending ones, and median, 95th percentile and maximum of the delay.

    Records are counted by delay first, so an hour's group has a row per millisecond of delay at most.
    """
    group = ["consumer_group", "topic", "hour"]
    second = F.unix_seconds("timestamp")
    delay = F.expr("(unix_micros(taken_at) - unix_micros(timestamp)) div 1000")
    counted = taken.select("consumer_group", "topic", F.timestamp_seconds(second - F.pmod(second, F.lit(3600))).alias("hour"), delay.alias("ms"))
    counted = counted.groupBy(*group, "ms").agg(F.count("*").alias("n"))
    known = F.when(F.col("ms").isNotNull(), F.col("n"))
    up_to = F.sum(known).over(Window.partitionBy(*group).orderBy("ms"))
    total = F.sum(known).over(Window.partitionBy(*group))
    ranked = counted.withColumns({"_up_to": up_to, "_total": total})
    share = lambda percent: F.min(F.when(100 * F.col("_up_to") >= percent * F.col("_total"), F.col("ms")))
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("records"), F.coalesce(F.sum(F.when(F.col("ms").isNull(), F.col("n"))), F.lit(0)).alias("pending"),
        share(50).alias("median_ms"), share(95).alias("p95_ms"), F.max("ms").alias("max_ms"))
