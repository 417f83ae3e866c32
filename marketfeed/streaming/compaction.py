"""Moving the consumer's batches into day partitions, in steps that can be repeated.

The consumer leaves one folder of rows per micro-batch.  A compaction writes the
rows of all batches that the stream has committed since the last one into
``days/day=<date>/compaction=<n>``, and then enters the batches in a ledger.
Readers take a batch from the day partitions once the ledger has it, and from
its own folder until then.  So a compaction that stops halfway changes nothing that
readers see, and its repetition writes the same partitions again.

Batch folders are left in place: the ledger tells which of them a storage
rule may delete.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfeed.schema import HISTORY_COLUMNS, history_schema
from marketfeed.streaming.ingest import IngestSinks

LEDGER_SCHEMA = "batch_id long, compaction long"


def committed_batches(spark: SparkSession, sinks: IngestSinks) -> list[int]:
    """Micro-batches that the stream's checkpoint has committed, in order."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(os.path.join(sinks.checkpoint, "commits"))
    fs = path.getFileSystem(context._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n) for n in names if n.isdigit())


def ledger(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """(batch_id, compaction) of every batch that lies in day partitions."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(os.path.join(sinks.root, "compactions"))
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def batch_rows(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """The rows in batch folders, with their ``batch_id``."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in history_schema().fields)
    return spark.read.schema(f"{fields}, batch_id long").parquet(sinks.history)


def enter_batches(spark: SparkSession, sinks: IngestSinks, batches: list[int], number: int) -> None:
    """Let readers find these batches in the partitions of compaction ``number``."""
    entries = spark.createDataFrame([(b, number) for b in batches], LEDGER_SCHEMA).coalesce(1)
    entries.write.mode("append").parquet(os.path.join(sinks.root, "compactions"))


def compact_history(spark: SparkSession, sinks: IngestSinks) -> list[int]:
    """Move all committed batches that aren't yet in day partitions; returns their ids."""
    done = {r.batch_id: r.compaction for r in ledger(spark, sinks).collect()}  # two numbers a batch
    # A checkpoint forgets its oldest commits; all batches up to the latest are committed.
    committed = committed_batches(spark, sinks)
    moving = [r.batch_id for r in batch_rows(spark, sinks).select("batch_id").distinct().collect()
              if r.batch_id not in done and committed and r.batch_id <= committed[-1]]
    if not moving:
        return []
    number = max(done.values(), default=-1) + 1
    rows = batch_rows(spark, sinks).where(F.col("batch_id").isin(moving)).drop("batch_id")
    (
        rows.withColumns({"day": F.to_date("close_time"), "compaction": F.lit(number)})
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "compaction")
        .parquet(os.path.join(sinks.root, "days"))
    )
    enter_batches(spark, sinks, sorted(moving), number)
    return sorted(moving)


def read_compacted(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """The whole history with its ``day``: compacted partitions, and batches that aren't compacted yet."""
    done = ledger(spark, sinks).collect()
    fresh = batch_rows(spark, sinks).where(~F.col("batch_id").isin([r.batch_id for r in done]))
    columns = [*HISTORY_COLUMNS, "day"]
    rows = fresh.withColumn("day", F.to_date("close_time")).select(*columns)
    if not done:
        return rows
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in history_schema().fields)
    days = spark.read.schema(f"{fields}, day date, compaction long").parquet(os.path.join(sinks.root, "days"))
    return days.where(F.col("compaction") <= max(r.compaction for r in done)).select(*columns).unionByName(rows)
