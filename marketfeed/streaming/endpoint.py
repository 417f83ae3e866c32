"""Following the ticker endpoint: every response is loaded into the history as it arrives.

A response can't be fetched twice, so polls store their responses in a folder first, and the stream
reads that folder.  Its checkpoint keeps the position, and a repeated batch replaces its own rows.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfeed.functions.decode import decode_messages
from marketfeed.functions.snapshots import explode_snapshot, snapshot_problem
from marketfeed.operators.transforms import conform, to_history
from marketfeed.schema import HISTORY_COLUMNS
from marketfeed.sources.capture import RESPONSE_COLUMNS, Endpoint
from marketfeed.sources.tables import spread
from marketfeed.streaming.ingest import IngestSinks, write_batch

#: What names a ticker of a response.
ELEMENT = ["fetch_id", "position"]


def store_responses(requests: DataFrame, endpoint: Endpoint, folder: str) -> None:
    """Ask the endpoint for every request (ds, shard) once and add the responses to ``folder``."""
    answers = endpoint(requests.select("ds", "shard", F.lit(1).alias("tries")))
    answers.select(*RESPONSE_COLUMNS).write.mode("append").parquet(folder)


def response_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stored responses as a stream."""
    return spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)


def load_batch(sinks: IngestSinks):
    """The ``foreachBatch`` function: tickers to the history, elements without a symbol to the quarantine,
    responses that aren't a JSON array to ``unusable`` with the reason."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        reason = snapshot_problem(F.col("http_status"), F.col("body"))
        unusable = batch.select("fetch_id", "ds", "shard", "fetched_at", reason.alias("reason")).where("reason <> 'empty_array'")
        unusable.write.mode("overwrite").parquet(os.path.join(sinks.root, "unusable", f"batch_id={batch_id}"))
        elements = explode_snapshot(spread(batch.where("http_status = 200").select("fetch_id", "body")))
        values = elements.select(*ELEMENT, F.encode("element", "UTF-8").alias("value"))
        decoded = decode_messages(values, keep=ELEMENT, with_reason=True, keep_value=True).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted = conform(to_history(decoded.where("symbol is not null"), ELEMENT), ELEMENT)
            write_batch(accepted, decoded.where("symbol is null").select(*ELEMENT, "value", "reason"), sinks, batch_id)
        finally:
            decoded.unpersist()

    return handle


def load_responses(source: DataFrame, sinks: IngestSinks) -> None:
    """Load all responses that have arrived since the last run on the same sinks."""
    stream = source.writeStream.foreachBatch(load_batch(sinks)).option("checkpointLocation", sinks.checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()


def read_loaded(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """The tickers loaded so far, named by response and position."""
    return spark.read.parquet(sinks.history).select(*ELEMENT, *HISTORY_COLUMNS)
