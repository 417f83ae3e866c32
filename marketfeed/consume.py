"""The consumer as a service: follow a Kafka topic and append its tickers to a SQL table or to folders.

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2,org.postgresql:postgresql:42.7.4 \\
        --py-files marketfeed.zip marketfeed/consume.py --servers broker:9092 --topic ticker_24h \\
        --root s3a://feed/consumer --jdbc-url jdbc:postgresql://db/feed --user feed

``--root`` holds the stream's checkpoint, a log of all batches with their outcome, and the records
without a symbol.  Without ``--jdbc-url`` the history is written there too.  The password comes from
``--password`` or, unseen by other users of the machine, from the environment variable
JDBC_PASSWORD.  A restart on the same root goes on where the last run stopped.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from marketfeed.sources import jdbc, topic
from marketfeed.streaming.ingest import IngestSinks, Writer, start_ingest, write_batch


def table_writer(url: str, table: str, properties: dict[str, str]) -> Writer:
    """Append each batch's rows to a SQL table, and keep the records set aside in the sinks' quarantine.

    A batch that fails between the append and its commit is appended again.
    """

    def write(accepted: DataFrame, rejected: DataFrame, sinks: IngestSinks, batch_id: int) -> None:
        rejected.write.mode("overwrite").parquet(os.path.join(sinks.quarantine, f"batch_id={batch_id}"))
        jdbc.append_history(accepted, url, table, properties)

    return write


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="marketfeed.consume", description=__doc__.splitlines()[0])
    parser.add_argument("--servers", required=True, help="the brokers' addresses")
    parser.add_argument("--topic", required=True)
    parser.add_argument("--root", required=True, help="folder of the checkpoint, batch log and quarantine, shared by the cluster")
    parser.add_argument("--start", default="latest", help="where a first run starts: latest, earliest, or Kafka's JSON of offsets")
    parser.add_argument("--batch-records", type=int, default=1_000_000, help="most records of a micro-batch")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--table", default="ticker_history")
    parser.add_argument("--user")
    parser.add_argument("--password", default=os.environ.get("JDBC_PASSWORD"))
    parser.add_argument("--driver", default="org.postgresql.Driver")
    parser.add_argument("--skip-failed", action="store_true", help="log a batch that can't be written and go on")
    parser.add_argument("--once", action="store_true", help="stop after the records that are there now")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = arguments(argv)
    spark = SparkSession.builder.appName(f"consume-{args.topic}").getOrCreate()
    records = topic.kafka_stream(spark, args.servers, args.topic, args.start, maxOffsetsPerTrigger=args.batch_records)
    writer = write_batch
    if args.jdbc_url:
        login = {"user": args.user, "password": args.password, "driver": args.driver}
        writer = table_writer(args.jdbc_url, args.table, {k: v for k, v in login.items() if v})
    query = start_ingest(records, IngestSinks(args.root), "skip" if args.skip_failed else "raise", writer, available_now=args.once)
    query.awaitTermination()


if __name__ == "__main__":
    main()
