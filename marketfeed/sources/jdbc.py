"""Appending history rows to a relational table over JDBC.

The table is created when missing with the history DDL (symbol NOT NULL,
DECIMAL(20,8) prices, TIMESTAMP close time, BIGINT ids and count, BOOLEAN
trend).  Rows without a symbol are set aside before the write, so one bad row
cannot fail a whole partition's transaction.  Writes are plain appends in
batches, one connection per partition, capped by ``num_partitions``; a retried
task may append its rows again (at-least-once), so deduplicate downstream when
exactly-once matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfeed.operators.transforms import conform
from marketfeed.schema import DECIMAL_COLUMNS, HISTORY_COLUMNS


def history_ddl(table: str) -> str:
    cols = ["symbol TEXT NOT NULL"]
    cols += [f"{c} DECIMAL(20,8)" for c in DECIMAL_COLUMNS]
    cols += ["close_time TIMESTAMP", "first_id BIGINT", "last_id BIGINT", "count BIGINT", "trend BOOLEAN"]
    return f"CREATE TABLE {table} ({', '.join(cols)})"


def ensure_table(spark, url: str, table: str, properties: dict[str, str]) -> None:
    """Create ``table`` with the history DDL unless it exists (driver-side, one statement)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        meta = conn.getMetaData()
        found = False
        for name in (table, table.upper(), table.lower()):
            rs = meta.getTables(None, None, name, None)
            found = found or rs.next()
            rs.close()
        if not found:
            stmt = conn.createStatement()
            stmt.executeUpdate(history_ddl(table))
            stmt.close()
    finally:
        conn.close()


def append_history(
    history: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 10000,
    num_partitions: int = 8,
) -> DataFrame:
    """Append history rows to ``table``; returns the rejected rows (NULL symbol)."""
    rows = conform(history)
    ensure_table(history.sparkSession, url, table, properties)
    (
        rows.where(F.col("symbol").isNotNull())
        .select(*HISTORY_COLUMNS)
        .write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("numPartitions", num_partitions)
        .options(**properties)
        .save()
    )
    return rows.where(F.col("symbol").isNull())
