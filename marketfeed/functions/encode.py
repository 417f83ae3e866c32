"""Encoding typed tickers back into feed-style JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfeed.functions.timeconv import ntz_epoch_ms
from marketfeed.schema import DECIMAL_COLUMNS, TICKER_DECIMAL_KEYS

# Length of the rolling statistics window: openTime = closeTime - one day.
WINDOW_MS = 86_400_000


def plain_decimal(d: Column) -> Column:
    """A decimal(20,8) as plain text with exactly 8 fraction digits, no exponent.

    Spark casts decimals to plain strings that keep the column's scale.
    """
    return d.cast("decimal(20,8)").cast("string")


def ticker_json(history_row_cols: dict[str, Column] | None = None) -> Column:
    """JSON text of one history row in the feed's camel-case layout.

    Decimals are quoted strings, times epoch milliseconds, ids and count bare
    integers; NULL columns are written as JSON null.  ``trend`` is derived on
    load, so it is not written.
    """
    c = history_row_cols or {}

    def col(name: str) -> Column:
        return c.get(name, F.col(name))

    close_ms = ntz_epoch_ms(col("close_time"))
    fields = [col("symbol").alias("symbol")]
    fields += [
        plain_decimal(col(snake)).alias(key)
        for key, snake in zip(TICKER_DECIMAL_KEYS, DECIMAL_COLUMNS)
    ]
    fields += [
        (close_ms - F.lit(WINDOW_MS)).alias("openTime"),
        close_ms.alias("closeTime"),
        col("first_id").alias("firstId"),
        col("last_id").alias("lastId"),
        col("count").alias("count"),
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def encode_messages(history: DataFrame) -> DataFrame:
    """One keyless UTF-8 JSON message (``value binary``) per history row."""
    return history.select(F.encode(ticker_json(), "UTF-8").alias("value"))
