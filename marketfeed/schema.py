"""Field lists of the ticker feed and of the typed history table.

Everything else (the decode schema, the history table schema, the rename
mapping, the encoder) is derived from the lists below, so a field is added or
changed in one place.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# The fifteen decimal keys of a 24-hour ticker object, in the order the
# endpoint sends them.  They travel as quoted strings.
TICKER_DECIMAL_KEYS = (
    "priceChange",
    "priceChangePercent",
    "weightedAvgPrice",
    "prevClosePrice",
    "lastPrice",
    "lastQty",
    "bidPrice",
    "bidQty",
    "askPrice",
    "askQty",
    "openPrice",
    "highPrice",
    "lowPrice",
    "volume",
    "quoteVolume",
)

# The five integer keys of a ticker object, in wire order: window start and
# end in epoch milliseconds, first and last trade id, and the trade count.
TICKER_INTEGER_KEYS = ("openTime", "closeTime", "firstId", "lastId", "count")

TICKER_KEYS = ("symbol",) + TICKER_DECIMAL_KEYS + TICKER_INTEGER_KEYS

# Prices and quantities: 12 integer digits and 8 fraction digits.
PRICE = T.DecimalType(20, 8)


def snake_case(name: str) -> str:
    """``priceChangePercent`` -> ``price_change_percent``."""
    return re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower()


DECIMAL_COLUMNS = tuple(snake_case(k) for k in TICKER_DECIMAL_KEYS)

HISTORY_COLUMNS = (
    ("symbol",)
    + DECIMAL_COLUMNS
    + ("close_time", "first_id", "last_id", "count", "trend")
)

# Columns of a decoded topic record: the raw epoch times are kept.
DECODED_COLUMNS = (
    ("symbol",)
    + DECIMAL_COLUMNS
    + ("open_time", "close_time_ms", "first_id", "last_id", "count")
)


def wire_schema(corrupt_field: str | None = None) -> T.StructType:
    """Decode schema of one ticker object, optionally with a corrupt-record field."""
    fields = [T.StructField("symbol", T.StringType())]
    fields += [T.StructField(k, PRICE) for k in TICKER_DECIMAL_KEYS]
    fields += [T.StructField(k, T.LongType()) for k in TICKER_INTEGER_KEYS]
    if corrupt_field:
        fields.append(T.StructField(corrupt_field, T.StringType()))
    return T.StructType(fields)


def history_schema() -> T.StructType:
    """The 21-column history table: symbol is the only required column."""
    fields = [T.StructField("symbol", T.StringType(), False)]
    fields += [T.StructField(c, PRICE) for c in DECIMAL_COLUMNS]
    fields += [
        T.StructField("close_time", T.TimestampNTZType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("last_id", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("trend", T.BooleanType()),
    ]
    return T.StructType(fields)


def rename_mapping() -> dict[str, str]:
    """Wire key -> history column, for every key that keeps a column."""
    mapping = {k: snake_case(k) for k in TICKER_KEYS if k != "openTime"}
    return mapping


TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)
