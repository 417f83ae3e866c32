"""From decoded topic records to rows of the typed history table.

The consumer's chain, one projection each: trend flag, drop ``openTime``,
epoch milliseconds to a whole-second timestamp, rename to snake case, hold the
row to the table schema, and set aside rows without a symbol.  Catalyst
collapses the chain into a single projection after the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfeed.functions.decode import decode_messages
from marketfeed.functions.timeconv import epoch_ms_to_timestamp
from marketfeed.schema import DECIMAL_COLUMNS, history_schema


def trend_flag(price_change: Column) -> Column:
    """True exactly when the change is above zero; zero, negative or NULL give false."""
    return F.coalesce(price_change > 0, F.lit(False))


def history_projection(keep: list[str] | tuple[str, ...] = ()) -> list[Column]:
    """Columns of a decoded frame -> the 21 history columns (plus ``keep``)."""
    cols = [F.col(c) for c in keep]
    cols.append(F.col("symbol"))
    cols += [F.col(c) for c in DECIMAL_COLUMNS]
    cols += [
        epoch_ms_to_timestamp(F.col("close_time_ms")).alias("close_time"),
        F.col("first_id"),
        F.col("last_id"),
        F.col("count"),
        trend_flag(F.col("price_change")).alias("trend"),
    ]
    return cols


def to_history(decoded: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Decoded records -> history rows, all records kept (symbol may be NULL)."""
    return decoded.select(*history_projection(keep))


def conform(df: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Hold rows to the history table schema: column order and types."""
    schema = history_schema()
    cols = [F.col(c) for c in keep]
    cols += [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def messages_to_history(
    messages: DataFrame, keep: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """Topic records -> loadable history rows (the consumer's transform, batch or stream)."""
    decoded = decode_messages(messages, keep=list(keep))
    accepted = to_history(decoded.where(F.col("symbol").isNotNull()), keep)
    return conform(accepted, keep)
