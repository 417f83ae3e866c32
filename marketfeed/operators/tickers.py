"""Ticker-level views of the topic: distinct tickers, daily closes, hourly bars.

Every analytic job starts from the same "topic tickers": payloads decoded by the
consumer's rules, with a close time and a canonical symbol.  Jobs that count or
average tickers take republished byte-identical copies once.  Copies are recognised
by the SHA-256 of their bytes, so the de-duplicating shuffle carries 64 hex characters
and the decoded columns instead of the raw payload, and its hash keys are
uniform even when one pair dominates the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfeed.functions.decode import decode_messages
from marketfeed.functions.symbols import normalize_symbol
from marketfeed.functions.timeconv import floor_ntz
from marketfeed.operators.selection import pick_per_group
from marketfeed.operators.transforms import history_projection

# Tie-break of "the newest ticker": close time, then last trade id, then last
# price, greatest first with NULLs last.
NEWEST_ORDER = ("close_time", "last_id", "last_price")


def decoded_history(messages: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Every topic record as history columns (symbol may be NULL), plus ``keep``."""
    decoded = decode_messages(messages, keep=list(keep))
    return decoded.select(*history_projection(keep))


def topic_tickers(messages: DataFrame, keep: list[str] | tuple[str, ...] = (), distinct: bool = True) -> DataFrame:
    """Payloads decoded to history rows with a close time, symbol normalised.

    ``distinct`` takes each payload once, which shuffles every record. Results
    that only pick the least or greatest row of a group don't change with
    copies and do without.
    """
    if not distinct:
        rows = decoded_history(messages.select(*keep, "value"), keep=list(keep))
        rows = rows.where(F.col("symbol").isNotNull() & F.col("close_time").isNotNull())
        return rows.withColumn("symbol", normalize_symbol(F.col("symbol")))
    with_digest = messages.select(
        *keep, F.sha2(F.col("value"), 256).alias("digest"), F.col("value")
    )
    rows = decoded_history(with_digest, keep=list(keep) + ["digest"])
    rows = rows.where(F.col("symbol").isNotNull() & F.col("close_time").isNotNull())
    rows = rows.dropDuplicates(["digest"])
    return rows.withColumn("symbol", normalize_symbol(F.col("symbol"))).drop("digest")


def newest_order() -> list:
    return [F.col(c) for c in NEWEST_ORDER]


def latest_per_symbol(tickers: DataFrame, payload: list[str], count_as: str = "updates") -> DataFrame:
    """The newest ticker of every symbol and how many tickers it has."""
    return pick_per_group(tickers, ["symbol"], newest_order(), payload, count_as=count_as)


def daily_closes(tickers: DataFrame) -> DataFrame:
    """Closing ticker per (symbol, UTC day): the day's newest ticker.

    Columns: symbol, day, close_time, close_price, quote_volume,
    price_change_percent, last_id, updates.
    """
    with_day = tickers.withColumn("day", F.to_date(F.col("close_time")))
    payload = ["close_time", "last_price", "quote_volume", "price_change_percent", "last_id"]
    out = pick_per_group(with_day, ["symbol", "day"], newest_order(), payload, count_as="updates")
    return out.withColumnRenamed("last_price", "close_price")


def price_bars(tickers: DataFrame, bucket, name: str) -> DataFrame:
    """Open, high, low, close of the last price per (symbol, ``bucket``).

    Open is the earliest ticker of the bucket and close the latest, ties at
    equal close time going to the smaller last trade id, then the smaller
    price.  The struct min and max aggregate map-side, so a busy pair is one
    row per task and bucket before the shuffle.
    """
    priced = tickers.where(F.col("last_price").isNotNull()).withColumn(name, bucket)
    order = F.struct(F.col("close_time"), F.col("last_id"), F.col("last_price"))
    return priced.groupBy("symbol", name).agg(
        F.min(order)["last_price"].alias("open"),
        F.max("last_price").alias("high"),
        F.min("last_price").alias("low"),
        F.max(order)["last_price"].alias("close"),
        F.count(F.lit(1)).alias("updates"),
    )


def hourly_bars(tickers: DataFrame) -> DataFrame:
    """Hourly bars of the last price, per (symbol, hour)."""
    return price_bars(tickers, floor_ntz(F.col("close_time"), "HOUR"), "hour")


def daily_bars(tickers: DataFrame) -> DataFrame:
    """Daily bars of the last price, per (symbol, UTC close day)."""
    return price_bars(tickers, F.to_date(F.col("close_time")), "day")


def daily_log_returns(closes: DataFrame) -> DataFrame:
    """Day-over-day log return of positive closes; a missing day breaks the chain."""
    positive = closes.where(F.col("close_price") > 0).select("symbol", "day", "close_price")
    w = Window.partitionBy("symbol").orderBy("day")
    lagged = positive.select(
        "symbol",
        "day",
        "close_price",
        F.lag("day").over(w).alias("prev_day"),
        F.lag("close_price").over(w).alias("prev_close"),
    )
    return lagged.where(F.col("prev_day") == F.date_sub(F.col("day"), 1)).select(
        "symbol",
        "day",
        "close_price",
        "prev_close",
        F.ln(F.col("close_price").cast("double") / F.col("prev_close").cast("double")).alias(
            "log_return"
        ),
    )


# Quote assets and the pair whose close converts them into the USD stable asset.
USDQ = "USDQ"
USDQ_RATE_PAIRS = {"ORB": "ORBUSDQ", "ZYN": "ZYNUSDQ", "EURQ": "EURQUSDQ"}


def usdq_volumes(closes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each pair's closing 24-hour quote volume converted to USDQ, per day.

    The rate of a quote asset on a day is 1 for USDQ and the close of its USDQ
    pair that day otherwise.  Rates are one row per (day, asset); adaptive
    execution broadcasts them once their measured size is known.
    """
    listed = pairs.select("symbol", "quote_asset")
    rate_rows = [(USDQ, None)] + [(a, p) for a, p in USDQ_RATE_PAIRS.items()]
    spark = closes.sparkSession
    rate_pairs = spark.createDataFrame(rate_rows, "quote_asset string, rate_symbol string")
    rates = (
        closes.join(F.broadcast(rate_pairs), closes.symbol == rate_pairs.rate_symbol)
        .select("day", "quote_asset", F.col("close_price").alias("rate"))
    )
    days = closes.select("day").distinct()
    usdq_rate = days.select("day", F.lit(USDQ).alias("quote_asset"), F.lit(1).cast("decimal(20,8)").alias("rate"))
    all_rates = rates.unionByName(usdq_rate)
    joined = (
        closes.where(F.col("quote_volume").isNotNull())
        .join(listed, "symbol")
        .join(all_rates, ["day", "quote_asset"])
        .where(F.col("rate").isNotNull())
    )
    return joined.select(
        "day",
        "symbol",
        "quote_asset",
        (F.col("quote_volume") * F.col("rate")).cast("double").alias("usdq_volume"),
    )
