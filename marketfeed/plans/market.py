"""Market views over the topic tickers: state, closes, bars, rankings, volumes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfeed.functions.timeconv import floor_ntz, utc_instant, utc_wall_clock
from marketfeed.operators.asof import latest_before
from marketfeed.operators.ranking import global_row_index, near_equal_tiles
from marketfeed.operators.tickers import (
    USDQ,
    daily_bars,
    daily_closes,
    daily_log_returns,
    hourly_bars,
    latest_per_symbol,
    topic_tickers,
    usdq_volumes,
)
from marketfeed.plans.registry import job
from marketfeed.sources import state
from marketfeed.sources.tables import read_columns, read_table
from marketfeed.workspace import materialize, new_run_folder


def tickers(spark: SparkSession, tables: str, distinct: bool = True) -> DataFrame:
    return topic_tickers(read_columns(spark, tables, "ticker_messages", "value"), distinct=distinct)


def closes(spark: SparkSession, tables: str) -> DataFrame:
    """Closing ticker per (symbol, day), materialised: most jobs read it several times."""
    return materialize(daily_closes(tickers(spark, tables, distinct=False)).drop("updates"))


def pairs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "trading_pairs")


LATEST_COLUMNS = [
    "close_time",
    "last_price",
    "bid_price",
    "ask_price",
    "price_change_percent",
    "volume",
    "quote_volume",
    "last_id",
    "trend",
]


@job
def latest_ticker_per_symbol(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Current state: the newest ticker of every pair, upserted into a state table keyed by symbol."""
    latest = latest_per_symbol(tickers(spark, tables), LATEST_COLUMNS)
    table = table or os.path.join(new_run_folder(spark, "latest_ticker"), "state")
    state.upsert(latest, table, batch_id=0)
    return state.current(spark, table, ["symbol"]).select("symbol", *LATEST_COLUMNS, "updates")


@job
def daily_close_per_symbol(spark: SparkSession, tables: str) -> DataFrame:
    """Each pair's closing ticker for every UTC day it traded."""
    return daily_closes(tickers(spark, tables)).select(
        "symbol", "day", "close_time", "close_price", "quote_volume", "updates"
    )


@job
def hourly_bars_per_symbol(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly open, high, low, close bars of the last price."""
    return hourly_bars(tickers(spark, tables)).select(
        "symbol", "hour", "open", "high", "low", "close", "updates"
    )


@job
def daily_bars_per_symbol(spark: SparkSession, tables: str) -> DataFrame:
    """Daily open, high, low, close bars of the last price, with the day's ticker count."""
    return daily_bars(tickers(spark, tables)).select("symbol", "day", "open", "high", "low", "close", "updates")


def _top_per_day(spark: SparkSession, tables: str, gainers: bool, n: int = 10) -> DataFrame:
    c = closes(spark, tables).where(F.col("price_change_percent").isNotNull())
    pct = F.col("price_change_percent")
    order = pct.desc() if gainers else pct.asc()
    w = Window.partitionBy("day").orderBy(order, F.col("symbol").asc())
    ranked = c.select("day", "symbol", "price_change_percent", "close_price",
                      F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= n).select(
        "day", F.col("rank").cast("int").alias("rank"), "symbol", "price_change_percent", "close_price"
    )


@job
def top_gainers_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """The ten pairs with the largest 24-hour percentage gain at each day's close."""
    return _top_per_day(spark, tables, gainers=True)


@job
def top_losers_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """The ten pairs with the largest 24-hour percentage loss at each day's close."""
    return _top_per_day(spark, tables, gainers=False)


@job
def daily_quote_volume_by_quote_asset(spark: SparkSession, tables: str) -> DataFrame:
    """Daily traded value per quote asset, summed exactly from closing quote volumes."""
    c = closes(spark, tables)
    listed = pairs(spark, tables).select("symbol", "quote_asset")
    joined = c.join(listed, "symbol", "left").withColumn(
        "quote_asset", F.coalesce(F.col("quote_asset"), F.lit("UNLISTED"))
    )
    return joined.groupBy("day", "quote_asset").agg(
        F.sum(F.col("quote_volume").cast("decimal(38,8)")).cast("decimal(38,8)").alias("quote_volume"),
        F.count(F.lit(1)).alias("pairs"),
    )


def usdq_daily(spark: SparkSession, tables: str) -> DataFrame:
    return usdq_volumes(closes(spark, tables), pairs(spark, tables))


@job
def daily_volume_in_usdq(spark: SparkSession, tables: str) -> DataFrame:
    """Each pair's daily traded value in USDQ, dense-ranked within the day."""
    v = usdq_daily(spark, tables)
    w = Window.partitionBy("day").orderBy(F.col("usdq_volume").desc())
    return v.select("day", "symbol", "quote_asset", "usdq_volume",
                    F.dense_rank().over(w).cast("int").alias("rank"))


@job
def liquidity_tiers(spark: SparkSession, tables: str, tiers: int = 4) -> DataFrame:
    """Four liquidity tiers by average daily USDQ traded value, near-equal sizes."""
    v = usdq_daily(spark, tables)
    per_symbol = materialize(v.groupBy("symbol").agg(
        F.avg("usdq_volume").alias("avg_usdq_volume"), F.count(F.lit(1)).alias("days")
    ))
    order = [F.col("avg_usdq_volume").desc(), F.col("symbol").asc()]
    indexed = global_row_index(per_symbol, order, "_i")
    total = per_symbol.select(F.count(F.lit(1))).scalar()
    return indexed.select("symbol", "avg_usdq_volume", "days",
                          near_equal_tiles(F.col("_i"), total, tiers).alias("tier"))


def spreads(spark: SparkSession, tables: str) -> DataFrame:
    """Quoted spread in basis points of the mid price, for tickers with both sides above zero."""
    t = tickers(spark, tables).where((F.col("bid_price") > 0) & (F.col("ask_price") > 0))
    bid = F.col("bid_price").cast("double")
    ask = F.col("ask_price").cast("double")
    return t.select(
        "symbol",
        F.to_date("close_time").alias("day"),
        "bid_price",
        "ask_price",
        ((ask - bid) / ((ask + bid) / 2) * 10000).alias("spread_bps"),
    )


@job
def spread_stats_per_symbol_day(spark: SparkSession, tables: str) -> DataFrame:
    """Quotes, mean and max spread in basis points, and crossed quotes per pair and day."""
    return spreads(spark, tables).groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg("spread_bps").alias("avg_spread_bps"),
        F.max("spread_bps").alias("max_spread_bps"),
        F.count(F.when(F.col("bid_price") > F.col("ask_price"), 1)).alias("crossed"),
    )


@job
def daily_trade_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Trades per pair and day from the growth of the last trade id between daily closes."""
    c = closes(spark, tables).select("symbol", "day", "last_id")
    prev = c.select("symbol", F.date_add("day", 1).alias("day"), F.col("last_id").alias("prev_last_id"))
    joined = c.join(prev, ["symbol", "day"])
    ok = (F.col("last_id") >= 0) & (F.col("prev_last_id") >= 0)
    return joined.where(ok).select(
        "symbol", "day", "last_id", (F.col("last_id") - F.col("prev_last_id")).alias("trades")
    )


@job
def gap_filled_daily_close(spark: SparkSession, tables: str) -> DataFrame:
    """A complete daily close series per pair, carrying the last close over missing days."""
    c = closes(spark, tables).where(F.col("close_price") > 0).select("symbol", "day", "close_price")
    last_day = c.select(F.max("day")).scalar()
    w = Window.partitionBy("symbol").orderBy("day")
    # Each close covers the days up to the next close (or the last day).
    spans = c.select(
        "symbol",
        "day",
        "close_price",
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), last_day).alias("until"),
    )
    days = spans.select(
        "symbol",
        "close_price",
        "day",
        F.explode(F.sequence(F.col("day"), F.col("until"))).alias("on"),
    )
    return days.select(
        "symbol",
        F.col("on").alias("day"),
        "close_price",
        (F.col("on") != F.col("day")).alias("filled"),
    )


@job
def symbol_activity_gaps(spark: SparkSession, tables: str, hours: float = 6.0) -> DataFrame:
    """Stretches of more than six hours in which a pair sent no ticker update.

    No gap longer than an hour fits inside one clock hour, so only the first
    and last update of each (symbol, hour) matter: a partial aggregate reduces
    a busy pair to one row per hour before the shuffle, and the ordered pass
    runs over at most one row per hour of the span.
    """
    t = tickers(spark, tables, distinct=False).withColumn("_h", floor_ntz(F.col("close_time"), "HOUR"))
    per_hour = t.groupBy("symbol", "_h").agg(
        F.min("close_time").alias("first"), F.max("close_time").alias("last")
    )
    w = Window.partitionBy("symbol").orderBy("_h")
    nxt = per_hour.select("symbol", F.col("last").alias("gap_start"),
                          F.lead("first").over(w).alias("gap_end"))
    micros = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end"))
    return nxt.where(F.col("gap_end").isNotNull()).select(
        "symbol", "gap_start", "gap_end", (micros / F.lit(3_600_000_000)).cast("double").alias("gap_hours")
    ).where(F.col("gap_hours") > hours)


@job
def inactive_listed_pairs(spark: SparkSession, tables: str, cutoff: str = "2025-03-02 00:00:00") -> DataFrame:
    """Pairs listed as TRADING whose newest ticker is older than ``cutoff``, or that never sent one."""
    t = tickers(spark, tables).groupBy("symbol").agg(
        F.max("close_time").alias("last_close_time"), F.count(F.lit(1)).alias("updates")
    )
    listed = pairs(spark, tables).where(F.col("status") == "TRADING").select("symbol")
    joined = listed.join(t, "symbol", "left")
    limit = F.to_timestamp_ntz(F.lit(cutoff))
    return joined.where(
        F.col("last_close_time").isNull() | (F.col("last_close_time") < limit)
    ).select("symbol", "last_close_time", F.coalesce(F.col("updates"), F.lit(0)).cast("long").alias("updates"))


@job
def first_day_after_listing(
    spark: SparkSession,
    tables: str,
    listed_from: str = "2025-02-01 00:00:00",
    listed_until: str = "2025-03-03 00:00:00",
) -> DataFrame:
    """First-24-hour return of pairs listed during the covered span."""
    listed = pairs(spark, tables).where(
        (F.col("listed_at") >= utc_instant(listed_from)) & (F.col("listed_at") < utc_instant(listed_until))
    ).select("symbol", "listed_at")
    t = tickers(spark, tables, distinct=False).where(F.col("last_price").isNotNull()).join(
        listed.select("symbol"), "symbol"
    ).select("symbol", "close_time", "last_id", "last_price")
    first = t.groupBy("symbol").agg(
        F.min(F.struct("close_time", "last_id", "last_price")).alias("_f")
    ).select("symbol", F.col("_f.close_time").alias("first_close_time"),
             F.col("_f.last_price").alias("first_price"))
    within = t.join(first, "symbol").where(
        F.col("close_time") <= F.col("first_close_time") + F.expr("INTERVAL 24 HOURS")
    )
    at24 = within.groupBy("symbol").agg(
        F.max(F.struct("close_time", "last_id", "last_price")).alias("_l")
    ).select("symbol", F.col("_l.last_price").alias("price_24h"))
    out = listed.join(first, "symbol", "left").join(at24, "symbol", "left")
    ret = F.when(
        F.col("first_price") != 0,
        F.col("price_24h").cast("double") / F.col("first_price").cast("double") - 1,
    )
    return out.select("symbol", "listed_at", "first_close_time", "first_price", "price_24h",
                      ret.alias("return_24h"))


@job
def triangular_cross_rate_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Direct B/USDQ close against B/V x V/USDQ, per hour where all three pairs have a bar."""
    bars = materialize(hourly_bars(tickers(spark, tables, distinct=False)).select("symbol", "hour", "close"))
    p = pairs(spark, tables).select("symbol", "base_asset", "quote_asset")
    # Triangles come from the listing alone: (B/USDQ, B/V, V/USDQ) symbols.
    direct = p.where(F.col("quote_asset") == "USDQ").select(
        F.col("base_asset").alias("b"), F.col("symbol").alias("direct_symbol"))
    cross = p.where(F.col("quote_asset") != "USDQ").select(
        F.col("base_asset").alias("b"), F.col("quote_asset").alias("v"), F.col("symbol").alias("cross_symbol"))
    via = p.where(F.col("quote_asset") == "USDQ").select(
        F.col("base_asset").alias("v"), F.col("symbol").alias("via_symbol"))
    tri = direct.join(cross, "b").join(via, "v")

    def leg(sym: str, name: str) -> DataFrame:
        return bars.select(F.col("symbol").alias(sym), "hour", F.col("close").alias(name))

    out = (
        tri.join(leg("direct_symbol", "d"), "direct_symbol")
        .join(leg("cross_symbol", "x"), ["cross_symbol", "hour"])
        .join(leg("via_symbol", "y"), ["via_symbol", "hour"])
        .where(F.col("d") != 0)
    )
    direct_v = F.col("d").cast("double")
    implied = F.col("x").cast("double") * F.col("y").cast("double")
    return out.select(
        F.col("b").alias("base_asset"),
        F.col("v").alias("via_asset"),
        "hour",
        direct_v.alias("direct"),
        implied.alias("implied"),
        ((implied / direct_v - 1) * 10000).alias("gap_bps"),
    )


@job
def daily_log_returns_job(spark: SparkSession, tables: str) -> DataFrame:
    """Day-over-day log return of each pair's closing price."""
    return daily_log_returns(closes(spark, tables))


@job
def daily_vwap_per_symbol(spark: SparkSession, tables: str) -> DataFrame:
    """Volume-weighted average price per pair and close day.

    Each distinct topic ticker contributes its 24-hour weighted average price
    weighted by its 24-hour base volume; tickers missing either, or with zero
    volume, are left out.  Sums run in exact decimals; only the final ratio is
    a double (a decimal quotient would lose scale).
    """
    t = tickers(spark, tables).where(
        F.col("weighted_avg_price").isNotNull() & F.col("volume").isNotNull() & (F.col("volume") > 0)
    )
    agg = t.groupBy("symbol", F.to_date("close_time").alias("day")).agg(
        F.sum(F.col("weighted_avg_price") * F.col("volume")).alias("_pv"),
        F.sum("volume").alias("_v"),
        F.count(F.lit(1)).alias("tickers"),
    )
    return agg.select(
        "symbol",
        "day",
        (F.col("_pv").cast("double") / F.col("_v").cast("double")).alias("vwap"),
        F.col("_v").cast("decimal(38,8)").alias("volume"),
        "tickers",
    )


@job
def daily_close_revisions(spark: SparkSession, tables: str, delay_hours: float = 1.0) -> DataFrame:
    """Daily closes that late tickers revised: the close as known so long after midnight, and the final one.

    Days without any ticker by then have null reported columns.  Both closes
    come from one aggregation, so a busy pair is one row per task and day.
    """
    records = read_columns(spark, tables, "ticker_messages", "timestamp", "value")
    t = topic_tickers(records, keep=["timestamp"], distinct=False).withColumn("day", F.to_date("close_time"))
    deadline = F.date_add("day", 1).cast("timestamp_ntz") + F.make_dt_interval(secs=F.lit(3600.0 * float(delay_hours)))
    ticker = F.struct("close_time", "last_id", "last_price")
    known = F.when(utc_wall_clock(F.col("timestamp")) < deadline, ticker)
    c = t.groupBy("symbol", "day").agg(F.max(ticker).alias("_f"), F.max(known).alias("_r"))
    same = F.col("_r.close_time").eqNullSafe(F.col("_f.close_time")) & F.col("_r.last_price").eqNullSafe(F.col("_f.last_price"))
    return c.where(F.col("_r").isNull() | ~same).select(
        "symbol", "day", F.col("_r.close_time").alias("reported_close_time"), F.col("_r.last_price").alias("reported_price"),
        F.col("_f.close_time").alias("close_time"), F.col("_f.last_price").alias("close_price"),
    )


@job
def market_index_daily(spark: SparkSession, tables: str) -> DataFrame:
    """An index of all pairs quoted in USDQ: their mean daily return, weighted by the day before's volume, chained from 100."""
    c = closes(spark, tables)
    listed = pairs(spark, tables).where(F.col("quote_asset") == "USDQ").select("symbol")
    weights = c.where(F.col("quote_volume") > 0).select(
        "symbol", F.date_add("day", 1).alias("day"), F.col("quote_volume").cast("double").alias("_w"))
    members = daily_log_returns(c).join(listed, "symbol").join(weights, ["symbol", "day"]).withColumn(
        "_r", F.col("close_price").cast("double") / F.col("prev_close").cast("double") - 1)
    daily = members.groupBy("day").agg(
        F.count("*").alias("members"), (F.sum(F.col("_w") * F.col("_r")) / F.sum("_w")).alias("day_return"))
    # One row per day, so one task can hold the series.
    chained = F.product(1 + F.col("day_return")).over(Window.orderBy("day"))
    return daily.select("day", "members", "day_return", (100 * chained).alias("index_value"))


@job
def ticker_prices_in_usdq(spark: SparkSession, tables: str) -> DataFrame:
    """Every ticker's last price in USDQ, at the rate of its quote asset at that moment.

    The rate is the latest price of the asset's own USDQ pair at or before the
    ticker's close time, however old.  Without one the price in USDQ is NULL.
    """
    priced = tickers(spark, tables, distinct=False).where("last_price is not null").select("symbol", "close_time", "last_price", "last_id")
    listed = read_table(spark, tables, "trading_pairs").select("symbol", "quote_asset")
    rows = priced.drop("last_id").join(listed, "symbol")
    direct = rows.where(F.col("quote_asset") == USDQ)
    assets = listed.select("quote_asset").distinct().where(F.col("quote_asset") != USDQ)
    rates = priced.where("last_price > 0").join(assets, F.col("symbol") == F.concat("quote_asset", F.lit(USDQ)))
    rates = rates.select("quote_asset", "close_time", "last_id", "last_price")
    found = latest_before(rows.where(F.col("quote_asset") != USDQ), rates, ["quote_asset"], "close_time", "_rate", ["last_id", "last_price"])
    both = direct.select("*", F.lit(1).cast("decimal(20,8)").alias("rate"), F.lit(None).cast("timestamp_ntz").alias("rate_time")).unionByName(
        found.select("*", F.col("_rate.last_price").alias("rate"), F.col("_rate.close_time").alias("rate_time")).drop("_rate"))
    price = F.col("last_price").cast("double") * F.col("rate").cast("double")
    return both.select("symbol", "close_time", "quote_asset", "last_price", "rate", "rate_time", price.alias("price_usdq"))
