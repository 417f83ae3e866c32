"""What the collected prices say about investing: a momentum portfolio's past, and the market's common factors."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfeed.plans.market import gap_filled_daily_close
from marketfeed.plans.registry import job
from marketfeed.sources.tables import read_table
from marketfeed.workspace import materialize

#: A factor with a smaller share of the variance is rounding.
LEAST_SHARE = 1e-12
#: Loadings this close in magnitude count as equal when a factor's sign is set.
SAME_LOADING = 1e-9


def momentum_holdings(prices: DataFrame, top: int, lookback: int) -> DataFrame:
    """(day, symbol, move) of the ``top`` pairs by momentum at each day's close, held until the next one.

    ``prices`` are (symbol, day, price) without missing days.  ``move`` is the price's change while held.
    """
    along = Window.partitionBy("symbol").orderBy("day")
    moves = prices.select("day", "symbol", (F.col("price") / F.lag("price", lookback).over(along) - 1).alias("momentum"),
                          (F.lead("price").over(along) / F.col("price") - 1).alias("move"))
    best = Window.partitionBy("day").orderBy(F.desc("momentum"), "symbol")
    ranked = moves.where("momentum is not null and move is not null").withColumn("_rank", F.row_number().over(best))
    return ranked.where(F.col("_rank") <= top).select("day", "symbol", "move")


def portfolio_value(held: DataFrame, fee: float) -> DataFrame:
    """The value of equal parts of each day's holdings, after fees on what is bought and sold."""
    days = held.groupBy("day").agg(
        F.sort_array(F.collect_list("symbol")).alias("holdings"), F.avg("move").alias("day_return"), F.sum(1 + F.col("move")).alias("_worth"))
    shares = held.join(days, "day")
    bought = shares.select("day", "symbol", (1 / F.size("holdings")).alias("_new"))
    # At the next close, shares have moved with their prices.
    owned = shares.select(F.date_add("day", 1).alias("day"), "symbol", ((1 + F.col("move")) / F.col("_worth")).alias("_old"))
    change = F.abs(F.coalesce("_new", F.lit(0.0)) - F.coalesce("_old", F.lit(0.0)))
    turnover = bought.join(owned, ["day", "symbol"], "full").groupBy("day").agg(F.sum(change).alias("turnover"))
    growth = (1 - fee * F.col("turnover")) * (1 + F.col("day_return"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row per day
    return days.join(turnover, "day").select(
        F.date_add("day", 1).alias("day"), "holdings", "day_return", "turnover", (100 * F.product(growth).over(so_far)).alias("value"))


@job
def momentum_portfolio_backtest(spark: SparkSession, tables: str, top: int = 5, lookback: int = 7, fee: float = 0.001) -> DataFrame:
    """Hold the pairs in USDQ that rose most over ``lookback`` days, rebalance daily, and follow the value from 100.

    A row tells of one day held: its holdings, their mean return, the turnover before it and the value after it.
    """
    in_usdq = read_table(spark, tables, "trading_pairs").where("quote_asset = 'USDQ'").select("symbol")
    prices = gap_filled_daily_close(spark, tables).join(in_usdq, "symbol", "left_semi")
    prices = prices.select("symbol", "day", F.col("close_price").cast("double").alias("price"))
    return portfolio_value(materialize(momentum_holdings(prices, top, lookback)), fee)


def scaled_returns(closes: DataFrame) -> DataFrame:
    """(day, symbol, z): daily log returns with mean 0 and variance 1 per symbol, 0 standing for missing ones.

    Days run from the second to the last one.  Symbols with the same return on all days are left out.
    """
    price = F.col("close_price").cast("double")
    along = Window.partitionBy("symbol").orderBy("day")
    returns = closes.select("symbol", "day", F.ln(price / F.lag(price).over(along)).alias("_return"))
    span = closes.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span.first is None or span.first == span.last:
        return returns.where("false").select("day", "symbol", F.col("_return").alias("z"))
    days = F.explode(F.sequence(F.date_add(F.lit(span.first), 1), F.lit(span.last))).alias("day")
    grid = closes.select("symbol").distinct().select("symbol", days).join(returns, ["symbol", "day"], "left")
    whole = Window.partitionBy("symbol")
    value = F.coalesce("_return", F.lit(0.0))
    grid = grid.select("day", "symbol", value.alias("r")).withColumns({
        "_mean": F.avg("r").over(whole), "_spread": F.stddev_pop("r").over(whole), "_varies": F.min("r").over(whole) < F.max("r").over(whole)})
    return grid.where("_varies").select("day", "symbol", ((F.col("r") - F.col("_mean")) / F.col("_spread")).alias("z"))


@job
def market_return_factors(spark: SparkSession, tables: str, factors: int = 3) -> DataFrame:
    """The common factors behind the pairs' daily returns: principal components of the scaled returns.

    ``share`` is the part of all variance that a factor explains, ``loading`` a pair's correlation
    with it.  The factors are found as series over days, from the products of the days' returns summed
    over all pairs.  So the driver decomposes a matrix of days by days, however many pairs there are.
    """
    return common_factors(materialize(scaled_returns(materialize(gap_filled_daily_close(spark, tables)))), factors)


def common_factors(scaled: DataFrame, factors: int) -> DataFrame:
    """(factor, symbol, share, loading) of scaled returns (day, symbol, z) that have every day for every symbol."""
    series = F.transform(F.sort_array(F.collect_list(F.struct("day", "z"))), lambda d: d["z"])
    pairs = materialize(scaled.groupBy("symbol").agg(series.alias("z")))
    out = "factor int, symbol string, share double, loading double"
    if pairs.isEmpty():
        return scaled.sparkSession.createDataFrame([], out)
    vectors = MLUtils.convertVectorColumnsFromML(pairs.select(array_to_vector("z").alias("z")), "z")
    products = RowMatrix(vectors).computeGramianMatrix().toArray()
    variances, days = np.linalg.eigh(products)
    shares = variances[::-1] / products.trace()
    found = [(i + 1, share, days[:, -1 - i].tolist()) for i, share in enumerate(shares[:factors].tolist()) if share > LEAST_SHARE]
    # The factors' series have length 1, the pairs' the square root of the number of days.
    products = F.zip_with("z", "series", lambda z, x: z * x)
    loading = F.aggregate(products, F.lit(0.0), lambda total, x: total + x) / len(days) ** 0.5
    known = F.broadcast(scaled.sparkSession.createDataFrame(found, "factor int, share double, series array<double>"))
    loadings = materialize(pairs.crossJoin(known).select("factor", "symbol", "share", loading.alias("loading")))
    size = F.abs("loading")
    largest = loadings.groupBy("factor").agg(F.max(size).alias("_largest"))
    leads = loadings.join(F.broadcast(largest), "factor").where(size >= F.col("_largest") - SAME_LOADING)
    signs = leads.groupBy("factor").agg(F.signum(F.min_by("loading", "symbol")).alias("_sign"))
    return loadings.join(F.broadcast(signs), "factor").select("factor", "symbol", "share", (F.col("_sign") * F.col("loading")).alias("loading"))
