"""Learned models over daily series: next-day direction, next-day volume, return clusters.

Training and scoring run on Spark ML estimators over (symbol, day) examples;
features look only at data up to and including the example's day.  Model
settings are chosen on the last week of the training period (a time-ordered
hold-out), never on the scored days.
"""

from __future__ import annotations


from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfeed.operators.tickers import daily_log_returns
from marketfeed.plans.market import closes, usdq_daily
from marketfeed.plans.registry import job
from marketfeed.workspace import shared_root

SPLIT_DAY = "2025-02-22"
HOLDOUT_DAYS = 7


def _lags(df: DataFrame, value: str, n: int, prefix: str) -> DataFrame:
    """Add ``prefix0..prefix{n-1}``: the value on day, day-1, ... (NULL when that day is missing)."""
    w = Window.partitionBy("symbol").orderBy("day")
    out = df
    for i in range(n):
        if i == 0:
            out = out.withColumn(f"{prefix}0", F.col(value))
            continue
        out = out.withColumn(
            f"{prefix}{i}",
            F.when(F.lag("day", i).over(w) == F.date_sub(F.col("day"), i), F.lag(value, i).over(w)),
        )
    return out


def _next(df: DataFrame, value: str, name: str) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("day")
    return df.withColumn(
        name, F.when(F.lead("day").over(w) == F.date_add(F.col("day"), 1), F.lead(value).over(w))
    )


def _split(examples: DataFrame, split_day: str):
    split = F.lit(split_day).cast("date")
    train = examples.where(F.col("day") < split)
    test = examples.where(F.col("day") >= split)
    holdout_start = F.date_sub(split, HOLDOUT_DAYS)
    fit_part = train.where(F.col("day") < holdout_start)
    holdout = train.where(F.col("day") >= holdout_start)
    return train, test, fit_part, holdout


def _require_rows(fit_part: DataFrame, holdout: DataFrame) -> None:
    """Fail rather than return a model that was never fitted or never tested."""
    for part, what in ((fit_part, "to learn from"), (holdout, "in the hold-out week")):
        if part.isEmpty():
            raise ValueError(f"no pair has enough successive days {what}")


def trend_examples(returns: DataFrame) -> DataFrame:
    """(symbol, day, r0..r4, label): five consecutive returns and tomorrow's direction."""
    ex = _next(_lags(returns, "log_return", 5, "r"), "log_return", "next_return")
    ex = ex.where(F.col("next_return").isNotNull())
    for i in range(5):
        ex = ex.where(F.col(f"r{i}").isNotNull())
    rs = [F.col(f"r{i}") for i in range(5)]
    mean5 = sum(rs[1:], rs[0]) / 5
    return ex.select(
        "symbol",
        "day",
        *rs,
        mean5.alias("mean5"),
        F.sqrt(sum([(r - mean5) * (r - mean5) for r in rs[1:]], (rs[0] - mean5) * (rs[0] - mean5)) / 4).alias("sd5"),
        (F.col("next_return") > 0).alias("label"),
    )


@job
def next_day_trend_classifier(spark: SparkSession, tables: str, split_day: str = SPLIT_DAY) -> DataFrame:
    """Probability that each pair's next daily close is higher, scored on days from ``split_day``."""
    ex = trend_examples(daily_log_returns(closes(spark, tables)))
    feats = ["r0", "r1", "r2", "r3", "r4", "mean5", "sd5"]
    shared_root(spark)
    # Materialised once: every candidate fit re-reads the examples.
    ex = VectorAssembler(inputCols=feats, outputCol="features").transform(
        ex.withColumn("y", F.col("label").cast("double"))
    ).checkpoint()
    train, test, fit_part, holdout = _split(ex, split_day)
    _require_rows(fit_part, holdout)
    best_reg, best_acc = 10.0, -1.0
    for reg in (10.0, 1.0, 0.1, 0.01):
        model = LogisticRegression(featuresCol="features", labelCol="y", regParam=reg).fit(fit_part)
        acc = model.evaluate(holdout).accuracy
        if acc > best_acc + 1e-9:
            best_reg, best_acc = reg, acc
    model = LogisticRegression(featuresCol="features", labelCol="y", regParam=best_reg).fit(train)
    scored = model.transform(test)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "symbol", "day", prob.alias("probability"), (prob >= 0.5).alias("predicted"), "label"
    )


def volume_examples(volumes: DataFrame) -> DataFrame:
    """(symbol, day, v0..v6, mean7, actual): log USDQ volumes and tomorrow's value."""
    v = volumes.where(F.col("usdq_volume") > 0).select(
        "symbol", "day", F.ln("usdq_volume").alias("v")
    )
    ex = _next(_lags(v, "v", 7, "v"), "v", "actual")
    ex = ex.where(F.col("actual").isNotNull())
    lagged = [F.coalesce(F.col(f"v{i}"), F.col("v0")) for i in range(7)]
    return ex.select(
        "symbol",
        "day",
        *[c.alias(f"v{i}") for i, c in enumerate(lagged)],
        (sum(lagged[1:], lagged[0]) / 7).alias("mean7"),
        F.col("actual"),
    )


@job
def quote_volume_forecast(spark: SparkSession, tables: str, split_day: str = SPLIT_DAY) -> DataFrame:
    """Next-day log USDQ traded value per pair, scored on days from ``split_day``.

    A robust (Huber) linear model over the last week of log volumes; it is used
    only where it beat "tomorrow equals today" on the hold-out week,
    otherwise that persistence forecast is kept.
    """
    ex = volume_examples(usdq_daily(spark, tables))
    feats = [f"v{i}" for i in range(7)] + ["mean7"]
    shared_root(spark)
    ex = VectorAssembler(inputCols=feats, outputCol="features").transform(ex).checkpoint()
    train, test, fit_part, holdout = _split(ex, split_day)
    _require_rows(fit_part, holdout)

    def mae(df: DataFrame, pred: Column) -> float:
        return df.select(F.avg(F.abs(pred - F.col("actual")))).first()[0]

    trial = LinearRegression(featuresCol="features", labelCol="actual", loss="huber").fit(fit_part)
    if mae(trial.transform(holdout), F.col("prediction")) < mae(holdout, F.col("v0")):
        model = LinearRegression(featuresCol="features", labelCol="actual", loss="huber").fit(train)
        scored = model.transform(test).withColumn("predicted_log_volume", F.col("prediction"))
    else:
        scored = test.withColumn("predicted_log_volume", F.col("v0"))
    return scored.select(
        "symbol", "day", F.col("predicted_log_volume").cast("double"), F.col("actual").alias("actual_log_volume")
    )


@job
def symbol_return_clusters(spark: SparkSession, tables: str, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of pairs by the shape of their standardised daily return series.

    Each pair's returns are z-scored, laid out one column per day (days
    without a return count as 0, the series mean) and clustered.
    """
    r = daily_log_returns(closes(spark, tables))
    stats = r.groupBy("symbol").agg(
        F.avg("log_return").alias("_m"), F.stddev_pop("log_return").alias("_s"), F.count(F.lit(1)).alias("n_days")
    )
    z = r.join(stats, "symbol").select(
        "symbol",
        F.date_format("day", "yyyyMMdd").alias("d"),
        F.when(F.col("_s") > 0, (F.col("log_return") - F.col("_m")) / F.col("_s")).otherwise(F.lit(0.0)).alias("z"),
    )
    wide = z.groupBy("symbol").pivot("d").agg(F.first("z")).na.fill(0.0)
    day_cols = [c for c in wide.columns if c != "symbol"]
    vectors = VectorAssembler(inputCols=day_cols, outputCol="features").transform(wide)
    n = vectors.count()
    if n < k:
        raise ValueError(f"{n} pairs have returns, too few for {k} clusters")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    out = model.transform(vectors).join(stats.select("symbol", "n_days"), "symbol")
    return out.select("symbol", F.col("cluster").cast("int"), "n_days")
