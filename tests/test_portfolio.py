"""The portfolio and the factors, compared with pandas and numpy over the same closes."""

import os

import numpy as np
import pandas as pd
import pytest

from marketfeed.plans.market import gap_filled_daily_close
from marketfeed.plans.portfolio import common_factors, market_return_factors, momentum_portfolio_backtest, scaled_returns
from marketfeed.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def closes(spark, folder):
    """Closes by day and symbol."""
    rows = [(r.day, r.symbol, float(r.close_price)) for r in gap_filled_daily_close(spark, folder).collect()]
    return pd.DataFrame(rows, columns=["day", "symbol", "price"]).pivot(index="day", columns="symbol", values="price").sort_index()


def test_portfolio_follows_a_plain_simulation(spark, folder, closes):
    pairs = read_table(spark, folder, "trading_pairs").where("quote_asset = 'USDQ'").collect()
    prices = closes[sorted({p.symbol for p in pairs} & set(closes.columns))]
    weights, value, want = {}, 100.0, []
    for i in range(7, len(prices) - 1):
        momentum = (prices.iloc[i] / prices.iloc[i - 7] - 1).dropna()
        held = sorted(momentum.index, key=lambda s: (-momentum[s], s))[:5]
        if not held:
            continue
        turnover = sum(abs((s in held) / len(held) - weights.get(s, 0)) for s in {*held, *weights})
        moved = {s: prices.iloc[i + 1][s] / prices.iloc[i][s] for s in held}
        day_return = sum(moved.values()) / len(held) - 1
        value *= (1 - 0.001 * turnover) * (1 + day_return)
        weights = {s: m / sum(moved.values()) for s, m in moved.items()}
        want.append((prices.index[i + 1], sorted(held), day_return, turnover, value))
    got = momentum_portfolio_backtest(spark, folder).orderBy("day").collect()
    assert want and [(r.day, r.holdings) for r in got] == [w[:2] for w in want]
    assert np.allclose([r[2:] for r in got], [w[2:] for w in want], rtol=1e-9, atol=1e-12)


def test_factors_equal_those_of_the_correlation_matrix(spark, folder, closes):
    returns = np.log(closes / closes.shift()).iloc[1:].fillna(0.0)
    returns = returns.loc[:, returns.min() < returns.max()].sort_index(axis=1)
    values, vectors = np.linalg.eigh(np.corrcoef(returns.to_numpy().T))
    got = pd.DataFrame([r.asDict() for r in market_return_factors(spark, folder).collect()])
    assert sorted(got.factor.unique()) == [1, 2, 3]
    for number, rows in got.groupby("factor"):
        rows = rows.set_index("symbol").loc[returns.columns]
        want = vectors[:, -number] * values[-number] ** 0.5
        want *= np.sign(want[np.abs(want).argmax()])
        assert np.allclose(rows.share, values[-number] / len(values), rtol=1e-9)
        assert np.allclose(rows.loading, want, atol=1e-7)
        assert np.isclose((rows.loading ** 2).mean(), rows.share.iloc[0])


def test_a_single_day_has_no_returns(spark):
    closes = spark.sql("select 'A' symbol, date'2025-01-01' day, cast(1 as decimal(20,8)) close_price")
    assert scaled_returns(closes).collect() == []
    assert scaled_returns(closes.where("false")).collect() == []


def test_factors_of_more_pairs_than_a_matrix_of_pairs_could_hold(spark):
    """Made up for the test: 70,000 pairs over 3 days, half of which mirror the other half."""
    turn = 2 * np.pi / 3
    rows = spark.range(70_000).selectExpr("concat('P', lpad(id, 5, '0')) symbol", "if(id % 2 = 0, 1, -1) side", "explode(array(0, 1, 2)) i")
    scaled = rows.selectExpr("date_add(date'2025-01-01', i) day", "symbol", f"side * sqrt(2D) * cos({turn}D * i) z")
    got = common_factors(scaled, 3).toPandas().sort_values("symbol")
    assert len(got) == 70_000 and set(got.factor) == {1}
    assert np.allclose(got.share, 1) and np.allclose(got.loading, np.tile([1, -1], 35_000))
