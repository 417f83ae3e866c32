import math
import numpy as np
import pandas as pd
import pytest

import plain_decoder
import plain_market
from marketfeed.plans import market
from marketfeed.schema import HISTORY_COLUMNS


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _history_rows_from_topic(tables):
    msgs = pd.read_parquet(f"{tables}/ticker_messages.parquet")
    rows = []
    for ts, p, o, v in zip(msgs["timestamp"], msgs["partition"], msgs["offset"], msgs["value"]):
        d = plain_decoder.decode(v)
        if d["symbol"] is None:
            continue
        rows.append((d["symbol"].strip().upper(), plain_market._close_time(d["closeTime"]), ts, p, o, d))
    return rows


def test_usdq_volumes_and_tiers(spark, tables):
    closes = plain_market.daily_closes(plain_market.topic_tickers(tables))
    pairs = pd.read_parquet(f"{tables}/trading_pairs.parquet").set_index("symbol")
    rate_pair = {"ORB": "ORBUSDQ", "ZYN": "ZYNUSDQ", "EURQ": "EURQUSDQ"}
    want = {}
    for (sym, day), v in closes.items():
        if sym not in pairs.index or v["quote_volume"] is None:
            continue
        q = pairs.loc[sym, "quote_asset"]
        if q == "USDQ":
            rate = 1
        else:
            rp = closes.get((rate_pair.get(q), day))
            rate = rp["close_price"] if rp else None
        if rate is None:
            continue
        want[(day, sym)] = float(v["quote_volume"] * rate)
    got = {(r.day, r.symbol): r.usdq_volume for r in market.daily_volume_in_usdq(spark, tables).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12)
    per_sym = {}
    for (day, sym), v in want.items():
        per_sym.setdefault(sym, []).append(v)
    ordered = sorted(per_sym, key=lambda s: (-np.mean(per_sym[s]), s))
    n = len(ordered)
    sizes = [n // 4 + (1 if i < n % 4 else 0) for i in range(4)]
    expect_tier, i = {}, 0
    for tier, size in enumerate(sizes, start=1):
        for s in ordered[i:i + size]:
            expect_tier[s] = tier
        i += size
    tiers = {r.symbol: (r.tier, r.days) for r in market.liquidity_tiers(spark, tables).collect()}
    assert tiers == {s: (expect_tier[s], len(per_sym[s])) for s in per_sym}


def test_daily_vwap(spark, tables):
    t = plain_market.topic_tickers(tables)
    want = {}
    for r in t.itertuples():
        if r.weighted_avg_price is None or r.volume is None or not r.volume > 0:
            continue
        k = (r.symbol, r.close_time.date())
        pv, v, n = want.get(k, (0, 0, 0))
        want[k] = (pv + r.weighted_avg_price * r.volume, v + r.volume, n + 1)
    got = {(r.symbol, r.day): (r.vwap, r.volume, r.tickers) for r in market.daily_vwap_per_symbol(spark, tables).collect()}
    assert set(got) == set(want)
    for k, (pv, v, n) in want.items():
        assert got[k][1:] == (v, n)
        assert got[k][0] == pytest.approx(float(pv / v), rel=1e-12)
