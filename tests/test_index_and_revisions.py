import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest

import plain_decoder
from marketfeed.plans import market
from plain_market import _close_time, _nulls_low


def test_revised_closes_match_a_plain_version(spark, odd):
    final, reported = {}, {}
    for at, value in pd.read_parquet(f"{odd}/ticker_messages.parquet")[["timestamp", "value"]].itertuples(index=False):
        d = plain_decoder.decode(value) if value is not None else {"symbol": None, "closeTime": None}
        close = _close_time(d["closeTime"])
        if d["symbol"] is None or close is None:
            continue
        key = (d["symbol"].strip().upper(), close.date())
        ticker = (_nulls_low(close, d["lastId"], d["lastPrice"]), close, d["lastPrice"])
        final[key] = max(final.get(key, ticker), ticker, key=lambda t: t[0])
        midnight = dt.datetime.combine(close.date() + dt.timedelta(1), dt.time())
        if at.tz_localize(None) < midnight + dt.timedelta(hours=1):
            reported[key] = max(reported.get(key, ticker), ticker, key=lambda t: t[0])
    want = {k: (*reported.get(k, (None, None, None))[1:], *f[1:]) for k, f in final.items() if k not in reported or reported[k][1:] != f[1:]}
    got = {(r.symbol, r.day): tuple(r)[2:] for r in market.daily_close_revisions(spark, odd).collect()}
    assert got == want and got
    assert market.daily_close_revisions(spark, odd, delay_hours=24 * 400).isEmpty()


def test_index_matches_a_plain_version(spark, small):
    listed = {r.symbol for r in market.pairs(spark, small).where("quote_asset = 'USDQ'").collect()}
    volume = {(r.symbol, r.day): r.quote_volume for r in market.daily_close_per_symbol(spark, small).collect()}
    members = defaultdict(list)
    for r in market.daily_log_returns_job(spark, small).collect():
        weight = volume.get((r.symbol, r.day - dt.timedelta(1)))
        if r.symbol in listed and weight:
            members[r.day].append((float(weight), float(r.close_price) / float(r.prev_close) - 1))
    value, want = 100.0, {}
    for day in sorted(members):
        mean = sum(w * x for w, x in members[day]) / sum(w for w, _ in members[day])
        value *= 1 + mean
        want[day] = (len(members[day]), mean, value)
    got = {r.day: tuple(r)[1:] for r in market.market_index_daily(spark, small).collect()}
    assert got.keys() == want.keys() and want
    for day, row in got.items():
        assert row == pytest.approx(want[day], rel=1e-9, abs=1e-12)
