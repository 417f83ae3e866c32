"""Plain pandas versions of the market views, written from their definitions,
used to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pandas as pd

import plain_decoder

EPOCH = dt.datetime(1970, 1, 1)


def _close_time(ms):
    if ms is None:
        return None
    secs = int(ms / 1000) if ms >= 0 else -int(-ms // 1000)
    try:
        return EPOCH + dt.timedelta(seconds=secs)
    except OverflowError:
        return None


def _nulls_low(*values):
    return tuple((v is not None, v) for v in values)


def topic_tickers(tables: str) -> pd.DataFrame:
    msgs = pd.read_parquet(f"{tables}/ticker_messages.parquet")
    seen, rows = set(), []
    for v in msgs["value"]:
        if v is None:
            continue
        digest = hashlib.sha256(bytes(v)).digest()
        if digest in seen:
            continue
        seen.add(digest)
        d = plain_decoder.decode(v)
        ct = _close_time(d["closeTime"])
        if d["symbol"] is None or ct is None:
            continue
        rows.append({
            "symbol": d["symbol"].strip().upper(),
            "close_time": ct,
            "last_price": d["lastPrice"],
            "last_id": d["lastId"],
            "price_change_percent": d["priceChangePercent"],
            "quote_volume": d["quoteVolume"],
            "bid_price": d["bidPrice"],
            "weighted_avg_price": d["weightedAvgPrice"],
            "volume": d["volume"],
            "ask_price": d["askPrice"],
        })
    return pd.DataFrame(rows)


def daily_closes(tickers: pd.DataFrame) -> dict:
    out = {}
    for (sym, day), g in tickers.groupby([tickers.symbol, tickers.close_time.map(lambda t: t.date())]):
        best = max(g.itertuples(), key=lambda r: _nulls_low(r.close_time, r.last_id, r.last_price))
        out[(sym, day)] = {"close_time": best.close_time, "close_price": best.last_price,
                           "quote_volume": best.quote_volume, "updates": len(g),
                           "last_id": best.last_id, "price_change_percent": best.price_change_percent}
    return out


def log_returns(closes: dict) -> dict:
    pos = {k: v["close_price"] for k, v in closes.items() if v["close_price"] is not None and v["close_price"] > 0}
    out = {}
    for (sym, day), c in pos.items():
        prev = pos.get((sym, day - dt.timedelta(days=1)))
        if prev is not None:
            out[(sym, day)] = math.log(float(c) / float(prev))
    return out


def hourly_bars(tickers: pd.DataFrame) -> dict:
    t = tickers[tickers.last_price.notna()]
    out = {}
    for (sym, hour), g in t.groupby([t.symbol, t.close_time.map(lambda x: x.replace(minute=0, second=0))]):
        recs = sorted(g.itertuples(), key=lambda r: _nulls_low(r.close_time, r.last_id, r.last_price))
        out[(sym, hour)] = (recs[0].last_price, max(g.last_price), min(g.last_price), recs[-1].last_price, len(g))
    return out
