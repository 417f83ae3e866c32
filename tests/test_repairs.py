"""Repairs of the history, compared with plain versions over whole small tables."""

import os
from collections import Counter
from decimal import Decimal

import pytest

from marketfeed.operators.history import fill_from_row
from marketfeed.schema import HISTORY_COLUMNS, history_schema

LIMIT = Decimal(10) ** 12


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def counted(df):
    return Counter(tuple(r) for r in df.collect())


def plain_repair(row, donors):
    """One history row (a dict) repaired by the rules, and how many columns were."""
    row, before = dict(row), row
    for c in restorable():
        if row[c] is None and row["close_time"] is not None:
            values = {d[c] for d in donors[(row["symbol"].strip().upper(), row["close_time"])] if d[c] is not None}
            row[c] = values.pop() if len(values) == 1 else None
    last, open_, change = row["last_price"], row["open_price"], row["price_change"]
    if [last, open_, change].count(None) == 1:
        name, value = (("last_price", None if last is not None else open_ + change) if last is None else
                       ("open_price", last - change) if open_ is None else ("price_change", last - open_))
        row[name] = value if abs(value) < LIMIT else None
    first, end, count = row["first_id"], row["last_id"], row["count"]
    if [first, end, count].count(None) == 1:
        if -1 in (first, end):
            row |= {"first_id": -1} if first is None else {"last_id": -1} if end is None else {"count": 0}
        else:
            row |= ({"first_id": end - count + 1} if first is None else
                    {"last_id": first + count - 1} if end is None else {"count": end - first + 1})
    row["trend"] = row["price_change"] is not None and row["price_change"] > 0
    return (*[row[c] for c in HISTORY_COLUMNS], sum(before[c] is None and row[c] is not None for c in restorable()))


def restorable():
    return [c for c in HISTORY_COLUMNS if c not in ("symbol", "close_time", "trend")]


def test_values_that_do_not_fit_stay_null(spark):
    base = dict.fromkeys(HISTORY_COLUMNS) | {"symbol": "A"}
    rows = [
        base | {"open_price": Decimal(999999999999), "price_change": Decimal(1)},
        base | {"last_price": Decimal(3), "price_change": Decimal(1)},
        base | {"first_id": -(1 << 63), "last_id": (1 << 63) - 1},
        base | {"first_id": -1, "count": 7},
        base | {"last_id": 9},
    ]
    out = fill_from_row(spark.createDataFrame([tuple(r.values()) for r in rows], history_schema())).collect()
    assert [r.last_price for r in out] == [None, 3, None, None, None]
    assert out[1].open_price == 2
    assert [(r.last_id, r["count"]) for r in out[2:]] == [((1 << 63) - 1, None), (-1, 7), (9, None)]
