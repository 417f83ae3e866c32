from decimal import Decimal

import pandas as pd
import pytest

import plain_decoder
from marketfeed.functions.decode import decode_messages

# Payloads made up for the test, one per decoding rule.
CASES = [
    (b'{"symbol":"A","priceChange":"1.5","count":7}', {"symbol": "A", "price_change": Decimal("1.5"), "count": 7}, False),
    (b'{"symbol":"A","priceChange":1.5}', {"price_change": Decimal("1.5")}, False),
    (b'{"symbol":"A","priceChange":"0.000000005"}', {"price_change": Decimal("0.00000001")}, False),
    (b'{"symbol":"A","priceChange":"-0.000000005"}', {"price_change": Decimal("-0.00000001")}, False),
    (b'{"symbol":"A","priceChange":"0.000000004"}', {"price_change": Decimal("0")}, False),
    (b'{"symbol":"A","priceChange":"999999999999.99999999"}', {"price_change": Decimal("999999999999.99999999")}, False),
    (b'{"symbol":"A","priceChange":"1000000000000"}', {"price_change": None}, True),
    (b'{"symbol":"A","priceChange":"n/a"}', {"price_change": None, "symbol": "A"}, True),
    (b'{"symbol":"A","priceChange":"NaN"}', {"price_change": None}, True),
    (b'{"symbol":"A","priceChange":""}', {"price_change": None}, True),
    (b'{"symbol":"A","priceChange":"-"}', {"price_change": None}, True),
    (b'{"symbol":"A","priceChange":"1,234.5"}', {"price_change": Decimal("1234.5")}, False),
    (b'{"symbol":"A","priceChange":"1e3"}', {"price_change": Decimal("1000")}, False),
    (b'{"symbol":"A","count":"7"}', {"count": None}, True),
    (b'{"symbol":"A","count":7.5}', {"count": None}, True),
    (b'{"symbol":5}', {"symbol": "5"}, False),
    (b'{"Symbol":"A"}', {"symbol": None}, False),
    (b'{"symbol":"A","symbol":"B"}', {"symbol": "B"}, False),
    (b'{"symbol":"A","extra":1}', {"symbol": "A"}, False),
    (b"{}", {"symbol": None}, False),
    (b'{"symbol":"A","pri', {"symbol": None}, True),
    (b'"msg"', {"symbol": None}, True),
    (b'[{"symbol":"A"}]', {"symbol": None}, True),
    (b"null", {"symbol": None}, True),
    (b'{"symbol":"\xff\xfeA"}', {"symbol": None}, True),
    (b"", {"symbol": None}, False),
    (None, {"symbol": None}, False),
]


@pytest.fixture(scope="module")
def decoded_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(CASES)], "i int, value binary")
    return {r.i: r.asDict() for r in decode_messages(df, keep=["i"]).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_decoding_rule(decoded_cases, i):
    _, expected, corrupt = CASES[i]
    row = decoded_cases[i]
    for col, value in expected.items():
        assert row[col] == value, (CASES[i][0], col)
    assert row["corrupt"] is corrupt


def test_pruned_selection_still_flags_damaged_fields(spark):
    # Selecting only the flag must not skip the decimal parse that sets it.
    df = spark.createDataFrame([(b'{"symbol":"A","volume":"abc"}',)], "value binary")
    row = decode_messages(df, keep=[]).select("corrupt").first()
    assert row.corrupt is True
