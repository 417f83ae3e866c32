import datetime as dt
import os
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketfeed.functions.decode import decode_messages
from marketfeed.functions.encode import encode_messages
from marketfeed.operators.transforms import to_history
from marketfeed.schema import DECIMAL_COLUMNS, HISTORY_COLUMNS, history_schema

prices = st.one_of(
    st.none(),
    st.decimals(min_value=Decimal("-999999999999.99999999"), max_value=Decimal("999999999999.99999999"),
                places=8, allow_nan=False, allow_infinity=False),
)
ids = st.one_of(st.none(), st.integers(min_value=-(2**62), max_value=2**62))
times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2200, 1, 1)).map(
    lambda t: t.replace(microsecond=0)))
symbols = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), min_size=1, max_size=12)
rows = st.tuples(symbols, st.lists(prices, min_size=15, max_size=15), times, ids, ids, ids)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(rows, min_size=1, max_size=40))
def test_encode_then_decode_is_identity(spark, batch):
    data = [(s, *p, t, a, b, c, None) for s, p, t, a, b, c in batch]
    df = spark.createDataFrame(data, history_schema())
    back = to_history(decode_messages(encode_messages(df), keep=[]))
    cols = ["symbol", *DECIMAL_COLUMNS, "close_time", "first_id", "last_id", "count"]
    got = sorted(back.select(*cols).collect(), key=repr)
    want = sorted(df.select(*cols).collect(), key=repr)
    assert got == want
    assert decode_messages(encode_messages(df), keep=[]).where(F.col("corrupt")).count() == 0
