import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketfeed.functions.timeconv import epoch_ms_to_timestamp, floor_ntz, utc_date
from marketfeed.operators.transforms import trend_flag
from marketfeed.schema import HISTORY_COLUMNS, rename_mapping, snake_case


@pytest.mark.parametrize(
    "ms, expected",
    [
        (1738022399999, dt.datetime(2025, 1, 27, 23, 59, 59)),
        (1738022400000, dt.datetime(2025, 1, 28, 0, 0, 0)),
        (-1, dt.datetime(1970, 1, 1, 0, 0, 0)),
        (-1500, dt.datetime(1969, 12, 31, 23, 59, 59)),
        (9223372036854775807, None),
        (None, None),
    ],
)
def test_epoch_ms_cut_toward_zero(spark, ms, expected):
    df = spark.createDataFrame([(ms,)], "ms long")
    assert df.select(epoch_ms_to_timestamp(F.col("ms")).alias("t")).first().t == expected


def test_time_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1738022399999,)], "ms long")
        row = df.select(
            epoch_ms_to_timestamp(F.col("ms")).alias("t"),
            utc_date(F.timestamp_millis(F.col("ms"))).alias("d"),
        ).first()
        assert row.t == dt.datetime(2025, 1, 27, 23, 59, 59)
        assert row.d == dt.date(2025, 1, 27)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_floor_to_five_minutes(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 2, 1, 10, 7, 59),)], "t timestamp_ntz")
    assert df.select(floor_ntz(F.col("t"), "MINUTE", 5).alias("f")).first().f == dt.datetime(2025, 2, 1, 10, 5)


@pytest.mark.parametrize("change, expected", [("1.0", True), ("0", False), ("-2", False), (None, False)])
def test_trend_is_never_null(spark, change, expected):
    df = spark.createDataFrame([(change,)], "c string").select(F.col("c").cast("decimal(20,8)").alias("c"))
    assert df.select(trend_flag(F.col("c")).alias("t")).first().t is expected


def test_rename_rule():
    mapping = rename_mapping()
    assert "openTime" not in mapping
    assert mapping["priceChangePercent"] == "price_change_percent"
    assert mapping["quoteVolume"] == "quote_volume"
    assert sum(1 for k, v in mapping.items() if k != v) == 17
    assert snake_case("closeTime") == "close_time"
    assert len(HISTORY_COLUMNS) == 21
