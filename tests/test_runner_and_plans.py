import pytest
from marketfeed.operators.transforms import messages_to_history
from marketfeed.schema import HISTORY_COLUMNS
from marketfeed.sources.tables import read_table


def test_consumer_transform_is_one_narrow_stage(spark, small):
    df = messages_to_history(read_table(spark, small, "ticker_messages"))
    assert df.columns == list(HISTORY_COLUMNS)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert plan.count("from_json") == 1
