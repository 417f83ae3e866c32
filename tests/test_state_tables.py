import os

from marketfeed.sources import state
from marketfeed.workspace import new_run_folder


def test_latest_batch_wins_and_replays_replace(spark):
    table = os.path.join(new_run_folder(spark, "test_state"), "state")
    state.upsert(spark.createDataFrame([("A", 1), ("B", 1)], "symbol string, v int"), table, 0)
    state.upsert(spark.createDataFrame([("B", 2)], "symbol string, v int"), table, 1)
    # A replay of batch 1 replaces its earlier rows instead of adding to them.
    state.upsert(spark.createDataFrame([("B", 3), ("C", 3)], "symbol string, v int"), table, 1)
    got = {r.symbol: r.v for r in state.current(spark, table, ["symbol"]).collect()}
    assert got == {"A": 1, "B": 3, "C": 3}
