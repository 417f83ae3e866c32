import pytest
from pyspark.sql import functions as F

from marketfeed.operators.ranking import global_row_index, near_equal_tiles


@pytest.mark.parametrize("n", [1, 3, 4, 7, 10, 101])
def test_positions_and_tiles_match_a_sorted_list(spark, n):
    # Made-up values with ties, ordered by value descending then name.
    rows = [(f"s{i:03d}", float(i % 5)) for i in range(n)]
    df = spark.createDataFrame(rows, "name string, v double")
    indexed = global_row_index(df, [F.col("v").desc(), F.col("name").asc()], "i")
    tiled = indexed.select("name", "i", near_equal_tiles(F.col("i"), F.lit(n), 4).alias("tier"))
    got = {r.name: (r.i, r.tier) for r in tiled.collect()}
    ordered = [name for name, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert {name: got[name][0] for name in got} == {name: i for i, name in enumerate(ordered)}
    sizes = [n // 4 + (1 if k < n % 4 else 0) for k in range(4)]
    want, i = {}, 0
    for tier, size in enumerate(sizes, start=1):
        for name in ordered[i:i + size]:
            want[name] = tier
        i += size
    assert {name: got[name][1] for name in got} == want


def test_positions_of_many_rows_with_more_columns(spark):
    """Ranges are cut by a sample of the rows once a partition has very many."""
    n = 200_000
    df = spark.range(n).select(F.xxhash64("id").alias("v"), F.concat(F.lit("row "), "id").alias("name"))
    rows = global_row_index(df, [F.col("v")], "i").orderBy("v").toPandas()
    assert (rows["i"] == range(n)).all()
