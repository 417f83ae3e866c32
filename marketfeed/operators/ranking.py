"""Global positions in a sorted DataFrame without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Here the
rows are range-partitioned by the sort key instead, each partition numbers its
own rows, and a prefix sum over the per-partition counts (one row per
partition) turns local numbers into global 0-based positions.

The partitioned rows are written once and then counted and numbered: Spark cuts
ranges by a random sample, so partitioning twice could cut them differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfeed.workspace import materialize


def global_row_index(df: DataFrame, order: list[Column], name: str = "row_index") -> DataFrame:
    """Add ``name``: the row's 0-based position in the total order ``order``."""
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    placed = materialize(df.repartitionByRange(int(parts), *order).withColumn("_part", F.spark_partition_id()))
    local = placed.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")


def near_equal_tiles(index: Column, total: Column, tiles: int) -> Column:
    """1-based tile of a 0-based position when ``total`` rows are cut into
    ``tiles`` consecutive groups whose sizes differ by at most one, earlier
    groups taking the extra rows (the ``ntile`` rule)."""
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    return F.when(index < big, F.floor(index / (q + 1)) + 1).otherwise(
        F.floor((index - big) / q) + r + 1
    ).cast("int")
