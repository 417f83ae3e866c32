"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfeed.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (a, b): the smallest id that it is linked to, directly or not.

    Each round an id takes the smallest root among its neighbours', then that root's own root, so
    that distances halve. Each round's roots are written to the shared checkpoint folder.
    """
    pairs = links.where("a <> b")
    both = materialize(pairs.select("a", "b").union(pairs.select("b", "a")).distinct())
    roots = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("root")))
    while True:
        offers = both.join(roots.withColumnRenamed("id", "b"), "b").select(F.col("a").alias("id"), "root")
        nearest = roots.union(offers).groupBy("id").agg(F.min("root").alias("root"))
        ahead = nearest.select(F.col("id").alias("root"), F.col("root").alias("_next"))
        jumped = nearest.join(ahead, "root").select("id", F.col("_next").alias("root"))
        old = roots.withColumnRenamed("root", "_old")
        compared = materialize(jumped.join(old, "id"))
        roots = compared.select("id", "root")
        if compared.where("root <> _old").isEmpty():
            return roots
