"""The trading graph: assets are nodes, tradable pairs are edges.

Both jobs iterate joins until nothing changes, one round per hop; a round's
result is checkpointed into the shared checkpoint folder so the plan does not
grow with the number of rounds.  Rounds are bounded by the graph's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfeed.plans.market import closes
from marketfeed.plans.registry import job
from marketfeed.sources.tables import read_table
from marketfeed.workspace import shared_root


# SQL stating what the components job returns: reachability by recursive union.
ASSET_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT base_asset AS asset FROM trading_pairs UNION SELECT quote_asset FROM trading_pairs
), edges AS (
  SELECT base_asset AS src, quote_asset AS dst FROM trading_pairs WHERE status = 'TRADING'
  UNION SELECT quote_asset, base_asset FROM trading_pairs WHERE status = 'TRADING'
), reach(asset, other) AS (
  SELECT asset, asset FROM nodes
  UNION SELECT r.asset, e.dst FROM reach r JOIN edges e ON r.other = e.src
), comp AS (SELECT asset, min(other) AS component FROM reach GROUP BY asset)
SELECT asset, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""


def _edges_both_ways(pairs: DataFrame) -> DataFrame:
    e = pairs.select(F.col("base_asset").alias("src"), F.col("quote_asset").alias("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(asset, component): the smallest asset code reachable from each asset.

    Min-label propagation: every round each node takes the smallest label of
    itself and its neighbours, until no label changes.
    """
    shared_root(nodes.sparkSession)
    labels = nodes.select(F.col("asset"), F.col("asset").alias("component")).checkpoint()
    while True:
        offered = edges.join(labels.withColumnRenamed("asset", "src"), "src").select(
            F.col("dst").alias("asset"), "component"
        )
        updated = (
            labels.unionByName(offered).groupBy("asset").agg(F.min("component").alias("component")).checkpoint()
        )
        changed = updated.join(labels.withColumnRenamed("component", "_old"), "asset").where(
            F.col("component") != F.col("_old")
        )
        if changed.limit(1).count() == 0:
            return updated
        labels = updated


@job
def asset_graph_components(spark: SparkSession, tables: str) -> DataFrame:
    """Connected components of assets linked by pairs whose status is TRADING."""
    pairs = read_table(spark, tables, "trading_pairs")
    nodes = (
        pairs.select(F.col("base_asset").alias("asset"))
        .unionByName(pairs.select(F.col("quote_asset").alias("asset")))
        .distinct()
    )
    edges = _edges_both_ways(pairs.where(F.col("status") == "TRADING"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select("asset", "component", "component_size")


def valuation_edges(closes: DataFrame, listed: DataFrame, day) -> DataFrame:
    """Directed conversion edges of day ``day``: ``rate`` multiplies a value in ``src``.

    A listed pair B/Q closing at c says 1 B = c Q: walking from Q to B
    multiplies by c, from B to Q by 1/c.
    """
    c = closes.where((F.col("day") == F.lit(day).cast("date")) & (F.col("close_price") > 0))
    priced = c.join(listed.select("symbol", "base_asset", "quote_asset"), "symbol").select(
        "symbol", "base_asset", "quote_asset", F.col("close_price").cast("double").alias("c")
    )
    forward = priced.select(
        "symbol", F.col("quote_asset").alias("src"), F.col("base_asset").alias("dst"), F.col("c").alias("rate")
    )
    backward = priced.select(
        "symbol", F.col("base_asset").alias("src"), F.col("quote_asset").alias("dst"), (1 / F.col("c")).alias("rate")
    )
    return forward.unionByName(backward)


def shortest_path_values(edges: DataFrame, origin: str) -> DataFrame:
    """Breadth-first walk from ``origin``: hops, number of shortest paths, mean path product.

    Each round extends the frontier by one hop; a node is settled the first
    round it is reached.  ``paths`` adds the path counts of its predecessors
    and ``total`` their summed path products times the edge rate, so
    ``total / paths`` is the mean over all shortest paths.
    """
    spark = edges.sparkSession
    shared_root(spark)
    settled = spark.createDataFrame([(origin, 0, 1, 1.0)], "asset string, hops int, paths long, total double")
    frontier = settled
    hop = 0
    while True:
        hop += 1
        reached = (
            frontier.select(F.col("asset").alias("src"), "paths", "total")
            .join(edges, "src")
            .join(settled.select(F.col("asset").alias("dst")), "dst", "left_anti")
            .groupBy(F.col("dst").alias("asset"))
            .agg(F.sum("paths").alias("paths"), F.sum(F.col("total") * F.col("rate")).alias("total"))
            .select("asset", F.lit(hop).alias("hops"), "paths", "total")
            .checkpoint()
        )
        if reached.limit(1).count() == 0:
            return settled
        settled = settled.unionByName(reached).checkpoint()
        frontier = reached


@job
def asset_usdq_valuation(spark: SparkSession, tables: str, day=None) -> DataFrame:
    """Every asset valued in USDQ on ``day`` over the fewest conversion hops."""
    daily = closes(spark, tables)
    if day is None:
        day = daily.select(F.max("day")).first()[0]
    walked = shortest_path_values(valuation_edges(daily, read_table(spark, tables, "trading_pairs"), day), "USDQ")
    return walked.select(
        "asset", F.col("hops").cast("int"), F.col("paths").cast("long"),
        (F.col("total") / F.col("paths")).alias("value_usdq"),
    )
