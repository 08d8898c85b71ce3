"""Zone importance: PageRank over the network of trips between zones.

The trips are reduced to one weighted edge per (pickup zone, dropoff zone) pair.
Ranks then flow along the edges step by step. The rank of zones without departures
is spread evenly, which the final division by the total does for all steps at once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.session import checkpoint_root

DAMPING = 0.85
# Steps between checkpoints, which keep the plan short.
STEPS_PER_PLAN = 8


def zone_edges(trips: DataFrame, nodes: DataFrame) -> DataFrame:
    """Trip counts per (src, dst) zone pair, both ends known zones, self-loops kept."""
    ids = nodes.select(F.col("location_id").alias("id"))
    edges = (trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("w")))
    return (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))


def zone_pagerank(trips: DataFrame, zones: DataFrame, damping: float = DAMPING,
                  tolerance: float = 1e-9) -> DataFrame:
    """PageRank of every zone, summing to 1; equal ranks if there are no trips.

    Each step shrinks the error by ``damping``, so ``tolerance`` gives their number.
    """
    checkpoint_root(trips.sparkSession)
    nodes = zones.select(F.col("location_id").cast("long").alias("location_id")).distinct().checkpoint()
    base = nodes.withColumn("rank", F.lit((1 - damping) / max(1, nodes.count())))
    edges = zone_edges(trips, nodes)
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = edges.join(out, "src").select("src", "dst", (damping * F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    ranks = base
    for step in range(1, math.ceil(math.log(tolerance) / math.log(damping)) + 1):
        flow = links.join(ranks, links.src == ranks.location_id).select(
            F.col("dst").alias("location_id"), (F.col("p") * F.col("rank")).alias("rank"))
        ranks = base.unionAll(flow).groupBy("location_id").agg(F.sum("rank").alias("rank"))
        if step % STEPS_PER_PLAN == 0:
            ranks = ranks.checkpoint()
    ranks = ranks.checkpoint()
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("location_id", (F.col("rank") / F.lit(total)).alias("rank"))
