"""Areas of bike-share demand: k-means over trip start coordinates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bike_start_clusters(trips: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """One row per area: its id, centre and the number of trips starting there.

    Starts without coordinates, or with ones that no place on earth has, are left out.
    """
    points = trips.where(F.col("start_lat").between(-90, 90) & F.col("start_lng").between(-180, 180))
    vectors = VectorAssembler(inputCols=["start_lat", "start_lng"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    centres = model.clusterCenters()
    centre_rows = trips.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster int, center_lat double, center_lng double")
    counts = model.transform(vectors).groupBy("cluster").agg(F.count(F.lit(1)).alias("trips"))
    return centre_rows.join(counts, "cluster", "left").select(
        "cluster", "center_lat", "center_lng", F.coalesce("trips", F.lit(0)).alias("trips"))
