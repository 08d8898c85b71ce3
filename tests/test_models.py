"""Graph and model queries against brute-force computations and their stated laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import duckdb_rows
from tripcraft.models.anomaly import ABOVE, BELOW, fare_anomalies
from tripcraft.models.forecast import forecast_series, level_start, month_number
from tripcraft.operators.graph import zone_pagerank
from tripcraft.sources import read_hail_trips, read_taxi_zones

EDGES_SQL = """
SELECT PULocationID, DOLocationID, count(*) FROM hail_trips
WHERE PULocationID IN (SELECT location_id FROM taxi_zones) AND DOLocationID IN (SELECT location_id FROM taxi_zones)
GROUP BY 1, 2"""


def _brute_force(folder, steps=None, damping=0.85):
    nodes = sorted(r[0] for r in duckdb_rows("SELECT DISTINCT location_id FROM taxi_zones", folder))
    index = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for src, dst, count in duckdb_rows(EDGES_SQL, folder):
        w[index[src], index[dst]] += count
    out = w.sum(axis=1)
    t = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(steps or 2000):
        r = (1 - damping) / n + damping * (t.T @ r + r[out == 0].sum() / n)
    return dict(zip(nodes, r))


def test_pagerank_without_trips_is_even(spark, data_root):
    folder = f"{data_root}/sf0.001"
    trips = read_hail_trips(spark, f"{folder}/hail_trips.parquet").where("false")
    ranks = zone_pagerank(trips, read_taxi_zones(spark, f"{folder}/taxi_zones.parquet"), tolerance=0.1).collect()
    assert len(ranks) == 265 and all(abs(r.rank - 1 / 265) < 1e-12 for r in ranks)


def test_forecast_follows_a_change_of_level():
    first = month_number("2021-01")
    steady = [310, 280, 310, 300, 310, 300, 310, 310, 300, 310, 300, 310]
    assert forecast_series(steady, first, 3) == pytest.approx([310, 280, 310])
    # After a collapse and a restart, earlier months no longer count.
    assert forecast_series([*steady, 3, 2, 3], first, 1)[0] < 6
    assert forecast_series([*steady, 3, 620, 560, 620], first, 1) == pytest.approx([600], rel=0.05)
    assert forecast_series([0, 0, 0], first, 2) == [0, 0]
    assert level_start([300, 300, 30, 31, 30], [30] * 5) == 2


def test_distorted_fares_are_flagged(spark, data_root):
    trips = read_hail_trips(spark, f"{data_root}/sf0.01/hail_trips.parquet").where("base_passenger_fare > 5") \
        .withColumn("chosen", F.pmod(F.xxhash64("pickup_datetime", "PULocationID", "trip_miles"), F.lit(200)))
    # Every hundredth fare is made ten times too high or too low, some of them as refunds.
    factor = F.when(F.col("chosen") == 0, 10).when(F.col("chosen") == 1, -0.1).otherwise(1)
    wrong = {k: trips.where(F.col("chosen") == k).count() for k in (0, 1)}
    found = fare_anomalies(trips.withColumn("base_passenger_fare", F.col("base_passenger_fare") * factor)).collect()
    assert sum(r.reason == ABOVE and r.score > 0 for r in found) >= 0.9 * wrong[0]
    assert sum(r.reason == BELOW and r.refund for r in found) >= 0.9 * wrong[1]
    assert len(found) <= 1.5 * sum(wrong.values())
    assert fare_anomalies(trips.where("false")).count() == 0
