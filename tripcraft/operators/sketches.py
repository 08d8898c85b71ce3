"""Approximate summaries and samples that stay cheap at any size.

Quantiles and distinct counts use mergeable sketches (Greenwald-Khanna and
HyperLogLog++), which Spark builds per task and merges, so a month holding
a third of all trips never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.operators.enrich import ENRICHED_TRIPS_SQL

# Quantile sketch accuracy: rank error at most trips / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def duration_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of trip minutes per month."""
    q = F.percentile_approx("trip_minutes", [0.5, 0.9], accuracy)
    return (trips.groupBy("year", "month")
            .agg(F.count("trip_minutes").alias("trips"), q.alias("q"))
            .select("year", "month", "trips", F.get("q", 0).alias("p50_minutes"),
                    F.get("q", 1).alias("p90_minutes")))


def distinct_od_pairs(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact trips and approximate distinct (pickup, dropoff) zone pairs per month."""
    pickup = F.col("pickup_datetime")
    return (raw.where(pickup.isNotNull())
            .groupBy(F.year(pickup).alias("year"), F.month(pickup).alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).alias("od_pairs")))


def trip_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row kept independently with probability ``fraction``; no shuffle."""
    return raw.sample(withReplacement=False, fraction=fraction, seed=seed)


# Exact counts for the tests of the sketches (DuckDB, over the raw view).
_T = f"WITH trips AS ({ENRICHED_TRIPS_SQL})"
EXACT_MINUTES_BY_MONTH_SQL = f"{_T} SELECT year, month, trip_minutes FROM trips WHERE trip_minutes IS NOT NULL"
EXACT_OD_PAIRS_SQL = """
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       count(*) AS trips, count(DISTINCT (PULocationID, DOLocationID)) AS od_pairs
FROM hail_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL"""
