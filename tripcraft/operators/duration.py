"""Trip-duration reports: trips, mean minutes, longest trip in hours, changes.

All take the trip cube. Zero and negative durations stay in every count
and mean, as the source data has them; ``duration_monthly_range`` exposes
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.functions import pct_change
from tripcraft.operators.cube import longest_hours, mean_minutes, rows_with_minutes
from tripcraft.operators.enrich import ENRICHED_TRIPS_SQL

def _year_desc() -> F.Column:
    return F.col("year").desc_nulls_last()


def _stats(cube: DataFrame, *keys: str) -> DataFrame:
    return cube.groupBy(*keys).agg(rows_with_minutes().alias("trips"),
                                   mean_minutes().alias("avg_minutes"),
                                   longest_hours().alias("max_hours"))


def _asc(*names: str) -> list[F.Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def duration_monthly_company(cube: DataFrame) -> DataFrame:
    return _stats(cube, "year", "month", "company").orderBy(_year_desc(), *_asc("month", "company"))


def duration_yearly_company(cube: DataFrame) -> DataFrame:
    return _stats(cube, "year", "company").orderBy(_year_desc(), *_asc("company"))


def duration_monthly(cube: DataFrame) -> DataFrame:
    keys = _asc("year", "month")
    return (_stats(cube, "year", "month").select("*", pct_change("avg_minutes", keys).alias("mom_pct"))
            .orderBy(*keys))


def duration_yearly(cube: DataFrame) -> DataFrame:
    keys = _asc("year")
    return _stats(cube, "year").select("*", pct_change("avg_minutes", keys).alias("yoy_pct")).orderBy(*keys)


def duration_monthly_yoy(cube: DataFrame) -> DataFrame:
    """Mean minutes per month against the same month of the previous year present."""
    return (cube.groupBy("year", "month")
            .agg(rows_with_minutes().alias("trips"), mean_minutes().alias("avg_minutes"))
            .select("*", pct_change("avg_minutes", _asc("year"), partition_by=["month"]).alias("yoy_pct")))


def duration_monthly_range(cube: DataFrame) -> DataFrame:
    """Shortest, mean and longest minutes per month."""
    return cube.groupBy("year", "month").agg(
        rows_with_minutes().alias("trips"), F.min("minutes_min").alias("min_minutes"),
        mean_minutes().alias("avg_minutes"), F.max("minutes_max").alias("max_minutes"))


# The same results as DuckDB SQL for the tests (over the raw hail_trips view).
_T = f"WITH trips AS ({ENRICHED_TRIPS_SQL})"
_STATS = ("count(trip_minutes) AS trips, avg(trip_minutes) AS avg_minutes, "
          "round(max(trip_minutes) / 60.0) AS max_hours")


def _pct(v: str, order: str, part: str = "") -> str:
    w = f"OVER ({part} ORDER BY {order})"
    return f"coalesce({v} - lag({v}) {w}, 0) / nullif(lag({v}) {w}, 0) * 100"


DURATION_MONTHLY_COMPANY_SQL = f"{_T} SELECT year, month, company, {_STATS} FROM trips GROUP BY ALL"
DURATION_YEARLY_COMPANY_SQL = f"{_T} SELECT year, company, {_STATS} FROM trips GROUP BY ALL"
DURATION_MONTHLY_SQL = f"""{_T}, g AS (SELECT year, month, {_STATS} FROM trips GROUP BY ALL)
SELECT *, {_pct('avg_minutes', 'year NULLS FIRST, month NULLS FIRST')} AS mom_pct FROM g"""
DURATION_YEARLY_SQL = f"""{_T}, g AS (SELECT year, {_STATS} FROM trips GROUP BY ALL)
SELECT *, {_pct('avg_minutes', 'year NULLS FIRST')} AS yoy_pct FROM g"""
DURATION_MONTHLY_YOY_SQL = f"""{_T}, g AS (
  SELECT year, month, count(trip_minutes) AS trips, avg(trip_minutes) AS avg_minutes
  FROM trips GROUP BY ALL)
SELECT *, {_pct('avg_minutes', 'year NULLS FIRST', 'PARTITION BY month')} AS yoy_pct FROM g"""
DURATION_MONTHLY_RANGE_SQL = f"""{_T}
SELECT year, month, count(trip_minutes) AS trips, min(trip_minutes) AS min_minutes,
       avg(trip_minutes) AS avg_minutes, max(trip_minutes) AS max_minutes
FROM trips GROUP BY ALL"""
