"""Count profiles of the enriched trips, rolled up from the trip cube.

Three different counts are in use and are kept apart on purpose: profiles
keyed by year, month or weekday count trips that have a pickup hour, so a
group of rows without pickup time shows 0; profiles keyed by hour, band,
year-month or shared flag count every row, so they sum to the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.functions import hour_band
from tripcraft.operators.cube import all_rows, rows_with_hour
from tripcraft.operators.enrich import ENRICHED_COLUMNS, ENRICHED_TRIPS_SQL


def dataset_shape(cube: DataFrame, n_columns: int = len(ENRICHED_COLUMNS)) -> DataFrame:
    """Number of enriched rows and of enriched columns, as one row."""
    return cube.agg(F.coalesce(all_rows(), F.lit(0)).cast("long").alias("n_rows")).select(
        "n_rows", F.lit(n_columns).cast("int").alias("n_columns"))


def trips_by_year_company(cube: DataFrame) -> DataFrame:
    return cube.groupBy("year", "company").agg(rows_with_hour().alias("trips"))


def trips_by_year(cube: DataFrame) -> DataFrame:
    return cube.groupBy("year").agg(rows_with_hour().alias("trips"))


def trips_by_month(cube: DataFrame) -> DataFrame:
    return cube.groupBy("month").agg(rows_with_hour().alias("trips"))


def trips_by_hour(cube: DataFrame) -> DataFrame:
    return cube.groupBy("hour").agg(all_rows().alias("trips"))


def trips_by_hour_band(cube: DataFrame) -> DataFrame:
    return cube.groupBy(hour_band(F.col("hour")).alias("hour_band")).agg(all_rows().alias("trips"))


def trips_by_year_month(cube: DataFrame) -> DataFrame:
    return cube.groupBy("year", "month").agg(all_rows().alias("trips"))


def trips_by_shared_flag(cube: DataFrame) -> DataFrame:
    return cube.groupBy("year", "month", "shared_request_flag").agg(all_rows().alias("trips"))


def trips_by_weekday(cube: DataFrame) -> DataFrame:
    return cube.groupBy("weekday").agg(rows_with_hour().alias("trips"))


def trips_by_year_weekday(cube: DataFrame) -> DataFrame:
    return cube.groupBy("year", "weekday").agg(rows_with_hour().alias("trips"))


# The same results as DuckDB SQL for the tests (over the raw hail_trips view) for each profile.
_T = f"WITH trips AS ({ENRICHED_TRIPS_SQL})"
HAIL_DATASET_SHAPE_SQL = f"{_T} SELECT count(*) AS n_rows, 16 AS n_columns FROM trips"
TRIPS_BY_YEAR_COMPANY_SQL = f"{_T} SELECT year, company, count(hour) AS trips FROM trips GROUP BY ALL"
TRIPS_BY_YEAR_SQL = f"{_T} SELECT year, count(hour) AS trips FROM trips GROUP BY ALL"
TRIPS_BY_MONTH_SQL = f"{_T} SELECT month, count(hour) AS trips FROM trips GROUP BY ALL"
TRIPS_BY_HOUR_SQL = f"{_T} SELECT hour, count(*) AS trips FROM trips GROUP BY ALL"
TRIPS_BY_HOUR_BAND_SQL = f"{_T} SELECT hour_band, count(*) AS trips FROM trips GROUP BY ALL"
TRIPS_BY_YEAR_MONTH_SQL = f"{_T} SELECT year, month, count(*) AS trips FROM trips GROUP BY ALL"
TRIPS_BY_SHARED_FLAG_SQL = (f"{_T} SELECT year, month, shared_request_flag, count(*) AS trips "
                            "FROM trips GROUP BY ALL")
TRIPS_BY_WEEKDAY_SQL = f"{_T} SELECT weekday, count(hour) AS trips FROM trips GROUP BY ALL"
TRIPS_BY_YEAR_WEEKDAY_SQL = f"{_T} SELECT year, weekday, count(hour) AS trips FROM trips GROUP BY ALL"
