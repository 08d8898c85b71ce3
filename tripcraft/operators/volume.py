"""Trip-volume reports: totals, floored daily and monthly averages, and changes.

All take the trip cube. Volume counts trips that have a duration (both
pickup and dropoff present). The percent-change windows run over the
aggregated report, never over trips: at most a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.functions import (
    DAYS_BY_YEAR,
    DAYS_IN_MONTH,
    MONTHS_BY_YEAR,
    WEEKS_BY_YEAR,
    by_year,
    hour_band,
    pct_change,
)
from tripcraft.operators.cube import rows_with_minutes
from tripcraft.operators.enrich import ENRICHED_TRIPS_SQL

def _year_desc() -> F.Column:
    return F.col("year").desc_nulls_last()


def _floor_div(n: F.Column, divisor) -> F.Column:
    return F.floor(n / divisor)


def _trips(cube: DataFrame, *keys: str) -> DataFrame:
    return cube.groupBy(*keys).agg(rows_with_minutes().alias("trips"))


def _asc(*names: str) -> list[F.Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def volume_monthly_company(cube: DataFrame, days_in_month: int = DAYS_IN_MONTH) -> DataFrame:
    """Monthly trips and floored daily average per company; newest year first."""
    return (_trips(cube, "year", "month", "company")
            .select("*", _floor_div(F.col("trips"), days_in_month).alias("daily_avg"))
            .orderBy(_year_desc(), *_asc("month", "company")))


def volume_yearly_company(cube: DataFrame) -> DataFrame:
    """Yearly trips per company; newest year first."""
    return _trips(cube, "year", "company").orderBy(_year_desc(), *_asc("company"))


def volume_monthly(cube: DataFrame, days_in_month: int = DAYS_IN_MONTH) -> DataFrame:
    """Monthly trips, floored daily average and its change on the previous month present."""
    keys = _asc("year", "month")
    daily = _floor_div(F.col("trips"), days_in_month)
    return (_trips(cube, "year", "month")
            .select("*", daily.alias("daily_avg"), pct_change(daily, keys).alias("mom_pct"))
            .orderBy(*keys))


def volume_yearly(cube: DataFrame, months: Mapping[int, int] = MONTHS_BY_YEAR,
                  days: Mapping[int, int] = DAYS_BY_YEAR) -> DataFrame:
    """Yearly trips with floored monthly and daily averages and their yearly changes."""
    keys = _asc("year")
    monthly = _floor_div(F.col("trips"), by_year(F.col("year"), months))
    daily = _floor_div(F.col("trips"), by_year(F.col("year"), days))
    return (_trips(cube, "year")
            .select("*", monthly.alias("monthly_avg"), pct_change(monthly, keys).alias("monthly_yoy_pct"),
                    daily.alias("daily_avg"), pct_change(daily, keys).alias("daily_yoy_pct"))
            .orderBy(*keys))


def volume_weekday(cube: DataFrame, weeks: Mapping[int, int] = WEEKS_BY_YEAR) -> DataFrame:
    """Trips per year and weekday, average per weekday occurrence, change on the previous row.

    The change compares each weekday with the row before it in year-weekday
    order, so Sunday compares with the previous year's last weekday present;
    ``volume_weekday_yoy`` compares the same weekday across years instead.
    """
    keys = _asc("year", "weekday")
    daily = _floor_div(F.col("trips"), by_year(F.col("year"), weeks))
    return (_trips(cube, "year", "weekday")
            .select("*", daily.alias("daily_avg"), pct_change(daily, keys).alias("prev_weekday_pct"))
            .orderBy(*keys))


def volume_hour_band(cube: DataFrame, hours_per_band: int = 3) -> DataFrame:
    """The year's trips in each three-hour band divided by three (not per day)."""
    return (cube.groupBy("year", hour_band(F.col("hour")).alias("hour_band"))
            .agg((rows_with_minutes() / hours_per_band).alias("hourly_avg"))
            .orderBy(_year_desc(), *_asc("hour_band")))


def volume_yearly_company_daily_avg(cube: DataFrame,
                                    days: Mapping[int, int] = DAYS_BY_YEAR) -> DataFrame:
    """Floored daily average trips per company and year."""
    daily = _floor_div(F.col("trips"), by_year(F.col("year"), days))
    return (_trips(cube, "year", "company").select("*", daily.alias("daily_avg"))
            .orderBy(_year_desc(), *_asc("company")))


def volume_hour_band_daily_avg(cube: DataFrame, days: Mapping[int, int] = DAYS_BY_YEAR) -> DataFrame:
    """Trips per day in each three-hour band and year, unrounded."""
    return (cube.groupBy("year", hour_band(F.col("hour")).alias("hour_band"))
            .agg(rows_with_minutes().alias("trips"))
            .select("*", (F.col("trips") / by_year(F.col("year"), days)).alias("daily_avg"))
            .orderBy(_year_desc(), *_asc("hour_band")))


def weekday_occurrences(year: F.Column, month: F.Column, weekday: F.Column) -> F.Column:
    """How many days of a calendar month fall on a weekday (1 Sunday .. 7 Saturday)."""
    first = F.make_date(year, month, F.lit(1))
    n_days = F.dayofmonth(F.last_day(first))
    offset = F.pmod(weekday - F.dayofweek(first), F.lit(7))
    return F.when(offset < n_days - 28, 5).when(offset.isNotNull(), 4)


def volume_weekday_monthly(cube: DataFrame) -> DataFrame:
    """Average trips per occurrence of each weekday in each month, and its change on the
    same weekday's previous month present."""
    keys = _asc("year", "month")
    daily = F.col("trips") / weekday_occurrences(F.col("year"), F.col("month"), F.col("weekday"))
    return (_trips(cube, "year", "month", "weekday")
            .select("*", daily.alias("daily_avg"),
                    pct_change(daily, keys, partition_by=["weekday"]).alias("mom_pct")))


def volume_weekday_yoy(cube: DataFrame, weeks: Mapping[int, int] = WEEKS_BY_YEAR) -> DataFrame:
    """Average trips per weekday occurrence per year against the same weekday a year before."""
    daily = _floor_div(F.col("trips"), by_year(F.col("year"), weeks))
    return (_trips(cube, "year", "weekday")
            .select("*", daily.alias("daily_avg"),
                    pct_change(daily, _asc("year"), partition_by=["weekday"]).alias("yoy_pct")))


def covered_calendar(year: F.Column, first_day: str, last_day: str) -> tuple[F.Column, F.Column]:
    """Calendar months and days of [first_day, last_day] that fall inside ``year``."""
    lo = F.greatest(F.make_date(year, F.lit(1), F.lit(1)), F.lit(first_day).cast("date"))
    hi = F.least(F.make_date(year, F.lit(12), F.lit(31)), F.lit(last_day).cast("date"))
    inside = year.isNotNull() & (hi >= lo)
    months = (F.year(hi) * 12 + F.month(hi)) - (F.year(lo) * 12 + F.month(lo)) + 1
    days = F.datediff(hi, lo) + 1
    return F.when(inside, months).cast("int"), F.when(inside, days).cast("int")


def volume_yearly_calendar_days(cube: DataFrame, first_day: str = "2019-02-01",
                                last_day: str = "2022-06-30") -> DataFrame:
    """Yearly trips with monthly and daily averages over the true calendar coverage."""
    keys = _asc("year")
    months, days = covered_calendar(F.col("year"), first_day, last_day)
    monthly = _floor_div(F.col("trips"), months)
    daily = _floor_div(F.col("trips"), days)
    return (_trips(cube, "year")
            .select("*", months.alias("months"), days.alias("days"),
                    monthly.alias("monthly_avg"), pct_change(monthly, keys).alias("monthly_yoy_pct"),
                    daily.alias("daily_avg"), pct_change(daily, keys).alias("daily_yoy_pct"))
            .orderBy(*keys))


# The same results as DuckDB SQL for the tests (over the raw hail_trips view).
_T = f"WITH trips AS ({ENRICHED_TRIPS_SQL})"


def _pct(v: str, order: str, part: str = "") -> str:
    w = f"OVER ({part} ORDER BY {order})"
    return f"coalesce({v} - lag({v}) {w}, 0) / nullif(lag({v}) {w}, 0) * 100"


VOLUME_MONTHLY_COMPANY_SQL = f"""{_T}
SELECT year, month, company, count(trip_minutes) AS trips,
       CAST(floor(count(trip_minutes) / 30) AS BIGINT) AS daily_avg
FROM trips GROUP BY ALL"""
VOLUME_YEARLY_COMPANY_SQL = f"{_T} SELECT year, company, count(trip_minutes) AS trips FROM trips GROUP BY ALL"
VOLUME_MONTHLY_SQL = f"""{_T}, g AS (
  SELECT year, month, count(trip_minutes) AS trips,
         CAST(floor(count(trip_minutes) / 30) AS BIGINT) AS daily_avg FROM trips GROUP BY ALL)
SELECT year, month, trips, daily_avg,
       {_pct('daily_avg', 'year NULLS FIRST, month NULLS FIRST')} AS mom_pct FROM g"""
_YEAR_DIV = "CASE year WHEN 2019 THEN {} WHEN 2020 THEN {} WHEN 2021 THEN {} WHEN 2022 THEN {} END"
VOLUME_YEARLY_SQL = f"""{_T}, g AS (
  SELECT year, count(trip_minutes) AS trips FROM trips GROUP BY ALL),
a AS (SELECT year, trips,
        CAST(floor(trips / {_YEAR_DIV.format(11, 12, 12, 6)}) AS BIGINT) AS monthly_avg,
        CAST(floor(trips / {_YEAR_DIV.format(333, 365, 365, 180)}) AS BIGINT) AS daily_avg FROM g)
SELECT year, trips, monthly_avg, {_pct('monthly_avg', 'year NULLS FIRST')} AS monthly_yoy_pct,
       daily_avg, {_pct('daily_avg', 'year NULLS FIRST')} AS daily_yoy_pct FROM a"""
VOLUME_WEEKDAY_SQL = f"""{_T}, g AS (
  SELECT year, weekday, count(trip_minutes) AS trips FROM trips GROUP BY ALL),
a AS (SELECT *, CAST(floor(trips / {_YEAR_DIV.format(48, 52, 52, 26)}) AS BIGINT) AS daily_avg FROM g)
SELECT year, weekday, trips, daily_avg,
       {_pct('daily_avg', 'year NULLS FIRST, weekday NULLS FIRST')} AS prev_weekday_pct FROM a"""
VOLUME_HOUR_BAND_SQL = f"""{_T}
SELECT year, hour_band, count(trip_minutes) / 3 AS hourly_avg FROM trips GROUP BY ALL"""
VOLUME_YEARLY_COMPANY_DAILY_AVG_SQL = f"""{_T}
SELECT year, company, count(trip_minutes) AS trips,
       CAST(floor(count(trip_minutes) / {_YEAR_DIV.format(333, 365, 365, 180)}) AS BIGINT) AS daily_avg
FROM trips GROUP BY year, company"""
VOLUME_HOUR_BAND_DAILY_AVG_SQL = f"""{_T}
SELECT year, hour_band, count(trip_minutes) AS trips,
       count(trip_minutes) / {_YEAR_DIV.format(333, 365, 365, 180)} AS daily_avg
FROM trips GROUP BY year, hour_band"""
VOLUME_WEEKDAY_MONTHLY_SQL = f"""{_T}, g AS (
  SELECT year, month, weekday, count(trip_minutes) AS trips FROM trips GROUP BY ALL),
days AS (
  SELECT CAST(year(d) AS INTEGER) AS y, CAST(month(d) AS INTEGER) AS m,
         CAST(dayofweek(d) + 1 AS INTEGER) AS wd, count(*) AS k
  FROM (SELECT unnest(generate_series(DATE '1990-01-01', DATE '2040-12-31', INTERVAL 1 DAY)) AS d)
  GROUP BY ALL),
a AS (SELECT g.*, trips / k AS daily_avg FROM g LEFT JOIN days ON y = year AND m = month AND wd = weekday)
SELECT year, month, weekday, trips, daily_avg,
       {_pct('daily_avg', 'year NULLS FIRST, month NULLS FIRST', 'PARTITION BY weekday')} AS mom_pct
FROM a"""
VOLUME_WEEKDAY_YOY_SQL = f"""{_T}, g AS (
  SELECT year, weekday, count(trip_minutes) AS trips FROM trips GROUP BY ALL),
a AS (SELECT *, CAST(floor(trips / {_YEAR_DIV.format(48, 52, 52, 26)}) AS BIGINT) AS daily_avg FROM g)
SELECT year, weekday, trips, daily_avg,
       {_pct('daily_avg', 'year NULLS FIRST', 'PARTITION BY weekday')} AS yoy_pct FROM a"""
VOLUME_YEARLY_CALENDAR_DAYS_SQL = f"""{_T}, g AS (
  SELECT year, count(trip_minutes) AS trips FROM trips GROUP BY ALL),
a AS (SELECT year, trips, CAST({_YEAR_DIV.format(11, 12, 12, 6)} AS INTEGER) AS months,
             CAST({_YEAR_DIV.format(334, 366, 365, 181)} AS INTEGER) AS days FROM g),
b AS (SELECT *, CAST(floor(trips / months) AS BIGINT) AS monthly_avg,
             CAST(floor(trips / days) AS BIGINT) AS daily_avg FROM a)
SELECT year, trips, months, days, monthly_avg, {_pct('monthly_avg', 'year NULLS FIRST')} AS monthly_yoy_pct,
       daily_avg, {_pct('daily_avg', 'year NULLS FIRST')} AS daily_yoy_pct FROM b"""
