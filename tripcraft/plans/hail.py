"""Ride-hailing queries over a folder of input tables.

Each function takes a session and the folder holding ``hail_trips.parquet``
(and the lookups) and returns a lazy DataFrame. Reports read the trips once
into the trip cube and roll up from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.operators import (
    column_profile,
    duration,
    pooling,
    profiles,
    progress,
    quality,
    sketches,
    trip_mix,
    volume,
    zones,
)
from tripcraft.operators.cube import CUBE_COLUMNS, trip_cube
from tripcraft.operators.enrich import (
    ENRICHED_TRIPS_SQL,
    add_trip_columns,
    drop_consumed,
    drop_unused,
    enrich_trips,
)
from tripcraft.plans.jobs import ALL_REPORTS, DURATION_REPORTS, PROFILE_REPORTS, VOLUME_REPORTS, run_hail_reports
from tripcraft.session import scratch_path
from tripcraft.sinks import preview, write_trips_parquet
from tripcraft.sources import read_hail_bases, read_hail_trips, read_taxi_zones, table_path


def hail_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw trips, read with the explicit trip schema."""
    return read_hail_trips(spark, table_path(sf_dir, "hail_trips"))


def enriched_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One enriched row per trip, not stored."""
    return enrich_trips(hail_raw(spark, sf_dir))


def stored_by_month(spark: SparkSession, trips: DataFrame, path: str, **options) -> DataFrame:
    """``trips`` written to ``path`` by year and month and read back."""
    write_trips_parquet(trips, path, **options)
    return spark.read.schema(trips.schema).parquet(path).select(*trips.columns)


def hail_trip_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The enrichment job: one row per trip, stored as Parquet by pickup year and month."""
    return stored_by_month(spark, enriched_trips(spark, sf_dir), scratch_path(spark, "enriched_trips"))


def hail_trip_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The full trip cube over year, month, weekday, hour, company and shared flag."""
    return trip_cube(enriched_trips(spark, sf_dir)).select(*CUBE_COLUMNS)


def _cube_report(report, *keys):
    """A query running ``report`` over a cube of only the keys it reads."""
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        return report(trip_cube(enriched_trips(spark, sf_dir), keys))
    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    return run


hail_dataset_shape = _cube_report(profiles.dataset_shape)
trips_by_year_company = _cube_report(profiles.trips_by_year_company, "year", "company")
trips_by_year = _cube_report(profiles.trips_by_year, "year")
trips_by_month = _cube_report(profiles.trips_by_month, "month")
trips_by_hour = _cube_report(profiles.trips_by_hour, "hour")
trips_by_hour_band = _cube_report(profiles.trips_by_hour_band, "hour")
trips_by_year_month = _cube_report(profiles.trips_by_year_month, "year", "month")
trips_by_shared_flag = _cube_report(profiles.trips_by_shared_flag, "year", "month", "shared_request_flag")
trips_by_weekday = _cube_report(profiles.trips_by_weekday, "weekday")
trips_by_year_weekday = _cube_report(profiles.trips_by_year_weekday, "year", "weekday")

volume_monthly_company = _cube_report(volume.volume_monthly_company, "year", "month", "company")
volume_yearly_company = _cube_report(volume.volume_yearly_company, "year", "company")
volume_monthly = _cube_report(volume.volume_monthly, "year", "month")
volume_yearly = _cube_report(volume.volume_yearly, "year")
volume_weekday = _cube_report(volume.volume_weekday, "year", "weekday")
volume_hour_band = _cube_report(volume.volume_hour_band, "year", "hour")
volume_yearly_company_daily_avg = _cube_report(volume.volume_yearly_company_daily_avg, "year", "company")
volume_hour_band_daily_avg = _cube_report(volume.volume_hour_band_daily_avg, "year", "hour")
volume_weekday_monthly = _cube_report(volume.volume_weekday_monthly, "year", "month", "weekday")
volume_weekday_yoy = _cube_report(volume.volume_weekday_yoy, "year", "weekday")
volume_yearly_calendar_days = _cube_report(volume.volume_yearly_calendar_days, "year")

duration_monthly_company = _cube_report(duration.duration_monthly_company, "year", "month", "company")
duration_yearly_company = _cube_report(duration.duration_yearly_company, "year", "company")
duration_monthly = _cube_report(duration.duration_monthly, "year", "month")
duration_yearly = _cube_report(duration.duration_yearly, "year")
duration_monthly_yoy = _cube_report(duration.duration_monthly_yoy, "year", "month")
duration_monthly_range = _cube_report(duration.duration_monthly_range, "year", "month")


def _run(reports, name, show_shape=False):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        return run_hail_reports(spark, table_path(sf_dir, "hail_trips"), scratch_path(spark, name),
                                reports, show_shape=show_shape)
    run.__name__ = name
    return run


hail_profiling_run = _run(PROFILE_REPORTS, "hail_profiling_run", show_shape=True)
hail_profiling_run.__doc__ = "Profiling job: dataset shape and nine count profiles as CSV."
hail_volume_run = _run(VOLUME_REPORTS, "hail_volume_run")
hail_volume_run.__doc__ = "Volume job: six volume reports as CSV."
hail_duration_run = _run(DURATION_REPORTS, "hail_duration_run")
hail_duration_run.__doc__ = "Duration job: four duration reports as CSV."
hail_all_reports_run = _run(ALL_REPORTS, "hail_all_reports_run", show_shape=True)
hail_all_reports_run.__doc__ = "All nineteen reports from one scan of the trips."


def _zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The taxi zone lookup."""
    return read_taxi_zones(spark, table_path(sf_dir, "taxi_zones"))


def hail_month_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per monthly file from 2019-02 to 2022-06; months without a file flagged."""
    return quality.month_coverage(spark, hail_raw(spark, sf_dir))


def hail_file_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and dirty-row counts per landed file; files not matching the trip schema are printed."""
    problems = quality.landed_file_problems(spark, table_path(sf_dir, "hail_trips"))
    preview(problems, max(1, problems.count()), label="trip files that differ from the trip schema")
    return quality.file_validation(hail_raw(spark, sf_dir))


def hail_late_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips that landed in another month's file, by landing and pickup month."""
    return quality.late_rows(hail_raw(spark, sf_dir))


def hail_trips_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One copy of every distinct trip row."""
    return quality.dedup_trips(hail_raw(spark, sf_dir))


def hail_trips_partitioned_write(spark: SparkSession, sf_dir: str, max_rows: int = 5000) -> DataFrame:
    """Write enriched trips partitioned by year and month, capped per file, and count them back."""
    stored = stored_by_month(spark, enriched_trips(spark, sf_dir), scratch_path(spark, "hail_trips_by_month"),
                             max_rows=max_rows)
    return stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("trips"))


def hail_trip_preview(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """Print the first trips after each preparation step; return the enriched preview."""
    raw = hail_raw(spark, sf_dir)
    preview(raw, n, label="raw trips")
    trimmed = drop_unused(raw)
    preview(trimmed, n, label="unused columns dropped")
    derived = add_trip_columns(trimmed)
    preview(derived, n, label="derived columns added")
    enriched = drop_consumed(derived)
    preview(enriched, n, label="enriched trips")
    return enriched.limit(n)


def fee_monthly_company(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fees, mean fee, tips and tipped share per company and month."""
    return trip_mix.fee_monthly_company(hail_raw(spark, sf_dir))


def shared_ride_rate_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of trips asking for a shared ride, per month."""
    return trip_mix.shared_ride_rate_monthly(hail_raw(spark, sf_dir))


def borough_monthly_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips per pickup borough and month."""
    return zones.borough_monthly_volume(hail_raw(spark, sf_dir), _zones(spark, sf_dir))


def airport_trip_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips touching an airport zone and their share, per month."""
    return zones.airport_trip_share(hail_raw(spark, sf_dir), _zones(spark, sf_dir))


def top_od_pairs_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each month's ten most travelled zone pairs."""
    return zones.top_od_pairs_monthly(hail_raw(spark, sf_dir))


def base_monthly_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips per dispatching base and month, with the base's name and licence."""
    bases = read_hail_bases(spark, table_path(sf_dir, "hail_bases"))
    return zones.base_monthly_volume(hail_raw(spark, sf_dir), bases)


def hail_duration_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile trip minutes per month."""
    return sketches.duration_quantiles(enriched_trips(spark, sf_dir))


def hail_distinct_od_pairs_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate distinct zone pairs per month, with exact trip counts."""
    return sketches.distinct_od_pairs(hail_raw(spark, sf_dir))


def hail_trip_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A one-percent Bernoulli sample of the raw trips."""
    return sketches.trip_sample(hail_raw(spark, sf_dir))


def hail_speed_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean and flow speed in miles per hour per pickup hour and pickup borough."""
    return zones.speed_by_hour(hail_raw(spark, sf_dir), _zones(spark, sf_dir))


def hail_trips_in_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each date's largest number of trips under way at once, per company."""
    return progress.trips_in_progress(hail_raw(spark, sf_dir))


def hail_wait_time_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Request-to-pickup and arrival-to-pickup seconds per company and month."""
    return trip_mix.wait_time_monthly(hail_raw(spark, sf_dir))


# Grouping keys of each written report; a report has one row per key combination.
REPORT_KEYS = {
    "count_company_yearly": "year, company", "count_yearly": "year", "count_monthly": "month",
    "count_hourly": "hour", "count_hour_range": "hour_band", "yy_mm_growth": "year, month",
    "count_shared": "year, month, shared_request_flag", "count_weekly": "weekday",
    "count_yy_weekly": "year, weekday",
    "yy_mm_cmp_records": "year, month, company", "yy_cmp_records": "year, company",
    "yy_mm_records": "year, month", "yy_records": "year", "yy_ww_records": "year, weekday",
    "yy_hh_records": "year, hour_band",
    "yy_mm_cmp_duration": "year, month, company", "yy_cmp_duration": "year, company",
    "yy_mm_duration": "year, month", "yy_duration": "year",
}


def _report_rows_sql(names) -> str:
    parts = [f"SELECT '{name}' AS report, (SELECT count(*) FROM (SELECT DISTINCT {REPORT_KEYS[name]} "
             f"FROM trips)) AS rows" for name in names]
    return f"WITH trips AS ({ENRICHED_TRIPS_SQL})\n" + "\nUNION ALL\n".join(parts)


# The same results as DuckDB SQL for the tests (over the raw hail_trips view).
HAIL_PROFILING_RUN_SQL = _report_rows_sql(PROFILE_REPORTS)
HAIL_VOLUME_RUN_SQL = _report_rows_sql(VOLUME_REPORTS)
HAIL_DURATION_RUN_SQL = _report_rows_sql(DURATION_REPORTS)
HAIL_ALL_REPORTS_RUN_SQL = _report_rows_sql(ALL_REPORTS)
HAIL_TRIPS_PARTITIONED_WRITE_SQL = (f"WITH trips AS ({ENRICHED_TRIPS_SQL}) "
                                    "SELECT year, month, count(*) AS trips FROM trips GROUP BY ALL")


def wav_service_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Wheelchair-accessible requests and the share served, per company and month."""
    return trip_mix.wav_service_monthly(hail_raw(spark, sf_dir))


def shared_match_rate_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of shared-ride requests that were matched, per company and month."""
    return trip_mix.shared_match_rate_monthly(hail_raw(spark, sf_dir))


def hail_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nulls, distinct values and extremes of every column of every landed file."""
    return column_profile.column_profile(hail_raw(spark, sf_dir))


def hail_pooling_potential(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of trips that could have shared a car, per company and month."""
    return pooling.pooling_potential(hail_raw(spark, sf_dir))


def driver_pay_share_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drivers' share of passenger fares, per company and month."""
    return trip_mix.driver_pay_share_monthly(hail_raw(spark, sf_dir))
