"""Every query with a SQL statement of its result matches DuckDB on the same tables."""

import pytest

from tests.oracle import assert_same_rows, duckdb_rows
from tripcraft.operators import (
    bike_clean,
    bike_counts,
    column_profile,
    compare,
    cube,
    duration,
    enrich,
    pooling,
    profiles,
    progress,
    quality,
    stations,
    travel_days,
    trip_mix,
    volume,
    zones,
)
from tripcraft.plans import bike, hail
from tripcraft.schemas import HAIL_TRIPS_SCHEMA

CASES = {
    "hail_trip_enrichment": (hail.hail_trip_enrichment, enrich.HAIL_TRIP_ENRICHMENT_SQL),
    "hail_trip_cube": (hail.hail_trip_cube, cube.HAIL_TRIP_CUBE_SQL),
    "hail_dataset_shape": (hail.hail_dataset_shape, profiles.HAIL_DATASET_SHAPE_SQL),
    "trips_by_year_company": (hail.trips_by_year_company, profiles.TRIPS_BY_YEAR_COMPANY_SQL),
    "trips_by_year": (hail.trips_by_year, profiles.TRIPS_BY_YEAR_SQL),
    "trips_by_month": (hail.trips_by_month, profiles.TRIPS_BY_MONTH_SQL),
    "trips_by_hour": (hail.trips_by_hour, profiles.TRIPS_BY_HOUR_SQL),
    "trips_by_hour_band": (hail.trips_by_hour_band, profiles.TRIPS_BY_HOUR_BAND_SQL),
    "trips_by_year_month": (hail.trips_by_year_month, profiles.TRIPS_BY_YEAR_MONTH_SQL),
    "trips_by_shared_flag": (hail.trips_by_shared_flag, profiles.TRIPS_BY_SHARED_FLAG_SQL),
    "trips_by_weekday": (hail.trips_by_weekday, profiles.TRIPS_BY_WEEKDAY_SQL),
    "trips_by_year_weekday": (hail.trips_by_year_weekday, profiles.TRIPS_BY_YEAR_WEEKDAY_SQL),
    "volume_monthly_company": (hail.volume_monthly_company, volume.VOLUME_MONTHLY_COMPANY_SQL),
    "volume_yearly_company": (hail.volume_yearly_company, volume.VOLUME_YEARLY_COMPANY_SQL),
    "volume_monthly": (hail.volume_monthly, volume.VOLUME_MONTHLY_SQL),
    "volume_yearly": (hail.volume_yearly, volume.VOLUME_YEARLY_SQL),
    "volume_weekday": (hail.volume_weekday, volume.VOLUME_WEEKDAY_SQL),
    "volume_hour_band": (hail.volume_hour_band, volume.VOLUME_HOUR_BAND_SQL),
    "volume_yearly_company_daily_avg": (hail.volume_yearly_company_daily_avg,
                                        volume.VOLUME_YEARLY_COMPANY_DAILY_AVG_SQL),
    "volume_hour_band_daily_avg": (hail.volume_hour_band_daily_avg, volume.VOLUME_HOUR_BAND_DAILY_AVG_SQL),
    "volume_weekday_monthly": (hail.volume_weekday_monthly, volume.VOLUME_WEEKDAY_MONTHLY_SQL),
    "volume_weekday_yoy": (hail.volume_weekday_yoy, volume.VOLUME_WEEKDAY_YOY_SQL),
    "volume_yearly_calendar_days": (hail.volume_yearly_calendar_days, volume.VOLUME_YEARLY_CALENDAR_DAYS_SQL),
    "duration_monthly_company": (hail.duration_monthly_company, duration.DURATION_MONTHLY_COMPANY_SQL),
    "duration_yearly_company": (hail.duration_yearly_company, duration.DURATION_YEARLY_COMPANY_SQL),
    "duration_monthly": (hail.duration_monthly, duration.DURATION_MONTHLY_SQL),
    "duration_yearly": (hail.duration_yearly, duration.DURATION_YEARLY_SQL),
    "duration_monthly_yoy": (hail.duration_monthly_yoy, duration.DURATION_MONTHLY_YOY_SQL),
    "duration_monthly_range": (hail.duration_monthly_range, duration.DURATION_MONTHLY_RANGE_SQL),
    "wav_service_monthly": (hail.wav_service_monthly, trip_mix.WAV_SERVICE_MONTHLY_SQL),
    "shared_match_rate_monthly": (hail.shared_match_rate_monthly, trip_mix.SHARED_MATCH_RATE_MONTHLY_SQL),
    "driver_pay_share_monthly": (hail.driver_pay_share_monthly, trip_mix.DRIVER_PAY_SHARE_MONTHLY_SQL),
    "bike_clean_trips": (bike.bike_clean_trips, bike_clean.BIKE_CLEAN_TRIPS_SQL),
    "bike_rejected_lines": (bike.bike_rejected_lines, bike_clean.BIKE_REJECTED_LINES_SQL),
    "bike_clean_text_roundtrip": (bike.bike_clean_text_roundtrip, bike_clean.BIKE_CLEAN_TEXT_ROUNDTRIP_SQL),
    "bike_total": (bike.bike_total, bike_counts.BIKE_TOTAL_SQL),
    "bike_by_year": (bike.bike_by_year, bike_counts.BIKE_BY_YEAR_SQL),
    "bike_by_month": (bike.bike_by_month, bike_counts.BIKE_BY_MONTH_SQL),
    "bike_by_year_month": (bike.bike_by_year_month, bike_counts.BIKE_BY_YEAR_MONTH_SQL),
    "bike_by_hour": (bike.bike_by_hour, bike_counts.BIKE_BY_HOUR_SQL),
    "bike_duration_monthly": (bike.bike_duration_monthly, bike_counts.BIKE_DURATION_MONTHLY_SQL),
    "bike_top_start_stations": (bike.bike_top_start_stations, bike_counts.BIKE_TOP_START_STATIONS_SQL),
    "bike_hail_monthly_compare": (bike.bike_hail_monthly_compare, compare.BIKE_HAIL_MONTHLY_COMPARE_SQL),
    "hail_month_coverage": (hail.hail_month_coverage, quality.HAIL_MONTH_COVERAGE_SQL),
    "hail_file_validation": (hail.hail_file_validation, quality.HAIL_FILE_VALIDATION_SQL),
    "hail_late_rows": (hail.hail_late_rows, quality.HAIL_LATE_ROWS_SQL),
    "hail_trips_dedup": (hail.hail_trips_dedup, quality.HAIL_TRIPS_DEDUP_SQL),
    "fee_monthly_company": (hail.fee_monthly_company, trip_mix.FEE_MONTHLY_COMPANY_SQL),
    "shared_ride_rate_monthly": (hail.shared_ride_rate_monthly, trip_mix.SHARED_RIDE_RATE_MONTHLY_SQL),
    "borough_monthly_volume": (hail.borough_monthly_volume, zones.BOROUGH_MONTHLY_VOLUME_SQL),
    "airport_trip_share": (hail.airport_trip_share, zones.AIRPORT_TRIP_SHARE_SQL),
    "top_od_pairs_monthly": (hail.top_od_pairs_monthly, zones.TOP_OD_PAIRS_MONTHLY_SQL),
    "base_monthly_volume": (hail.base_monthly_volume, zones.BASE_MONTHLY_VOLUME_SQL),
    "hail_trips_in_progress": (hail.hail_trips_in_progress, progress.HAIL_TRIPS_IN_PROGRESS_SQL),
    "commute_mode_compare": (bike.commute_mode_compare, compare.COMMUTE_MODE_COMPARE_SQL),
    "hail_wait_time_monthly": (hail.hail_wait_time_monthly, trip_mix.HAIL_WAIT_TIME_MONTHLY_SQL),
    "bike_rider_type_monthly": (bike.bike_rider_type_monthly, bike_counts.BIKE_RIDER_TYPE_MONTHLY_SQL),
    "hail_speed_by_hour": (hail.hail_speed_by_hour, zones.HAIL_SPEED_BY_HOUR_SQL),
    "bike_station_flows": (bike.bike_station_flows, bike_counts.BIKE_STATION_FLOWS_SQL),
    "hail_profiling_run": (hail.hail_profiling_run, hail.HAIL_PROFILING_RUN_SQL),
    "hail_volume_run": (hail.hail_volume_run, hail.HAIL_VOLUME_RUN_SQL),
    "hail_duration_run": (hail.hail_duration_run, hail.HAIL_DURATION_RUN_SQL),
    "hail_all_reports_run": (hail.hail_all_reports_run, hail.HAIL_ALL_REPORTS_RUN_SQL),
    "hail_trips_partitioned_write": (hail.hail_trips_partitioned_write, hail.HAIL_TRIPS_PARTITIONED_WRITE_SQL),
    "bike_station_registry": (bike.bike_station_registry, stations.BIKE_STATION_REGISTRY_SQL),
    "bike_station_shortfall": (bike.bike_station_shortfall, stations.BIKE_STATION_SHORTFALL_SQL),
    "travel_day_deviation": (bike.travel_day_deviation, travel_days.TRAVEL_DAY_DEVIATION_SQL),
    "hail_pooling_potential": (hail.hail_pooling_potential, pooling.HAIL_POOLING_POTENTIAL_SQL),
    "bike_count_run": (bike.bike_count_run, bike.BIKE_COUNT_RUN_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, folder, name):
    query, sql = CASES[name]
    path = f"{data_root}/{folder}"
    actual = [tuple(r) for r in query(spark, path).collect()]
    assert_same_rows(actual, duckdb_rows(sql, path))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_profile_matches_but_for_estimated_counts(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = {r[:2]: r[2:] for r in duckdb_rows(column_profile.column_profile_sql(HAIL_TRIPS_SCHEMA), path)}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in hail.hail_column_profile(spark, path).collect()}
    assert set(found) == set(exact)
    for key, (rows, nulls, distinct, *extremes) in found.items():
        assert (rows, nulls, *extremes) == (*exact[key][:2], *exact[key][3:]), key
        assert abs(distinct - exact[key][2]) <= 0.05 * exact[key][2], key
