"""Bike-share queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.operators import bike_counts, bike_trips, compare, stations, travel_days
from tripcraft.operators.bike_clean import (
    BIKE_CLASSIFIED_SQL,
    COORDINATES,
    classify_bike_lines,
    clean_bike_trips,
    kept_lines,
    rejected_bike_lines,
)
from tripcraft.plans.jobs import run_bike_clean, run_bike_counts, stored_bike_lines
from tripcraft.session import scratch_path
from tripcraft.sinks import output_folder, write_once, write_report_csv
from tripcraft.sources import read_bike_clean_text, read_bike_lines, read_hail_trips, table_path


def bike_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw bike-share lines with their source file."""
    return read_bike_lines(spark, table_path(sf_dir, "bike_lines"))


def kept_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed trips of the kept lines, not stored."""
    return clean_bike_trips(bike_lines(spark, sf_dir))


def bike_clean_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaning job: store text, quarantine and trips, print the counts, return the kept trips."""
    root = scratch_path(spark, "bike_clean")
    run_bike_clean(spark, bike_lines(spark, sf_dir), root).show()
    return stored_bike_lines(spark, root).where("outcome = 'kept'").select("started_at", "ended_at", *COORDINATES)


def bike_rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected lines with the first failing reason."""
    return rejected_bike_lines(bike_lines(spark, sf_dir))


def _counted(report):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        return report(kept_trips(spark, sf_dir))
    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    return run


bike_total = _counted(bike_counts.bike_total)
bike_by_year = _counted(bike_counts.bike_by_year)
bike_by_month = _counted(bike_counts.bike_by_month)
bike_by_year_month = _counted(bike_counts.bike_by_year_month)
bike_by_hour = _counted(bike_counts.bike_by_hour)
bike_duration_monthly = _counted(bike_counts.bike_duration_monthly)


def bike_top_start_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each start year's ten busiest start stations."""
    return bike_counts.bike_top_start_stations(kept_lines(classify_bike_lines(bike_lines(spark, sf_dir))))


def bike_clean_text_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the cleaning job into a fresh folder and read its text back."""
    root = scratch_path(spark, "bike_clean")
    run_bike_clean(spark, bike_lines(spark, sf_dir), root)
    return read_bike_clean_text(spark, f"{root}/clean_text")


def bike_count_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the cleaning job, then the count job over the text it wrote."""
    root = scratch_path(spark, "bike_jobs")
    run_bike_clean(spark, bike_lines(spark, sf_dir), f"{root}/clean")
    return run_bike_counts(spark, f"{root}/clean/clean_text", f"{root}/counts")


def bike_hail_monthly_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly ride-hailing and bike-share trips side by side, with the bike share."""
    hail = read_hail_trips(spark, table_path(sf_dir, "hail_trips"))
    return compare.bike_hail_monthly_compare(spark, hail, kept_trips(spark, sf_dir))


def commute_mode_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Median minutes of weekday trips of like length by ride-hailing and bike, stored as CSV."""
    hail = read_hail_trips(spark, table_path(sf_dir, "hail_trips"))
    report = compare.commute_mode_compare(hail, kept_trips(spark, sf_dir))
    path = scratch_path(spark, "commute_mode_compare")
    write_report_csv(report.orderBy("hour", "miles"), path)
    return spark.read.schema(report.schema).option("header", True).csv(path)


def bike_station_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each start month's ten busiest start-to-end station pairs."""
    return bike_counts.bike_station_flows(kept_lines(classify_bike_lines(bike_lines(spark, sf_dir))))


def bike_rider_type_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kept trips per start month and rider type (member or casual)."""
    return bike_counts.bike_rider_type_monthly(kept_lines(classify_bike_lines(bike_lines(spark, sf_dir))))


def bike_station_registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The station list of both layouts, stored as a table and read back."""
    root = scratch_path(spark, "bike_stations")
    write_once(stations.station_uses(kept_lines(classify_bike_lines(bike_lines(spark, sf_dir)))), f"{root}/uses")
    write_once(stations.station_registry(spark.read.parquet(f"{root}/uses")), f"{root}/stations")
    return spark.read.parquet(f"{root}/stations")


def bike_station_shortfall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bikes that each station runs short of, per date."""
    return stations.station_shortfall(kept_lines(classify_bike_lines(bike_lines(spark, sf_dir))))


def bike_trip_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store every line typed, trips apart from quarantined lines, and return the trips."""
    typed = bike_trips.typed_bike_lines(bike_lines(spark, sf_dir))
    path = scratch_path(spark, "bike_trip_table")
    with output_folder(spark, path) as staged:
        typed.withColumn("value", F.when(F.col("outcome") != "kept", F.col("value"))) \
            .write.partitionBy("outcome").parquet(staged)
    return spark.read.schema(typed.schema).parquet(path).where("outcome = 'kept'") \
        .select(*bike_trips.TRIP_COLUMNS, "source_file")


def bike_relocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every move of a bike between stations without a rider."""
    return bike_trips.relocations(
        bike_trips.typed_bike_lines(bike_lines(spark, sf_dir)).where("outcome = 'kept'"))


def travel_day_deviation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips of each date by both modes against the usual number for its weekday."""
    hail = read_hail_trips(spark, table_path(sf_dir, "hail_trips"))
    return travel_days.travel_day_deviation(hail, kept_trips(spark, sf_dir))


# The same results as DuckDB SQL for the tests (over the bike_lines view): each count's rows.
BIKE_COUNT_RUN_SQL = f"""WITH c AS ({BIKE_CLASSIFIED_SQL}), k AS (SELECT * FROM c WHERE reason IS NULL)
SELECT 'total' AS report, CAST(1 AS BIGINT) AS rows
UNION ALL SELECT 'year', count(DISTINCT substr(start_text, 1, 4)) FROM k
UNION ALL SELECT 'month', count(DISTINCT substr(start_text, 6, 2)) FROM k
UNION ALL SELECT 'year_month', count(DISTINCT substr(start_text, 1, 7)) FROM k
UNION ALL SELECT 'hour', count(DISTINCT substr(start_text, 12, 2)) FROM k"""
