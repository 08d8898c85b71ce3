"""All ride-hailing reports kept up to date as monthly files land.

Each landed file is summed up once into its part of the trip cube, a few thousand
rows, and that part is delivered to a stored table. The reports roll up from the
parts of all files, so no earlier trip is read again, late rows revise the months
they belong to, and a file that is sent again replaces its part in every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.operators import duration, volume
from tripcraft.operators.cube import CUBE_KEYS, trip_cube
from tripcraft.operators.enrich import enrich_trips
from tripcraft.plans.jobs import ALL_REPORTS, write_all
from tripcraft.sinks import deliver, delivered, output_folder, write_report_csv


def land_trips(trips: DataFrame, cube_root: str, files: tuple[str, ...] = ()) -> int:
    """Add the raw trips of one or more landed files to the stored cube, or replace their earlier version.

    ``files`` names files that have landed even if they hold no trip.
    """
    part = trip_cube(enrich_trips(trips), ("landed_file", *CUBE_KEYS)).coalesce(1)
    return deliver(part, cube_root, files, partition_by=())


def monthly_figures(cube: DataFrame) -> DataFrame:
    """Both monthly reports side by side."""
    trips = volume.volume_monthly(cube).withColumnRenamed("mom_pct", "volume_pct")
    minutes = duration.duration_monthly(cube).select(
        F.col("year").alias("y"), F.col("month").alias("m"), "avg_minutes", "max_hours",
        F.col("mom_pct").alias("duration_pct"))
    return trips.join(minutes, F.col("year").eqNullSafe(F.col("y")) & F.col("month").eqNullSafe(F.col("m"))) \
        .drop("y", "m")


def refresh_reports(spark: SparkSession, cube_root: str, out_root: str, replace: bool = False) -> None:
    """Write all nineteen reports as CSV under ``out_root``, from the stored cube of all landed files."""
    cube = delivered(spark, cube_root).cache()
    try:
        with output_folder(spark, out_root, replace) as root:
            write_all(root, {name: report(cube) for name, report in ALL_REPORTS.items()}, write_report_csv)
            monthly_figures(cube).coalesce(1).write.parquet(f"{root}/monthly_figures")
    finally:
        cube.unpersist()
