"""Batch jobs that write their results: the report runs and the bike-share jobs.

The ride-hailing jobs read the trip files once into the trip cube, write it
as a table in the shared checkpoint folder (cutting the lineage to the trip
files), and roll every report up from it, so nineteen reports cost one scan
of the trips. Report writes are small, independent jobs and run concurrently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.operators import duration, profiles, volume
from tripcraft.operators.bike_clean import COORDINATES, classify_bike_lines, clean_text, kept_lines
from tripcraft.operators.cube import trip_cube
from tripcraft.operators.enrich import enrich_trips
from tripcraft.session import scratch_path
from tripcraft.sinks import output_folder, write_bike_clean_text, write_counts_tsv, write_report_csv
from tripcraft.sources import read_bike_clean_text, read_hail_trips

Report = Callable[[DataFrame], DataFrame]

# Output name -> report, in the order the profiling job writes them.
PROFILE_REPORTS: dict[str, Report] = {
    "count_company_yearly": profiles.trips_by_year_company,
    "count_yearly": profiles.trips_by_year,
    "count_monthly": profiles.trips_by_month,
    "count_hourly": profiles.trips_by_hour,
    "count_hour_range": profiles.trips_by_hour_band,
    "yy_mm_growth": profiles.trips_by_year_month,
    "count_shared": profiles.trips_by_shared_flag,
    "count_weekly": profiles.trips_by_weekday,
    "count_yy_weekly": profiles.trips_by_year_weekday,
}
VOLUME_REPORTS: dict[str, Report] = {
    "yy_mm_cmp_records": volume.volume_monthly_company,
    "yy_cmp_records": volume.volume_yearly_company,
    "yy_mm_records": volume.volume_monthly,
    "yy_records": volume.volume_yearly,
    "yy_ww_records": volume.volume_weekday,
    "yy_hh_records": volume.volume_hour_band,
}
DURATION_REPORTS: dict[str, Report] = {
    "yy_mm_cmp_duration": duration.duration_monthly_company,
    "yy_cmp_duration": duration.duration_yearly_company,
    "yy_mm_duration": duration.duration_monthly,
    "yy_duration": duration.duration_yearly,
}
ALL_REPORTS: dict[str, Report] = {**PROFILE_REPORTS, **VOLUME_REPORTS, **DURATION_REPORTS}

RUN_SCHEMA = "report string, rows bigint"


# Small report jobs run concurrently; each is a few tasks over the cube.
PUBLISH_THREADS = 8


def drop_scratch_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Release a scratch table this run wrote under the checkpoint folder."""
    df.unpersist()
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def materialized_cube(spark: SparkSession, trips: DataFrame) -> tuple[DataFrame, str]:
    """The trip cube written once as a table in the shared checkpoint folder, read back, and its path.

    Writing the table computes the cube exactly once and cuts the lineage to
    the trip files, so every report afterwards reads a few kilobytes instead
    of rescanning the trips, and a lost executor costs a re-read of the
    table, not of the trips.
    """
    path = scratch_path(spark, "trip_cube")
    trip_cube(trips).write.parquet(path)
    # The cube holds one row per calendar hour, weekday, company and flag, so
    # its size does not grow with the trips; keeping it in memory is safe.
    return spark.read.parquet(path).cache(), path


def write_all(root: str, frames: Mapping[str, DataFrame], write: Callable[[DataFrame, str], None]) -> None:
    """Write each frame to ``root/<name>`` concurrently (Spark runs their jobs side by side)."""
    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        for future in [pool.submit(write, df, f"{root}/{name}") for name, df in frames.items()]:
            future.result()


def written_rows(spark: SparkSession, root: str, names: list[str], header: bool) -> DataFrame:
    """Rows in each published part ``root/<name>``, read back from the written files.

    One job over the small written files: lines per part, less the header line.
    """
    lines = (spark.read.text([f"{root}/{name}" for name in names])
             .select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2).alias("report")))
    counted = lines.groupBy("report").agg((F.count(F.lit(1)) - (1 if header else 0)).alias("rows"))
    order = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "report string, i int")
    return (order.join(counted, "report", "left").orderBy("i")
            .select("report", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def print_dataset_shape(trips: DataFrame, cube: DataFrame) -> None:
    shape = profiles.dataset_shape(cube, n_columns=len(trips.columns)).first()
    print(f"rows: {shape['n_rows']}, columns: {shape['n_columns']}")
    trips.printSchema()


def run_hail_reports(spark: SparkSession, trips_path: str, out_root: str,
                     reports: Mapping[str, Report], replace: bool = False,
                     show_shape: bool = False) -> DataFrame:
    """Write each report as one CSV with a header under ``out_root/<name>``.

    Returns one row per report with its row count.
    """
    with output_folder(spark, out_root, replace) as root:
        trips = enrich_trips(read_hail_trips(spark, trips_path))
        cube, cube_path = materialized_cube(spark, trips)
        try:
            if show_shape:
                print_dataset_shape(trips, cube)
            write_all(root, {name: report(cube) for name, report in reports.items()}, write_report_csv)
        finally:
            drop_scratch_table(spark, cube, cube_path)
    return written_rows(spark, out_root, list(reports), header=True)


# Label of the single line of the total count.
TOTAL_LABEL = "Total number of records: "


BIKE_TEXTS = ("start_text", "end_text", *(f"{c}_text" for c in COORDINATES))
# Every cleaned line as stored by the cleaning job.
STORED_LINES_SCHEMA = ", ".join([
    "value string, source_file string, reason string", *(f"{c} string" for c in BIKE_TEXTS),
    "started_at timestamp_ntz, ended_at timestamp_ntz", *(f"{c} double" for c in COORDINATES), "outcome string"])


def stored_bike_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines with their outcome, as ``run_bike_clean`` stored them under ``root``."""
    return spark.read.schema(STORED_LINES_SCHEMA).parquet(f"{root}/lines")


def run_bike_clean(spark: SparkSession, lines: DataFrame, out_root: str, replace: bool = False,
                   strict: bool = False, single_file: bool = True) -> DataFrame:
    """Clean bike lines and write the results under ``out_root``.

    * ``lines`` -- every line once, with its outcome ('kept' or the reason),
      as Parquet partitioned by outcome (the one pass over the input);
    * ``clean_text`` -- kept lines as text, sorted (one file unless
      ``single_file`` is False);
    * ``rejected`` -- the quarantine: rejected lines with their reason.

    Returns kept and rejected line counts per outcome. ``strict`` fails the
    job at the first rejected line.
    """
    classified = classify_bike_lines(lines)
    if strict:
        classified = kept_lines(classified, strict=True)
    stored = classified.select(
        "value", "source_file", "reason", *BIKE_TEXTS, "started_at", "ended_at", *COORDINATES,
        F.coalesce(F.col("reason"), F.lit("kept")).alias("outcome"))
    with output_folder(spark, out_root, replace) as root:
        stored.write.partitionBy("outcome").parquet(f"{root}/lines")
        landed = stored_bike_lines(spark, root)
        kept = landed.where(F.col("outcome") == "kept")
        write_bike_clean_text(kept.select(clean_text(kept).alias("value")), f"{root}/clean_text",
                              single_file=single_file)
        landed.where(F.col("outcome") != "kept").select("value", "source_file", "reason") \
            .write.parquet(f"{root}/rejected")
    return stored_bike_lines(spark, out_root).groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def bike_start_summary(clean: DataFrame) -> DataFrame:
    """Trips per start year-month and hour of cleaned text read back: at most months x 24 rows."""
    start = F.col("started_at")
    return clean.groupBy(F.substring(start, 1, 7).alias("ym"), F.substring(start, 12, 2).alias("hh")).agg(
        F.count(F.lit(1)).alias("n"))


def bike_count_reports(summary: DataFrame) -> dict[str, DataFrame]:
    """The five counts, rolled up from :func:`bike_start_summary`."""
    keys = {"year": F.substring("ym", 1, 4), "month": F.substring("ym", 6, 2), "year_month": F.col("ym"),
            "hour": F.col("hh")}
    counts = {"total": summary.agg(F.lit(TOTAL_LABEL).alias("key"),
                                   F.coalesce(F.sum("n"), F.lit(0)).alias("trips"))}
    for name, key in keys.items():
        counts[name] = summary.groupBy(key.alias(name)).agg(F.sum("n").alias("trips")).orderBy(name)
    return counts


def run_bike_counts(spark: SparkSession, clean_text_path: str, out_root: str,
                    replace: bool = False) -> DataFrame:
    """Read cleaned bike text back and write five key-tab-count files sorted by key."""
    summary = bike_start_summary(read_bike_clean_text(spark, clean_text_path)).cache()
    frames = bike_count_reports(summary)
    try:
        with output_folder(spark, out_root, replace) as root:
            write_all(root, frames, write_counts_tsv)
    finally:
        summary.unpersist()
    return written_rows(spark, out_root, list(frames), header=False)
