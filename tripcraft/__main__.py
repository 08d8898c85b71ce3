"""Command line: run one of the batch jobs.

    python -m tripcraft reports --trips hdfs:///trips --out hdfs:///reports/run1
    python -m tripcraft bike-clean --lines '/data/bike/*.csv' --csv --out /data/bike_clean [--single-file]
    python -m tripcraft bike-counts --clean-text /data/bike_clean/clean_text --out /data/bike_counts
    python -m tripcraft partitioned-write --trips /data/trips --out /data/trips_by_month --max-rows 500000
    python -m tripcraft deliver --trips /landing/2022-06.parquet --table /data/trip_table
    python -m tripcraft refresh --trips /landing/2022-06.parquet --table /data/trip_cube --out /data/reports/2022-06
    python -m tripcraft coverage --trips /data/trips --first 2019-02 --last 2022-06
    python -m tripcraft validate --trips /data/trips
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame

from tripcraft.operators.enrich import enrich_trips
from tripcraft.operators.quality import file_validation, landed_file_problems, month_coverage
from tripcraft.plans.jobs import (
    ALL_REPORTS,
    DURATION_REPORTS,
    PROFILE_REPORTS,
    VOLUME_REPORTS,
    run_bike_clean,
    run_bike_counts,
    run_hail_reports,
)
from tripcraft.plans.refresh import land_trips, refresh_reports
from tripcraft.session import build_session
from tripcraft.sinks import deliver, output_folder, write_trips_parquet
from tripcraft.sources import read_bike_lines, read_hail_trips

REPORT_SETS = {"profiling": PROFILE_REPORTS, "volume": VOLUME_REPORTS, "duration": DURATION_REPORTS,
               "reports": ALL_REPORTS}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripcraft", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=[*REPORT_SETS, "bike-clean", "bike-counts", "partitioned-write",
                                        "deliver", "refresh", "coverage", "validate"])
    parser.add_argument("--trips", help="file or folder of monthly trip Parquet files")
    parser.add_argument("--lines", help="bike-share lines: a Parquet table, or CSV files with --csv")
    parser.add_argument("--csv", action="store_true", help="read --lines as raw CSV text files")
    parser.add_argument("--clean-text", help="cleaned bike text written by bike-clean")
    parser.add_argument("--table", help="stored table that landed files are added to (deliver, refresh)")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--replace", action="store_true", help="replace a finished output folder")
    parser.add_argument("--strict", action="store_true", help="fail on the first rejected bike line")
    parser.add_argument("--single-file", action="store_true",
                        help="write the sorted clean bike text as one file (one writing task)")
    parser.add_argument("--max-rows", type=int, default=1_000_000, help="largest number of rows per written trip file")
    parser.add_argument("--first", default="2019-02")
    parser.add_argument("--last", default="2022-06")
    args = parser.parse_args(argv)
    spark = build_session("tripcraft-" + args.job)
    if args.job in REPORT_SETS:
        run_hail_reports(spark, args.trips, args.out, REPORT_SETS[args.job], replace=args.replace,
                         show_shape=args.job in ("profiling", "reports")).show(truncate=False)
    elif args.job == "bike-clean":
        lines = read_bike_lines(spark, args.lines, parquet=not args.csv)
        run_bike_clean(spark, lines, args.out, replace=args.replace, strict=args.strict,
                       single_file=args.single_file).show()
    elif args.job == "bike-counts":
        run_bike_counts(spark, args.clean_text, args.out, replace=args.replace).show()
    elif args.job == "partitioned-write":
        with output_folder(spark, args.out, args.replace) as folder:
            write_trips_parquet(enrich_trips(read_hail_trips(spark, args.trips)), folder, max_rows=args.max_rows)
    elif args.job == "deliver":
        deliver(enrich_trips(read_hail_trips(spark, args.trips)), args.table, max_rows=args.max_rows)
    elif args.job == "refresh":
        land_trips(read_hail_trips(spark, args.trips), args.table)
        refresh_reports(spark, args.table, args.out, replace=args.replace)
    elif args.job == "validate":
        _print_all(landed_file_problems(spark, args.trips))
        _print_all(file_validation(read_hail_trips(spark, args.trips)).orderBy("landed_file"))
    else:
        _print_all(month_coverage(spark, read_hail_trips(spark, args.trips), args.first, args.last))


def _print_all(report: DataFrame) -> None:
    """Print every row of a report with a row per file or month."""
    report.cache()
    report.show(max(1, report.count()), truncate=False)
    report.unpersist()


if __name__ == "__main__":
    main()
