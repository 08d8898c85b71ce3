"""Round trips through the file sinks and the restart-safe output folder."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripcraft.plans import hail
from tripcraft.plans.jobs import run_bike_clean, run_bike_counts
from tripcraft.sinks import (
    output_folder,
    write_bike_clean_text,
    write_counts_tsv,
    write_report_csv,
    write_trips_parquet,
)


def test_report_csv_one_file_with_header_and_refuses_rewrite(spark, scratch_dir):
    df = spark.createDataFrame([(2019, 3), (2020, 5)], "year int, trips long").orderBy("year")
    path = f"{scratch_dir}/report"
    write_report_csv(df, path)
    parts = glob.glob(f"{path}/part-*.csv")
    assert len(parts) == 1
    assert open(parts[0]).read().splitlines() == ["year,trips", "2019,3", "2020,5"]
    with pytest.raises(Exception):
        write_report_csv(df, path)
    write_report_csv(df, path, replace=True)


def test_counts_tsv_sorted_without_header(spark, scratch_dir):
    df = spark.createDataFrame([("08", 2), ("02", 1)], "hour string, trips long").orderBy("hour")
    write_counts_tsv(df, f"{scratch_dir}/hour")
    (part,) = glob.glob(f"{scratch_dir}/hour/part-*")
    assert open(part).read() == "02\t1\n08\t2\n"


def test_partitioned_write_caps_rows_per_file(spark, data_root, scratch_dir):
    trips = hail.hail_trip_enrichment(spark, f"{data_root}/sf0.001")
    path = f"{scratch_dir}/trips"
    write_trips_parquet(trips, path, max_rows=7)
    files = glob.glob(f"{path}/**/*.parquet", recursive=True)
    assert files and max(pq.read_metadata(f).num_rows for f in files) <= 7
    assert spark.read.parquet(path).count() == trips.count()
    with pytest.raises(Exception):
        write_trips_parquet(trips, path, max_rows=7)
    # Replacing one month leaves every other partition as it was.
    one = trips.where((F.col("year") == 2019) & (F.col("month") == 3))
    write_trips_parquet(one, path, max_rows=7, replace=True)
    assert spark.read.parquet(path).count() == trips.count()


def test_partitioned_write_query_counts_every_row(spark, data_root):
    folder = f"{data_root}/odd"
    result = hail.hail_trips_partitioned_write(spark, folder)
    assert result.agg(F.sum("trips")).first()[0] == hail.hail_raw(spark, folder).count()


def _parts(root):
    return sorted(os.listdir(root))


def test_a_failed_run_leaves_nothing_and_can_be_repeated(spark, scratch_dir):
    root = f"{scratch_dir}/job"
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(RuntimeError):
        with output_folder(spark, root) as path:
            write_report_csv(df, f"{path}/a")
            raise RuntimeError("simulated failure of the second report")
    assert os.listdir(scratch_dir) == []
    with output_folder(spark, root) as path:
        write_report_csv(df, f"{path}/b")
    assert [x for x in _parts(root) if x[0] not in "._"] == ["b"] and "_SUCCESS" in _parts(root)


def test_an_existing_folder_is_refused_and_replaced_only_when_done(spark, scratch_dir):
    root = f"{scratch_dir}/job"
    os.makedirs(f"{root}/old_report")
    with pytest.raises(FileExistsError):
        with output_folder(spark, root):
            pass
    with pytest.raises(RuntimeError):
        with output_folder(spark, root, replace=True):
            raise RuntimeError("simulated failure of a replacement")
    assert _parts(root) == ["old_report"]
    with output_folder(spark, root, replace=True) as path:
        write_report_csv(spark.createDataFrame([(1,)], "x int"), f"{path}/new_report")
    assert "old_report" not in _parts(root) and "new_report" in _parts(root)
    (kept,) = glob.glob(f"{scratch_dir}/_job-replaced-*")
    assert _parts(kept) == ["old_report"]


def test_jobs_on_empty_tables(spark, scratch_dir):
    lines = spark.createDataFrame([], "value string, source_file string")
    assert run_bike_clean(spark, lines, f"{scratch_dir}/clean").count() == 0
    counts = run_bike_counts(spark, f"{scratch_dir}/clean/clean_text", f"{scratch_dir}/counts").collect()
    assert {r.report: r.rows for r in counts} == {"total": 1, "year": 0, "month": 0, "year_month": 0, "hour": 0}
    trips = spark.createDataFrame([], "x long, year int, month int")
    assert hail.stored_by_month(spark, trips, f"{scratch_dir}/trips").count() == 0


def test_clean_text_is_sorted_over_many_ranges(spark, scratch_dir):
    text = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("value")).repartition(16)
    write_bike_clean_text(text, f"{scratch_dir}/text")
    (part,) = glob.glob(f"{scratch_dir}/text/part-*")
    lines = open(part).read().splitlines()
    assert len(lines) == 20_000 and lines == sorted(lines)


def test_report_run_writes_nineteen_reports(spark, data_root, scratch_dir):
    from tripcraft.plans.jobs import ALL_REPORTS, run_hail_reports
    root = f"{scratch_dir}/reports"
    rows = {r.report: r.rows for r in run_hail_reports(
        spark, f"{data_root}/sf0.001/hail_trips.parquet", root, ALL_REPORTS).collect()}
    assert len(rows) == 19
    for name, n in rows.items():
        (part,) = glob.glob(f"{root}/{name}/part-*.csv")
        assert len(open(part).read().splitlines()) == n + 1
    # The volume report file keeps the ascending year-month order.
    (part,) = glob.glob(f"{root}/yy_mm_records/part-*.csv")
    keys = [tuple(line.split(",")[:2]) for line in open(part).read().splitlines()[1:]]
    parsed = [(int(y) if y else -1, int(m) if m else -1) for y, m in keys]
    assert parsed == sorted(parsed)


def test_reports_read_the_cube_not_the_trips(spark, data_root):
    from tripcraft.operators.enrich import enrich_trips
    from tripcraft.plans.jobs import ALL_REPORTS, materialized_cube
    from tripcraft.sources import read_hail_trips
    trips_path = f"{data_root}/sf0.001/hail_trips.parquet"
    cube, _ = materialized_cube(spark, enrich_trips(read_hail_trips(spark, trips_path)))
    for name, report in ALL_REPORTS.items():
        plan = report(cube)._jdf.queryExecution().executedPlan().toString()
        assert "hail_trips.parquet" not in plan, name
        assert "InMemoryTableScan" in plan or "trip_cube" in plan, name
