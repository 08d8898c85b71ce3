"""Laws that tie the reports together, checked on the odd tables (nulls, repeats)."""

import glob

import pytest
from pyspark.sql import functions as F

from tripcraft.plans import bike, hail
from tripcraft.plans.jobs import run_bike_clean, run_bike_counts


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def _total(df, column="trips"):
    return df.agg(F.sum(column)).first()[0]


def test_every_row_profiles_sum_to_row_count(spark, folder):
    n = hail.hail_raw(spark, folder).count()
    for query in (hail.trips_by_hour, hail.trips_by_hour_band, hail.trips_by_year_month,
                  hail.trips_by_shared_flag):
        assert _total(query(spark, folder)) == n
    assert hail.hail_dataset_shape(spark, folder).first().n_rows == n


def test_hour_profiles_agree(spark, folder):
    totals = {_total(q(spark, folder)) for q in (hail.trips_by_year, hail.trips_by_month, hail.trips_by_weekday,
                                                  hail.trips_by_year_weekday, hail.trips_by_year_company)}
    with_pickup = hail.hail_raw(spark, folder).where(F.col("pickup_datetime").isNotNull()).count()
    assert totals == {with_pickup}


def test_volume_rolls_up(spark, folder):
    monthly_company = hail.volume_monthly_company(spark, folder)
    yearly_company = {(r.year, r.company): r.trips for r in hail.volume_yearly_company(spark, folder).collect()}
    rolled = {(r.year, r.company): r.t for r in
              monthly_company.groupBy("year", "company").agg(F.sum("trips").alias("t")).collect()}
    assert rolled == yearly_company
    monthly = {(r.year, r.month): r.trips for r in hail.volume_monthly(spark, folder).collect()}
    rolled = {(r.year, r.month): r.t for r in
              monthly_company.groupBy("year", "month").agg(F.sum("trips").alias("t")).collect()}
    assert rolled == monthly
    yearly = {r.year: r.trips for r in hail.volume_yearly(spark, folder).collect()}
    assert {y: sum(t for (yy, _), t in monthly.items() if yy == y) for y in yearly} == yearly
    duration = {(r.year, r.month): r.trips for r in hail.duration_monthly(spark, folder).collect()}
    assert duration == monthly


def test_bike_lines_are_kept_or_rejected(spark, folder):
    lines = bike.bike_lines(spark, folder).count()
    kept = bike.bike_clean_trips(spark, folder).count()
    rejected = bike.bike_rejected_lines(spark, folder).count()
    assert kept + rejected == lines


def test_bike_counts_sum_to_total(spark, folder):
    total = bike.bike_total(spark, folder).first().trips
    for query in (bike.bike_by_year, bike.bike_by_month, bike.bike_by_year_month, bike.bike_by_hour):
        assert _total(query(spark, folder)) == total


def test_count_job_files_match_queries(spark, folder, scratch_dir):
    outcomes = run_bike_clean(spark, bike.bike_lines(spark, folder), f"{scratch_dir}/clean")
    by_outcome = {r.outcome: r.lines for r in outcomes.collect()}
    assert by_outcome["kept"] == bike.bike_total(spark, folder).first().trips
    (text,) = glob.glob(f"{scratch_dir}/clean/clean_text/part-*")
    lines = open(text, encoding="utf-8").read().split("\n")[:-1]
    assert lines == sorted(lines, key=lambda s: s.encode("utf-8")) and all(s.endswith("\t") for s in lines)
    run_bike_counts(spark, f"{scratch_dir}/clean/clean_text", f"{scratch_dir}/counts").collect()
    expected = {"year": bike.bike_by_year, "month": bike.bike_by_month, "year_month": bike.bike_by_year_month,
                "hour": bike.bike_by_hour}
    for name, query in expected.items():
        (part,) = glob.glob(f"{scratch_dir}/counts/{name}/part-*")
        written = [tuple(line.split("\t")) for line in open(part).read().splitlines()]
        assert written == [(r[0], str(r[1])) for r in query(spark, folder).collect()]
    (part,) = glob.glob(f"{scratch_dir}/counts/total/part-*")
    assert open(part).read() == f"Total number of records: \t{by_outcome['kept']}\n"


def test_strict_cleaning_job_fails_on_a_rejected_line(spark, folder, scratch_dir):
    with pytest.raises(Exception, match="rejected bike line"):
        run_bike_clean(spark, bike.bike_lines(spark, folder), f"{scratch_dir}/strict", strict=True)
