"""Files that are sent again, and reports that follow landed files."""

import glob

import pytest
from pyspark.sql import functions as F

from tripcraft.operators.cube import trip_cube
from tripcraft.operators.enrich import enrich_trips
from tripcraft.plans.jobs import ALL_REPORTS
from tripcraft.plans.refresh import land_trips, monthly_figures, refresh_reports
from tripcraft.schemas import HAIL_TRIPS_SCHEMA
from tripcraft.sinks import deliver, delivered, deliveries

SCHEMA = "landed_file string, year int, month int, x int"


def rows_of(spark, root):
    return sorted(map(tuple, delivered(spark, root).collect()), key=str)


@pytest.fixture()
def table(spark, scratch_dir):
    """A table with two files, one row of each under the other's month, and rows without a file name."""
    rows = [("a", 2021, 1, 1), ("a", 2021, 2, 2), ("b", 2021, 2, 3), ("b", 2021, 1, 4), ("b", None, None, 5),
            (None, 2021, 1, 6), (None, 2021, 1, 6)]
    deliver(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/t")
    assert rows_of(spark, f"{scratch_dir}/t") == sorted(rows, key=str)
    return f"{scratch_dir}/t", rows


def test_a_file_sent_again_replaces_its_rows_in_every_month(spark, table):
    root, rows = table
    again = spark.createDataFrame([("b", 2021, 3, 7)], SCHEMA)
    others = [r for r in rows if r[0] != "b"]
    for _ in range(2):
        deliver(again, root)
        assert rows_of(spark, root) == sorted([*others, ("b", 2021, 3, 7)], key=str)
    deliver(again.where("false"), root, files=["b", None])
    assert rows_of(spark, root) == [r for r in rows if r[0] == "a"]


def test_a_replacement_that_stops_half_way_leaves_the_old_rows(spark, table, monkeypatch):
    root, rows = table
    broken = spark.range(40, numPartitions=4).select(
        F.lit("a").alias("landed_file"), F.lit(2021).alias("year"), F.lit(1).alias("month"),
        F.when(F.col("id") < 30, F.col("id")).otherwise(F.raise_error(F.lit("a broken row"))).cast("int").alias("x"))
    with pytest.raises(Exception, match="a broken row"):
        deliver(broken, root)
    assert rows_of(spark, root) == sorted(rows, key=str)

    def stopped(*_):
        raise RuntimeError("stopped before the switch")
    monkeypatch.setattr(deliveries, "_publish", stopped)
    with pytest.raises(RuntimeError):
        deliver(spark.createDataFrame([("a", 2021, 1, 9)], SCHEMA), root)
    assert len(glob.glob(f"{root}/rows/year=2021/month=1/delivery=*")) == 4
    assert rows_of(spark, root) == sorted(rows, key=str)


def test_two_jobs_at_once_and_other_columns_are_refused(spark, table):
    root, _ = table
    with pytest.raises(FileExistsError):
        deliveries._publish(spark, root, 1, {})
    with pytest.raises(ValueError, match="other columns"):
        deliver(spark.createDataFrame([("a", 2021, 1)], "landed_file string, year int, month int"), root)
    with pytest.raises(FileNotFoundError):
        delivered(spark, f"{root}/none")


def trips(spark, rows):
    """Made-up trips: file, company licence, pickup and minutes."""
    frame = spark.createDataFrame(rows, "landed_file string, licence string, pickup string, minutes int")
    start = F.col("pickup").cast("timestamp_ntz")
    known = {"landed_file": F.col("landed_file"), "hvfhs_license_num": F.col("licence"), "pickup_datetime": start,
             "dropoff_datetime": start + F.make_dt_interval(mins=F.col("minutes"))}
    return frame.select(*[known.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in HAIL_TRIPS_SCHEMA])


def test_reports_follow_each_landed_file(spark, scratch_dir):
    first = [("f1", "HV0003", "2021-01-05 08:00:00", 10), ("f1", "HV0005", "2021-01-06 09:00:00", 20)] * 30
    # The second file also brings late rows of January and one without pickup.
    second = [("f2", "HV0003", "2021-02-05 08:00:00", 30)] * 90 + [("f2", "HV0003", "2021-01-31 23:00:00", 200)] * 60 \
        + [("f2", None, None, 5)]
    resent = [("f1", "HV0003", "2021-01-05 08:00:00", 12)] * 30
    cube, landed = f"{scratch_dir}/cube", {}
    for step, rows in enumerate((first, second, second, resent)):
        landed[rows[0][0]] = rows
        land_trips(trips(spark, rows), cube)
        refresh_reports(spark, cube, f"{scratch_dir}/reports-{step}")
        whole = trip_cube(enrich_trips(trips(spark, sum(landed.values(), []))))
        stored = delivered(spark, cube)
        for name, report in ALL_REPORTS.items():
            expected = report(whole).collect()
            assert sorted(report(stored).collect(), key=str) == sorted(expected, key=str), (step, name)
            (part,) = glob.glob(f"{scratch_dir}/reports-{step}/{name}/part-*.csv")
            assert len(open(part).read().splitlines()) == len(expected) + 1
    figures = {(r.year, r.month): tuple(r)[2:] for r in monthly_figures(delivered(spark, cube)).collect()}
    # January: 30 trips of 12 minutes and 60 of 200; February: 90 of 30.
    assert figures[2021, 1] == (90, 3, None, (30 * 12 + 60 * 200) / 90, 3.0, None)
    assert figures[2021, 2][:5] == (90, 3, 0.0, 30.0, 1.0)
    assert figures[None, None] == (0, 0, None, None, None, None)
