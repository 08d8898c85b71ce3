"""Hand-built edge cases with hand-derived results.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripcraft.functions import pct_change
from tripcraft.operators import duration, profiles
from tripcraft.operators.bike_clean import classify_bike_lines, clean_bike_trips
from tripcraft.operators.bike_counts import bike_by_hour, bike_by_month, bike_by_year, bike_by_year_month, bike_total
from tripcraft.operators.cube import trip_cube
from tripcraft.operators.enrich import enrich_trips
from tripcraft.schemas import HAIL_TRIPS_SCHEMA

T = dt.datetime

# licence, pickup, dropoff, base fare, tips -> minutes, weekday, hour, band, company, total fee
TRIPS = [
    ("HV0003", T(2019, 2, 1, 0, 0, 0), T(2019, 2, 1, 0, 10, 59), 12.0, 1.5, 10, 6, 0, "0-3", "Uber", 13.5),
    ("HV0005", T(2020, 2, 29, 2, 59, 59), T(2020, 2, 29, 3, 0, 58), None, None, 0, 7, 2, "0-3", "Lyft", 0.0),
    ("HV0004", T(2020, 3, 1, 3, 0, 0), T(2020, 3, 1, 2, 59, 30), -5.0, None, -1, 1, 3, "3-6", "Others", -5.0),
    (None, T(2021, 12, 31, 23, 0, 0), T(2022, 1, 1, 1, 30, 0), 40.0, None, 150, 6, 23, "21-24", "Others", 40.0),
    ("HV0003", T(2022, 6, 30, 20, 59, 59), None, 8.0, None, None, 5, 20, "18-21", "Uber", 8.0),
    ("HV0003", None, T(2022, 1, 1, 0, 0, 0), None, 2.0, None, None, None, "21-24", "Uber", 2.0),
    ("hv0003", T(2021, 3, 14, 2, 30, 0), T(2021, 3, 14, 3, 50, 0), 9.0, None, 80, 1, 2, "0-3", "Others", 9.0),
    ("HV0005", T(2023, 1, 1, 12, 0, 0, 900000), T(2023, 1, 1, 12, 1, 0, 100000), 7.0, None, 1, 1, 12, "12-15",
     "Lyft", 7.0),
]


def _raw(spark):
    rows = []
    for lic, pickup, dropoff, fare, tips, *_ in TRIPS:
        row = {f.name: None for f in HAIL_TRIPS_SCHEMA.fields}
        row.update(hvfhs_license_num=lic, pickup_datetime=pickup, dropoff_datetime=dropoff,
                   base_passenger_fare=fare, tips=tips, trip_miles=1.0, trip_time=60,
                   landed_file="rideshare_trips_2019-02.parquet", dispatching_base_num="B00001",
                   PULocationID=1, DOLocationID=2)
        rows.append(tuple(row[f.name] for f in HAIL_TRIPS_SCHEMA.fields))
    return spark.createDataFrame(rows, HAIL_TRIPS_SCHEMA)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_enrichment_rows(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        out = enrich_trips(_raw(spark)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(out) == len(TRIPS)
    for row, expected in zip(out, TRIPS):
        want = expected[5:]
        got = (row.trip_minutes, row.weekday, row.hour, row.hour_band, row.company, row.total_fee)
        assert got == want


def test_yearly_count_and_duration(spark):
    cube = trip_cube(enrich_trips(_raw(spark)))
    years = {r.year: r.trips for r in profiles.trips_by_year(cube).collect()}
    assert years == {None: 0, 2019: 1, 2020: 2, 2021: 2, 2022: 1, 2023: 1}
    got = [tuple(r) for r in duration.duration_yearly(cube).collect()]
    assert got == [
        (None, 0, None, None, None),
        (2019, 1, 10.0, 0.0, None),
        (2020, 2, -0.5, 0.0, -105.0),
        (2021, 2, 115.0, 3.0, -23100.0),
        (2022, 0, None, None, 0.0),
        (2023, 1, 1.0, 0.0, None),
    ]


def test_pct_change_edges(spark):
    rows = [(1, 100), (2, 150), (4, 75), (5, 0), (6, 10), (7, None), (8, 20)]
    df = spark.createDataFrame(rows, "period int, value long")
    got = [r.pct for r in df.withColumn("pct", pct_change("value", ["period"])).orderBy("period").collect()]
    assert got == [None, 50.0, -50.0, -100.0, None, 0.0, None]


# Made-up bike-share lines and the reason each is rejected (None: kept).
LINES = [
    ("A,c,2021-06-01 08:00:00,2021-06-01 08:10:00,S,1,E,2,40.70,-73.9,40.8,-73.8,m", None),
    ("A,c,2021-06-01 08:00:00,2021-06-01 08:10:00,S,1,E,2,40.70,-73.9,40.8,-73.8,m", None),
    ('-1,"2019-12-31 23:55:00.1230","2020-01-01 00:05:00.9870",1,S,40.7,-73.9,2,E,40.8,-73.8,9,m,1990,1', None),
    ("B,c,2021-07-04 17:00:00,2021-07-04 17:00:01,S,1,,,40.7,-73.9,,,m", None),
    ("C,c,2021-03-14 02:30:00,2021-03-14 03:10:00.500,S,1,E,2,40.7,-73.9,40.8,-73.8,m", None),
    ("ride_id,b,c,d,e,f,g,h,i,j,k,l,m", "header"),
    ('"tripduration",b,c,d,e,f,g,h,i,j,k,l,m,n,o', "header"),
    ("pride1,c,2021-06-01 08:00:00,2021-06-01 08:10:00,S,1,E,2,40.7,-73.9,40.8,-73.8,m", "header"),
    ("D,c,2021-06-01 08:00:00,2021-06-01 07:59:00,S,1,E,2,40.7,-73.9,40.8,-73.8,m", "non_positive"),
    ('1,"2019-05-01 10:00:00.1000","2019-05-01 10:00:00.9000",1,S,40.7,-73.9,2,E,40.8,-73.8,9,m,1990,1',
     "non_positive"),
    ('E,c,2021-06-01 08:00:00,2021-06-01 08:10:00,"S, N",1,E,2,40.7,-73.9,40.8,-73.8,m', "field_count"),
    ("F,c,2021-06-01 08:00:00,2021-06-01 08:10:00,S,1,E,2,40.7,-73.9,40.8,-73.8,", "field_count"),
    ('G,c,2021-06-01 08:00:00,2021-06-01 08:10:00,"S, N",1,"E, W",2,40.7,-73.9,40.8,-73.8,m', "bad_timestamp"),
    ("H,c,2021-06-01 08:00:00.100,2021-06-01 08:10:00.100,S,1,E,2,40.7,-73.9,40.8,-73.8,m", "bad_timestamp"),
    ("Trip Duration,b,c,d,e,f,g,h,i,j,k,l,m,n,o", "bad_timestamp"),
    ("I,c,2021-02-30 08:00:00,2021-03-01 08:10:00,S,1,E,2,40.7,-73.9,40.8,-73.8,m", "bad_timestamp"),
    ("A,c,2021-06-01 24:00:00,2021-06-01 08:10:00,S,1,E,2,40.7,-73.9,40.8,-73.8,m", "bad_timestamp"),
    ("", "field_count"),
    ("J,c,2021-06-02 08:00:00,2021-06-02 08:10:00,S,1,E,2,40.7,-73.9,40.8,-73.8,m\r", None),
]


def _lines(spark):
    return spark.createDataFrame([(v, "bikeshare_tripdata_202106_001.csv") for v, _ in LINES],
                                 "value string, source_file string")


def test_bike_reasons(spark):
    got = [r.reason for r in classify_bike_lines(_lines(spark)).collect()]
    assert got == [reason for _, reason in LINES]


def test_bike_typed_values(spark):
    kept = clean_bike_trips(_lines(spark)).collect()
    assert kept[0].started_at == T(2021, 6, 1, 8, 0) and kept[0].start_lat == 40.70
    assert kept[2].started_at == T(2019, 12, 31, 23, 55) and kept[2].ended_at == T(2020, 1, 1, 0, 5)
    assert kept[3].end_lat is None and kept[3].end_lng is None
    assert kept[4].ended_at == T(2021, 3, 14, 3, 10)


def test_bike_counts_over_kept_lines(spark):
    first_five = spark.createDataFrame([(v, "f.csv") for v, _ in LINES[:5]], "value string, source_file string")
    trips = clean_bike_trips(first_five)
    assert bike_total(trips).first().trips == 5
    assert [tuple(r) for r in bike_by_year(trips).collect()] == [("2019", 1), ("2021", 4)]
    assert [tuple(r) for r in bike_by_month(trips).collect()] == [("03", 1), ("06", 2), ("07", 1), ("12", 1)]
    assert [tuple(r) for r in bike_by_year_month(trips).collect()] == [
        ("2019-12", 1), ("2021-03", 1), ("2021-06", 2), ("2021-07", 1)]
    assert [tuple(r) for r in bike_by_hour(trips).collect()] == [("02", 1), ("08", 2), ("17", 1), ("23", 1)]


def test_bike_strict_fails_on_reject(spark):
    with pytest.raises(Exception, match="rejected bike line"):
        clean_bike_trips(_lines(spark), strict=True).collect()


def test_bike_empty_input_total_is_zero(spark):
    empty = spark.createDataFrame([], "value string, source_file string")
    assert bike_total(clean_bike_trips(empty)).first().trips == 0


def test_no_python_in_report_plans(spark, data_root):
    from tripcraft.plans import bike, hail
    for df in (hail.volume_monthly(spark, f"{data_root}/sf0.001"),
               bike.bike_clean_trips(spark, f"{data_root}/sf0.001")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_scan_is_pruned(spark, data_root):
    from tripcraft.plans import hail
    plan = hail.volume_monthly(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "pickup_datetime" in read_schema and "dropoff_datetime" in read_schema
    assert "tips" not in read_schema and "hvfhs_license_num" not in read_schema


def test_bike_building_blocks(spark):
    from tripcraft.functions.text import split_fields
    from tripcraft.operators.bike_clean import bike_layout, bike_line_guard, bike_unify_layouts
    # Made-up lines: 13 fields, 15 fields with a quoted comma (16), a comma-free line, an empty line.
    df = spark.createDataFrame([(LINES[0][0],), (LINES[2][0],), ("nocomma",), ("",)], "value string")
    got = df.select(bike_layout(split_fields(F.col("value"))).alias("layout"),
                    bike_line_guard(F.col("value")).alias("guard")).collect()
    assert [r.layout for r in got] == [13, 15, None, None]
    assert [r.guard for r in got] == [True, True, False, False]
    a = spark.createDataFrame([(1, 2.0)], "x int, y double")
    b = spark.createDataFrame([(2.0, 1)], "y double, x int")
    assert bike_unify_layouts(a, b).count() == 2
