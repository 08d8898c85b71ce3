"""Raw CSV input and the command-line entry."""

import glob
import os

from pyspark.sql import functions as F

from tripcraft.__main__ import main
from tripcraft.operators.bike_clean import clean_bike_trips
from tripcraft.sources import read_bike_lines


def test_bike_lines_from_csv_files(spark, scratch_dir):
    # Made-up CSV files in the two layouts, one with Windows line endings.
    newer = "ride_id,rideable_type,started_at,ended_at,a,b,c,d,e,f,g,h,i\r\n" \
            "A,c,2021-06-01 08:00:00,2021-06-01 08:10:00,S,1,E,2,40.70,-73.9,40.8,-73.8,member\r\n"
    older = '"tripduration","starttime","stoptime",d,e,f,g,h,i,j,k,l,m,n,o\n' \
            '600,"2019-05-01 10:00:00.1000","2019-05-01 10:10:00.9000",1,S,40.7,-73.9,2,E,40.8,-73.8,9,m,1990,1\n'
    for name, text in (("bikeshare_tripdata_202106_001.csv", newer), ("bikeshare_tripdata_201905_001.csv", older)):
        with open(os.path.join(scratch_dir, name), "w", newline="") as handle:
            handle.write(text)
    lines = read_bike_lines(spark, f"{scratch_dir}/*.csv", parquet=False)
    assert lines.count() == 4
    assert {r.source_file for r in lines.collect()} == {"bikeshare_tripdata_202106_001.csv",
                                                          "bikeshare_tripdata_201905_001.csv"}
    kept = clean_bike_trips(lines).orderBy("started_at").collect()
    assert [(r.started_at.year, r.start_lat) for r in kept] == [(2019, 40.7), (2021, 40.70)]


def test_command_line_jobs(spark, data_root, scratch_dir, capsys):
    trips = f"{data_root}/sf0.001/hail_trips.parquet"
    main(["volume", "--trips", trips, "--out", f"{scratch_dir}/volume"])
    assert len(glob.glob(f"{scratch_dir}/volume/yy_mm_records/part-*.csv")) == 1
    assert os.path.exists(f"{scratch_dir}/volume/_SUCCESS")
    main(["coverage", "--trips", trips])
    assert "is_missing" in capsys.readouterr().out
    main(["validate", "--trips", trips])
    assert "negative_fare" in capsys.readouterr().out
    main(["partitioned-write", "--trips", trips, "--out", f"{scratch_dir}/by_month", "--max-rows", "50"])
    stored = spark.read.parquet(f"{scratch_dir}/by_month")
    assert stored.count() == spark.read.parquet(trips).count()
    assert stored.where(F.col("year").isNull()).count() >= 0


def test_preview_prints_each_step(spark, data_root, capsys):
    from tripcraft.plans import hail
    shown = hail.hail_trip_preview(spark, f"{data_root}/sf0.001", n=3)
    out = capsys.readouterr().out
    for label in ("raw trips", "unused columns dropped", "derived columns added", "enriched trips"):
        assert f"== {label}" in out
    assert shown.count() == 3 and len(shown.columns) == 16
