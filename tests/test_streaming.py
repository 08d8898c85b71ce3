"""Streaming jobs over files landing in two steps, with a stop in between."""

import datetime
import glob
import os

from tripcraft.schemas import HAIL_TRIPS_SCHEMA
from tripcraft.streaming.bike_stream import clean_bike_stream, cleaned_trips, quarantined_lines
from tripcraft.streaming.hail_stream import dedup_ingest_stream, stored_trips

# Made-up CSV files: a header, kept trips (one repeated), and lines rejected for each reason.
FIRST = ("ride_id,rideable_type,started_at,ended_at,a,b,c,d,e,f,g,h,i\n"
         "A,c,2021-06-01 08:00:00,2021-06-01 08:10:00,S,1,E,2,40.7,-73.9,40.8,-73.8,member\n"
         "A,c,2021-06-01 08:00:00,2021-06-01 08:10:00,S,1,E,2,40.7,-73.9,40.8,-73.8,member\n"
         "B,c,2021-06-01 08:00:00,2021-06-01 07:00:00,S,1,E,2,40.7,-73.9,40.8,-73.8,member\n")
SECOND = ('600,"2019-05-01 10:00:00.1000","2019-05-01 10:10:00.9000",1,S,40.7,-73.9,2,E,40.8,-73.8,9,m,1990,1\n'
          "C,c,2021-02-30 08:00:00,2021-03-01 08:10:00,S,1,E,2,40.7,-73.9,40.8,-73.8,member\n"
          "too,few,fields\n")


def _land(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as handle:
        handle.write(text)


def test_bike_stream_resumes_without_loss_or_repeats(spark, scratch_dir):
    landing, out, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    _land(landing, "bikeshare_tripdata_202106_001.csv", FIRST)
    clean_bike_stream(spark, landing, out, checkpoint)
    assert cleaned_trips(spark, out).count() == 2
    _land(landing, "bikeshare_tripdata_201905_001.csv", SECOND)
    clean_bike_stream(spark, landing, out, checkpoint)
    clean_bike_stream(spark, landing, out, checkpoint)
    assert cleaned_trips(spark, out).count() == 3
    reasons = sorted((r.source_file, r.reason) for r in quarantined_lines(spark, out).collect())
    assert reasons == [("bikeshare_tripdata_201905_001.csv", "bad_timestamp"),
                       ("bikeshare_tripdata_201905_001.csv", "field_count"),
                       ("bikeshare_tripdata_202106_001.csv", "header"),
                       ("bikeshare_tripdata_202106_001.csv", "non_positive")]


def test_small_bike_files_share_a_batch(spark, scratch_dir):
    """Six made-up files: cleaned at once, file by file, and up to a size that holds two of them."""
    landing = f"{scratch_dir}/landing"
    for i in range(6):
        _land(landing, f"bikeshare_tripdata_20210{i + 1}_001.csv", FIRST)
    for name, limit, batches in (("all", {}, 1), ("files", {"files_per_batch": 1}, 6),
                                 ("bytes", {"bytes_per_batch": 2 * len(FIRST)}, 3)):
        out = f"{scratch_dir}/{name}"
        clean_bike_stream(spark, landing, out, f"{out}-checkpoint", **limit)
        assert len(glob.glob(f"{out}/kept/batch=*")) == len(glob.glob(f"{out}/rejected/batch=*")) == batches
        assert cleaned_trips(spark, out).count() == quarantined_lines(spark, out).count() == 12


def test_dedup_stream_adds_one_small_file_per_month(spark, scratch_dir):
    """Made-up trips: each file repeats rows of its own and of the file before, some without a pickup."""
    landing, table, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"

    def trip(i):
        pickup = None if i % 10 == 0 else datetime.datetime(2021, 1 + i % 2, 3, 8, i % 60)
        given = {"pickup_datetime": pickup, "PULocationID": i, "trip_miles": i / 2, "landed_file": "made_up"}
        return tuple(given.get(name) for name in HAIL_TRIPS_SCHEMA.names)

    for first in (0, 100):
        trips = [trip(i) for i in range(first, first + 200)]
        spark.createDataFrame(trips + trips[:50], HAIL_TRIPS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        dedup_ingest_stream(spark, landing, table, checkpoint)
    assert sorted(r.PULocationID for r in stored_trips(spark, table).collect()) == list(range(300))
    # Two batches, each with trips of two months and trips of none.
    assert len(glob.glob(f"{table}/*/*/*.parquet")) == 6
