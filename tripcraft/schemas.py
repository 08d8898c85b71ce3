"""Explicit schemas of the inputs and of the cleaned bike trips.

Monthly trip files are read with one declared schema rather than inferred
ones, so a fee column that is missing or untyped in early files reads as
null instead of failing the scan or changing the column type.
"""

from pyspark.sql import types as T

HAIL_TRIPS_SCHEMA = T.StructType([
    T.StructField("hvfhs_license_num", T.StringType()),
    T.StructField("dispatching_base_num", T.StringType()),
    T.StructField("originating_base_num", T.StringType()),
    T.StructField("request_datetime", T.TimestampNTZType()),
    T.StructField("on_scene_datetime", T.TimestampNTZType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("trip_time", T.LongType()),
    T.StructField("base_passenger_fare", T.DoubleType()),
    T.StructField("tolls", T.DoubleType()),
    T.StructField("bcf", T.DoubleType()),
    T.StructField("sales_tax", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
    T.StructField("tips", T.DoubleType()),
    T.StructField("driver_pay", T.DoubleType()),
    T.StructField("shared_request_flag", T.StringType()),
    T.StructField("shared_match_flag", T.StringType()),
    T.StructField("access_a_ride_flag", T.StringType()),
    T.StructField("wav_request_flag", T.StringType()),
    T.StructField("wav_match_flag", T.StringType()),
    T.StructField("landed_file", T.StringType()),
])

HAIL_COLUMNS = [f.name for f in HAIL_TRIPS_SCHEMA.fields]

BIKE_LINES_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

BIKE_TRIPS_SCHEMA = T.StructType([
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lng", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lng", T.DoubleType()),
])

TAXI_ZONES_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

HAIL_BASES_SCHEMA = T.StructType([
    T.StructField("base_num", T.StringType()),
    T.StructField("hvfhs_license_num", T.StringType()),
    T.StructField("base_name", T.StringType()),
    T.StructField("licensed_since", T.DateType()),
    T.StructField("active", T.BooleanType()),
])
