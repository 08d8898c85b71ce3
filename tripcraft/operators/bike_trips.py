"""The whole bike-share history as typed trips, and the bikes moved between them.

The cleaning job splits lines on every comma and keeps six fields. The trip table
keeps every field of both layouts, and also the trips whose station names hold commas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions import parse_wallclock
from tripcraft.functions.quoted import quoted_fields
from tripcraft.operators.bike_clean import BAD_TIMESTAMP, FIELD_COUNT, HEADER, NON_POSITIVE, bike_is_header, number
from tripcraft.operators.bike_counts import RIDER_TYPES

# Columns of the trip table with their types, and the fields of each layout in file order.
TRIP_COLUMNS = {
    "ride_id": "string", "bike_id": "string", "bike_type": "string", "rider_type": "string", "birth_year": "int",
    "gender": "string", "started_at": "timestamp_ntz", "ended_at": "timestamp_ntz", "start_id": "string",
    "start_name": "string", "start_lat": "double", "start_lng": "double", "end_id": "string", "end_name": "string",
    "end_lat": "double", "end_lng": "double"}
FIELDS_13 = ("ride_id", "bike_type", "started_at", "ended_at", "start_name", "start_id", "end_name", "end_id",
             "start_lat", "start_lng", "end_lat", "end_lng", "rider_type")
FIELDS_15 = (None, "started_at", "ended_at", "start_id", "start_name", "start_lat", "start_lng", "end_id", "end_name",
             "end_lat", "end_lng", "bike_id", "rider_type", "birth_year", "gender")


def typed_bike_lines(lines: DataFrame) -> DataFrame:
    """Every line once: ``value``, ``source_file``, the trip columns and ``outcome``.

    ``outcome`` is 'kept' for a trip, else the first reason against it: ``field_count``,
    ``header``, ``bad_timestamp`` or ``non_positive``. Fields that a layout lacks, empty
    ones and numbers that aren't are null.
    """
    # Exploding one element keeps the split from being repeated for every field.
    split = lines.select("value", "source_file", F.explode(F.array(quoted_fields(F.col("value")))).alias("fields"))
    fields, size = F.col("fields"), F.size("fields")

    def text(name: str) -> F.Column:
        found = F.lit(None).cast("string")
        for layout in (FIELDS_13, FIELDS_15):
            if name in layout:
                found = F.when(size == len(layout), F.get(fields, layout.index(name))).otherwise(found)
        return F.nullif(found, F.lit(""))

    def typed(name: str, kind: str) -> F.Column:
        if kind == "timestamp_ntz":
            return parse_wallclock(F.substring(text(name), 1, 19))
        if kind == "string":
            return text(name)
        return number(text(name)).try_cast(kind)

    trips = split.select("value", "source_file", "fields", F.explode(F.array(F.struct(
        *[typed(name, kind).alias(name) for name, kind in TRIP_COLUMNS.items()]))).alias("trip")) \
        .select("value", "source_file", "fields", "trip.*")
    for old, new in RIDER_TYPES.items():
        trips = trips.withColumn("rider_type", F.when(F.col("rider_type") == old, new).otherwise(F.col("rider_type")))
    known = F.coalesce(size.isin(len(FIELDS_13), len(FIELDS_15)), F.lit(False))
    timed = F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    outcome = (F.when(~known, FIELD_COUNT).when(~timed & bike_is_header(fields), HEADER).when(~timed, BAD_TIMESTAMP)
               .when(F.col("ended_at") <= F.col("started_at"), NON_POSITIVE).otherwise("kept"))
    return trips.withColumn("outcome", outcome).drop("fields")


def relocations(trips: DataFrame) -> DataFrame:
    """Every time a bike was moved between stations without a rider.

    A bike's next trip then starts at another station than the last one ended at.
    Trips without ``bike_id`` are left out, and equal ones count once. Each month of a bike
    is ordered by itself, after the last trip of its months before, so that an id shared by
    very many trips (such as a placeholder) is spread over tasks.
    """
    order = ("started_at", "ended_at", "start_name", "end_name")
    month = F.year("started_at") * 12 + F.month("started_at")
    rides = trips.where("bike_id is not null").select("bike_id", *order).distinct().withColumn("month", month)
    last = rides.groupBy("bike_id", "month").agg(F.max(F.struct(*order)).alias("last"))
    next_month = F.lead("month").over(Window.partitionBy("bike_id").orderBy("month"))
    carried = last.withColumn("month", next_month).where("month is not null") \
        .select("bike_id", "last.*", "month", F.lit(True).alias("carried"))
    every = rides.withColumn("carried", F.lit(False)).unionByName(carried)
    before = Window.partitionBy("bike_id", "month").orderBy(*order)
    return (every.withColumn("from_station", F.lag("end_name").over(before))
            .withColumn("left_at", F.lag("ended_at").over(before))
            .where(~F.col("carried") & (F.col("started_at") >= F.col("left_at"))
                   & (F.col("from_station") != F.col("start_name")))
            .select("bike_id", "from_station", F.col("start_name").alias("to_station"), "left_at",
                    F.col("started_at").alias("found_at")))
