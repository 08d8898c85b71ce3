"""Checks of the landed trip files before any report uses them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.functions import month_text, trip_minutes
from tripcraft.sources.hail import landed_month


def month_range(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per calendar month 'yyyy-MM' from ``first`` to ``last`` inclusive."""
    months = F.sequence(F.to_date(F.lit(f"{first}-01")), F.to_date(F.lit(f"{last}-01")),
                        F.expr("INTERVAL 1 MONTH"))
    days = spark.range(1).select(F.explode(months).alias("day"))
    return days.select(F.date_format("day", "yyyy-MM").alias("month"))


def month_coverage(spark: SparkSession, trips: DataFrame, first: str = "2019-02",
                   last: str = "2022-06") -> DataFrame:
    """Rows landed per monthly file in a month range, flagging months with none."""
    landed = (trips.select(landed_month(F.col("landed_file")).alias("month"))
              .groupBy("month").agg(F.count(F.lit(1)).alias("trips")))
    return (month_range(spark, first, last).join(landed, "month", "left")
            .select("month", F.coalesce("trips", F.lit(0)).alias("trips"))
            .withColumn("is_missing", F.col("trips") == 0))


def file_validation(trips: DataFrame, first_day: str = "2019-02-01",
                    end_day: str = "2022-07-01") -> DataFrame:
    """Per landed file: rows and counts of each kind of dirty row.

    One scan and one shuffle: rows are grouped on every column (which exact
    repeat counting needs anyway, and which collapses repeats on each task
    before the shuffle), and every per-file count is then a sum over the
    distinct rows weighted by their copies. The second aggregation runs over
    distinct rows keyed by file only.
    """
    copies = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))
    pickup = F.col("pickup_datetime")
    minutes = trip_minutes(pickup, F.col("dropoff_datetime"))
    pickup_month = month_text(F.year(pickup), F.month(pickup))
    lo = F.lit(f"{first_day} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{end_day} 00:00:00").cast("timestamp_ntz")

    def weighted(cond) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).cast("long")

    return copies.groupBy("landed_file").agg(
        F.sum("copies").alias("rows"),
        weighted(pickup.isNull()).alias("null_pickup"),
        weighted(F.col("dropoff_datetime").isNull()).alias("null_dropoff"),
        weighted(minutes <= 0).alias("non_positive"),
        weighted(pickup.isNotNull() & ~pickup_month.eqNullSafe(landed_month(F.col("landed_file"))))
        .alias("late"),
        weighted((pickup < lo) | (pickup >= hi)).alias("out_of_range"),
        weighted(F.col("base_passenger_fare") < 0).alias("negative_fare"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated"))


def late_rows(trips: DataFrame) -> DataFrame:
    """Trips per (landed month, pickup month) where the two differ, and how late."""
    pickup = F.col("pickup_datetime")
    staged = trips.where(pickup.isNotNull()).select(
        landed_month(F.col("landed_file")).alias("landed_month"),
        month_text(F.year(pickup), F.month(pickup)).alias("pickup_month"))
    months = lambda c: (F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int"))
    return (staged.where(F.col("landed_month") != F.col("pickup_month"))
            .groupBy("landed_month", "pickup_month").agg(F.count(F.lit(1)).alias("trips"))
            .withColumn("months_late", (months(F.col("landed_month")) - months(F.col("pickup_month")))
                        .cast("int")))


def dedup_trips(trips: DataFrame) -> DataFrame:
    """One copy of each distinct row; nulls compare equal, text exactly."""
    return trips.distinct()


def schema_mismatches(spark: SparkSession, files: list[str],
                      expected: T.StructType) -> DataFrame:
    """Files whose own schema lacks an expected column or stores it with another type.

    Reads only each file's footer. A column written by Spark as an all-null
    column of no type is reported as 'untyped'; other writers' untyped columns
    infer as some type and are reported as a type difference. Both read as
    null under the explicit schema.
    """
    wanted = {f.name: f.dataType for f in expected.fields}
    rows = []
    for path in files:
        try:
            found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        except Exception as error:
            rows.append((path, None, f"unreadable: {type(error).__name__}"))
            continue
        for name, dtype in wanted.items():
            if name not in found:
                rows.append((path, name, "missing"))
            elif isinstance(found[name], T.NullType):
                rows.append((path, name, "untyped"))
            elif found[name] != dtype:
                rows.append((path, name, f"type {found[name].simpleString()}"))
    return spark.createDataFrame(rows, "file string, column string, problem string")


# The same results as DuckDB SQL for the tests (over the raw hail_trips view).
_LANDED = "nullif(regexp_extract(landed_file, 'rideshare_trips_([0-9]{4}-[0-9]{2})\\.parquet', 1), '')"
HAIL_MONTH_COVERAGE_SQL = f"""
WITH m AS (SELECT strftime(d, '%Y-%m') AS month
           FROM (SELECT unnest(generate_series(DATE '2019-02-01', DATE '2022-06-01', INTERVAL 1 MONTH)) AS d)),
c AS (SELECT {_LANDED} AS month, count(*) AS trips FROM hail_trips GROUP BY 1)
SELECT m.month, coalesce(c.trips, 0) AS trips, coalesce(c.trips, 0) = 0 AS is_missing
FROM m LEFT JOIN c USING (month)"""
HAIL_FILE_VALIDATION_SQL = f"""
WITH t AS (
  SELECT *, floor((epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000) / 60.0) AS m,
         strftime(pickup_datetime, '%Y-%m') AS pm, {_LANDED} AS lm FROM hail_trips),
c AS (
  SELECT landed_file, count(*) AS rows,
    count(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickup,
    count(*) FILTER (WHERE dropoff_datetime IS NULL) AS null_dropoff,
    count(*) FILTER (WHERE m <= 0) AS non_positive,
    count(*) FILTER (WHERE pickup_datetime IS NOT NULL AND pm IS DISTINCT FROM lm) AS late,
    count(*) FILTER (WHERE pickup_datetime < TIMESTAMP '2019-02-01' OR pickup_datetime >= TIMESTAMP '2022-07-01')
      AS out_of_range,
    count(*) FILTER (WHERE base_passenger_fare < 0) AS negative_fare
  FROM t GROUP BY landed_file),
g AS (SELECT *, count(*) AS copies FROM hail_trips GROUP BY ALL),
d AS (SELECT landed_file, CAST(sum(copies - 1) AS BIGINT) AS repeated FROM g GROUP BY landed_file)
SELECT c.*, d.repeated FROM c JOIN d ON c.landed_file IS NOT DISTINCT FROM d.landed_file"""
HAIL_LATE_ROWS_SQL = f"""
WITH t AS (SELECT {_LANDED} AS landed_month, strftime(pickup_datetime, '%Y-%m') AS pickup_month
           FROM hail_trips WHERE pickup_datetime IS NOT NULL)
SELECT landed_month, pickup_month, count(*) AS trips,
  CAST((CAST(substr(landed_month, 1, 4) AS INT) * 12 + CAST(substr(landed_month, 6, 2) AS INT))
     - (CAST(substr(pickup_month, 1, 4) AS INT) * 12 + CAST(substr(pickup_month, 6, 2) AS INT)) AS INTEGER)
    AS months_late
FROM t WHERE landed_month <> pickup_month GROUP BY 1, 2"""
HAIL_TRIPS_DEDUP_SQL = "SELECT DISTINCT * FROM hail_trips"



def fee_by_landed_file(trips: DataFrame) -> DataFrame:
    """Rows, non-null airport fees and their sum per landed file."""
    return trips.groupBy("landed_file").agg(
        F.count(F.lit(1)).alias("trips"), F.count("airport_fee").alias("fee_values"),
        F.sum("airport_fee").alias("fee_sum"))


def data_files(spark: SparkSession, folder: str, suffix: str = ".parquet") -> list[str]:
    """Data files under ``folder`` (recursively), skipping hidden and metadata entries."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, pending = [], [root]
    while pending:
        for status in fs.listStatus(pending.pop()):
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                pending.append(status.getPath())
            elif name.endswith(suffix):
                found.append(status.getPath().toString())
    return sorted(found)


def landed_file_problems(spark: SparkSession, folder: str,
                         expected: T.StructType | None = None) -> DataFrame:
    """Check every trip file under ``folder`` against the explicit trip schema.

    Columns carried by the folder layout (``name=value`` directories) are not
    expected inside the files.
    """
    from tripcraft.schemas import HAIL_TRIPS_SCHEMA
    files = data_files(spark, folder)
    layout = {part.split("=", 1)[0] for f in files for part in f.split("/") if "=" in part}
    schema = expected or HAIL_TRIPS_SCHEMA
    wanted = T.StructType([f for f in schema.fields if f.name not in layout])
    return schema_mismatches(spark, files, wanted)
