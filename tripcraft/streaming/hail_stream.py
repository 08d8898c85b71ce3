"""Streaming jobs over monthly ride-hailing trip files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.functions import company_label
from tripcraft.functions.calendar import instant_as_wallclock, wallclock_as_instant
from tripcraft.operators.enrich import enrich_trips
from tripcraft.schemas import HAIL_COLUMNS, HAIL_TRIPS_SCHEMA
from tripcraft.sinks import write_once
from tripcraft.sinks.files import file_system


def read_trip_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Trip files landing under ``landing`` as a stream, with the explicit trip schema."""
    return (spark.readStream.schema(HAIL_TRIPS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


# State partitions of the stateful jobs: their state is one row per month and
# company, or per hour window, so a handful of partitions is plenty.
STATE_PARTITIONS = 8


def _run(writer, checkpoint: str, spark: SparkSession | None = None, state_partitions: int | None = None) -> None:
    """Run a query until every landed file is processed.

    A stateful query keeps the shuffle partition count of its first start for
    its whole life (it is stored in the checkpoint). ``state_partitions`` sets
    that count for this query only: the session setting is changed while the
    query starts, when the stream takes its own copy of the session, and then
    restored.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if spark is None or state_partitions is None:
        query = writer.start()
    else:
        key = "spark.sql.shuffle.partitions"
        before = spark.conf.get(key)
        spark.conf.set(key, str(state_partitions))
        try:
            query = writer.start()
        finally:
            spark.conf.set(key, before)
    query.awaitTermination()


def ingest_trips(spark: SparkSession, landing: str, table: str, checkpoint: str,
                 files_per_batch: int = 1) -> None:
    """Append enriched trips to a Parquet table partitioned by pickup year and month.

    The file sink commits each micro-batch in its own log, so readers of
    ``table`` see every landed row exactly once, also across restarts.
    """
    enriched = enrich_trips(read_trip_stream(spark, landing, files_per_batch))
    _run(enriched.writeStream.format("parquet").option("path", table)
         .partitionBy("year", "month").outputMode("append"), checkpoint)


def partition_counts(spark: SparkSession, table: str) -> DataFrame:
    """Stored rows per (year, month) partition of an ingested trip table."""
    return (spark.read.parquet(table)
            .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips")))


def _publish_batches(out: str):
    """foreachBatch handler that publishes each batch's full result atomically.

    The result of batch N goes to ``out/batch_N``; a batch replayed after a
    failure finds its folder already published and leaves it as it is.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{out}/batch_{batch_id:09d}")
    return handle


def latest_published(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete result published by a streaming aggregation."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(root)
                   if s.getPath().getName().startswith("batch_"))
    return spark.read.parquet(f"{out.rstrip('/')}/{names[-1]}")


def monthly_counts_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          files_per_batch: int = 1, state_partitions: int = STATE_PARTITIONS) -> None:
    """Running trips and trips-with-duration per (year, month, company).

    Late rows update their pickup month whenever they arrive; nothing is
    dropped, so the state holds one row per month and company.
    """
    enriched = enrich_trips(read_trip_stream(spark, landing, files_per_batch))
    counts = enriched.groupBy("year", "month", "company").agg(
        F.count(F.lit(1)).alias("trips"), F.count("trip_minutes").alias("minute_trips"))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_publish_batches(out)), checkpoint,
         spark, state_partitions)


def hourly_windows_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          files_per_batch: int = 1, state_partitions: int = STATE_PARTITIONS) -> None:
    """Trips per company in one-hour pickup windows, late rows included."""
    trips = read_trip_stream(spark, landing, files_per_batch).where(F.col("pickup_datetime").isNotNull())
    counts = (trips.groupBy(F.window("pickup_datetime", "1 hour").alias("w"),
                            company_label(F.col("hvfhs_license_num")).alias("company"))
              .agg(F.count(F.lit(1)).alias("trips"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "company", "trips"))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_publish_batches(out)), checkpoint,
         spark, state_partitions)


def watermark_counts_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                            delay: str = "6 hours", files_per_batch: int = 1,
                            state_partitions: int = STATE_PARTITIONS) -> None:
    """Hourly trip counts that drop rows arriving more than ``delay`` behind the newest pickup.

    A window is written once the watermark passes its end; state is kept
    only for windows still open, so it stays small however long the stream
    runs.
    """
    trips = read_trip_stream(spark, landing, files_per_batch).where(F.col("pickup_datetime").isNotNull())
    counts = (trips.withColumn("event_time", wallclock_as_instant(F.col("pickup_datetime")))
              .withWatermark("event_time", delay)
              .groupBy(F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("trips"))
              .select(instant_as_wallclock(F.col("w.start")).alias("window_start"),
                      instant_as_wallclock(F.col("w.end")).alias("window_end"), "trips"))
    _run(counts.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint,
         spark, state_partitions)


# Rows of a batch for each task that compares them with the stored rows.
ROWS_PER_TASK = 50_000


def _new_rows(batch: DataFrame, stored: DataFrame | None, tasks: int) -> DataFrame:
    """One copy of each row of ``batch`` that has no equal row in ``stored``; nulls equal nulls."""
    rows = batch.select(*HAIL_COLUMNS, F.lit(False).alias("is_stored"))
    if stored is not None:
        rows = rows.unionByName(stored.select(*HAIL_COLUMNS, F.lit(True).alias("is_stored")))
    return (rows.repartition(tasks, *HAIL_COLUMNS).groupBy(*HAIL_COLUMNS)
            .agg(F.max("is_stored").alias("is_stored")).where(~F.col("is_stored")).drop("is_stored"))


def dedup_ingest_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        files_per_batch: int = 1) -> None:
    """Append streamed trip rows unless an equal row is already stored.

    Each batch is grouped, on every column, together with the stored rows of
    the same pickup months only, which the table's year/month partitioning
    lets Spark prune to. The number of tasks follows the rows of the batch, so
    a small batch adds a few files to the table and not one for each shuffle
    partition. Replaying a batch after a failure stores nothing twice, because
    its rows are then found in the table.
    """
    year, month = F.year("pickup_datetime"), F.month("pickup_datetime")
    table_schema = T.StructType([*HAIL_TRIPS_SCHEMA.fields, T.StructField("pickup_year", T.IntegerType()),
                                 T.StructField("pickup_month", T.IntegerType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The months of one batch are a handful.
        months = batch.groupBy(year.alias("y"), month.alias("m")).agg(F.count(F.lit(1)).alias("n")).collect()
        if not months:
            return
        stored = None
        # A first write that was interrupted leaves a folder without any partition.
        parts, fs = file_system(spark, f"{table}/pickup_year=*")
        if fs.globStatus(parts):
            same_month = [F.col("pickup_year").eqNullSafe(F.lit(r.y)) & F.col("pickup_month").eqNullSafe(F.lit(r.m))
                          for r in months]
            stored = (batch.sparkSession.read.schema(table_schema).parquet(table)
                      .where(reduce(lambda a, b: a | b, same_month)))
        new = _new_rows(batch, stored, 1 + sum(r.n for r in months) // ROWS_PER_TASK)
        (new.withColumns({"pickup_year": year, "pickup_month": month})
         .write.mode("append").partitionBy("pickup_year", "pickup_month").parquet(table))
    stream = read_trip_stream(spark, landing, files_per_batch)
    _run(stream.writeStream.foreachBatch(handle), checkpoint, spark, STATE_PARTITIONS)


def stored_trips(spark: SparkSession, table: str) -> DataFrame:
    """The 25 trip columns of a table written by ``dedup_ingest_stream``."""
    return spark.read.parquet(table).select(*HAIL_COLUMNS)
