"""Streaming cleaning of bike-share CSV files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.operators.bike_clean import COORDINATES, classify_bike_lines
from tripcraft.sinks import write_once


# Bytes of landed files that are cleaned in one batch. Starting and publishing a
# batch takes a second or two, which many small files then share.
BYTES_PER_BATCH = 1 << 30


def read_bike_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                     bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """CSV lines landing under ``landing``, with the name of the file each came from.

    A batch takes whole files of up to ``bytes_per_batch`` in all, and at least
    one; if ``files_per_batch`` is given, it takes that many files instead.
    """
    limit = (("maxBytesPerTrigger", bytes_per_batch) if files_per_batch is None
             else ("maxFilesPerTrigger", files_per_batch))
    lines = spark.readStream.option(*limit).text(landing)
    if "source_file" not in lines.columns:
        lines = lines.withColumn("source_file", F.col("_metadata.file_name"))
    return lines.select("value", "source_file")


def clean_bike_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                      files_per_batch: int | None = None, bytes_per_batch: int = BYTES_PER_BATCH) -> None:
    """Clean each micro-batch into kept trips (``out/kept``) and a quarantine (``out/rejected``).

    Batch N is published as ``batch=N`` under both folders; a replayed batch
    finds its parts published and writes nothing again, so restarts neither
    lose nor repeat lines.
    """
    kept_root, rejected_root = f"{out}/kept", f"{out}/rejected"

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_bike_lines(batch)
        kept = classified.where(F.col("reason").isNull()).select("started_at", "ended_at", *COORDINATES)
        rejected = classified.where(F.col("reason").isNotNull()).select("value", "source_file", "reason")
        name = f"batch={batch_id}"
        for root, part in ((rejected_root, rejected), (kept_root, kept)):
            write_once(part, f"{root}/{name}")

    query = (read_bike_stream(spark, landing, files_per_batch, bytes_per_batch).writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def cleaned_trips(spark: SparkSession, out: str) -> DataFrame:
    """All kept trips published by ``clean_bike_stream``."""
    return spark.read.parquet(f"{out}/kept").select("started_at", "ended_at", *COORDINATES)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/rejected").select("value", "source_file", "reason")
