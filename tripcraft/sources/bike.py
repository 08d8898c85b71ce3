"""Bike-share CSV lines and the cleaned text written from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.functions.text import split_fields
from tripcraft.schemas import BIKE_LINES_SCHEMA

CLEAN_TEXT_COLUMNS = ("started_at", "ended_at", "start_lat", "start_lng", "end_lat", "end_lng")


def read_bike_lines(spark: SparkSession, path: str, parquet: bool = True) -> DataFrame:
    """Raw bike-share lines with the file each came from.

    ``parquet=True`` reads a table of (value, source_file); otherwise ``path``
    is a folder or glob of CSV files read as plain text lines, headers
    included, and the file name becomes ``source_file``.
    """
    if parquet:
        return spark.read.schema(BIKE_LINES_SCHEMA).parquet(path)
    return (spark.read.text(path)
            .select("value", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
                    .alias("source_file")))


def read_bike_clean_text(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned bike text back as its six source strings.

    Each line is six comma-joined fields followed by a tab. The tab is
    dropped, lines with fewer than two fields are skipped, and fields missing
    at the end of a line read as empty strings.
    """
    line = F.regexp_replace(F.col("value"), r"\t\z", "")
    parts = spark.read.text(path).select(F.explode(F.array(split_fields(line))).alias("f"))
    return (parts.where(F.size("f") > 1)
            .select(*[F.coalesce(F.get(F.col("f"), i), F.lit("")).alias(name)
                      for i, name in enumerate(CLEAN_TEXT_COLUMNS)]))
