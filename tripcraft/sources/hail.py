"""Ride-hailing trip files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.schemas import HAIL_TRIPS_SCHEMA

# Monthly trip files are named rideshare_trips_yyyy-MM.parquet.
LANDED_MONTH_PATTERN = r"rideshare_trips_([0-9]{4}-[0-9]{2})\.parquet"


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``name.parquet`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_hail_trips(spark: SparkSession, path: str,
                    schema: T.StructType = HAIL_TRIPS_SCHEMA) -> DataFrame:
    """Read a file or folder of monthly trip files with one explicit schema.

    Columns missing from a file, or stored there as untyped all-null columns,
    read as null; no schema inference or merge runs over the files.
    """
    return spark.read.schema(schema).parquet(path)


def landed_month(landed_file: Column) -> Column:
    """'yyyy-MM' of a landed file name; null if the name does not follow the pattern."""
    month = F.regexp_extract(landed_file, LANDED_MONTH_PATTERN, 1)
    return F.when(month != "", month)
