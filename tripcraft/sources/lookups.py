"""Fixed lookup tables: taxi zones and licensed bases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcraft.schemas import HAIL_BASES_SCHEMA, TAXI_ZONES_SCHEMA


def read_taxi_zones(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TAXI_ZONES_SCHEMA).parquet(path)


def read_hail_bases(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HAIL_BASES_SCHEMA).parquet(path)
