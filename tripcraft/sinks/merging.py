"""A partitioned table whose small files can be merged while it is read.

Each write has a folder of its own, and a small version file names the write that holds
each partition. Merging writes the crowded partitions anew and then puts the next version
file in place. Until then, and if the merge fails, readers see the old files, which stay
for queries that began earlier.

    rows/run=<id>/year=2021/month=3/piece=<id>/part-*.parquet
    versions/00000002.json
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.sinks.deliveries import _newest, _publish
from tripcraft.sinks.files import DEFAULT_MAX_ROWS, file_system

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _read(spark: SparkSession, root: str, content: dict, folders: list[str]) -> DataFrame:
    """The table's columns and ``data_file``, the path of each row's file."""
    schema = T.StructType.fromJson(content["schema"])
    if not folders:
        return spark.createDataFrame([], schema).withColumn("data_file", F.lit(None).cast("string"))
    found = T.StructType([*schema.fields, T.StructField("run", T.StringType()), T.StructField("piece", T.StringType())])
    return spark.read.schema(found).option("basePath", f"{root}/rows").parquet(*[f"{root}/rows/{x}" for x in folders]) \
        .select(*schema.names, F.col("_metadata.file_path").alias("data_file"))


def _folders(content: dict, places: list[list]) -> list[str]:
    """Folder of each partition, given as its run and its values."""
    return ["/".join([f"run={run}"] + [f"{name}={NO_VALUE if value is None else value}"
                                       for name, value in zip(content["partition_by"], values)])
            for run, *values in places]


def _write(rows: DataFrame, root: str, content: dict, max_rows: int) -> list[list]:
    """Write ``rows``, which have ``piece``, in a folder of their own; returns the partitions written."""
    spark, run = rows.sparkSession, uuid.uuid4().hex[:12]
    by = content["partition_by"]
    try:
        rows.write.option("maxRecordsPerFile", max_rows).partitionBy(*by, "piece").parquet(f"{root}/rows/run={run}")
        return [[run, *values] for values in _read(spark, root, content, [f"run={run}"]).select(*by).distinct().collect()]
    except BaseException:
        folder, fs = file_system(spark, f"{root}/rows/run={run}")
        fs.delete(folder, True)
        raise


def store_table(rows: DataFrame, root: str, partition_by: Sequence[str] = ("year", "month"),
                max_rows: int = DEFAULT_MAX_ROWS, apart: str | None = None) -> None:
    """Write ``rows`` as a new table at ``root``, partitioned by columns of whole numbers.

    No file has more than ``max_rows`` rows, nor rows that differ in ``apart``.
    """
    if _newest(rows.sparkSession, root)[0]:
        raise FileExistsError(f"{root} holds a table already")
    piece = F.coalesce(F.sha2(F.col(apart).cast("string"), 256), F.lit("none")) if apart else F.lit("all")
    content = {"schema": rows.schema.jsonValue(), "partition_by": list(partition_by)}
    content["places"] = _write(rows.withColumn("piece", piece), root, content, max_rows)
    _publish(rows.sparkSession, root, 1, content)


def stored_table(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the table at ``root``, with the path of each row's ``data_file``."""
    number, content = _newest(spark, root)
    if not number:
        raise FileNotFoundError(f"{root} holds no table")
    return _read(spark, root, content, _folders(content, content["places"]))


def merge_small_files(spark: SparkSession, root: str, target_rows: int = DEFAULT_MAX_ROWS) -> int:
    """Merge the files of every partition that has too many; returns how many partitions were merged.

    A partition has too many with more than 2 * rows / ``target_rows`` + 1 files, or with a
    file of more than ``target_rows`` rows. Afterwards no partition has, so merging again does
    nothing. Other partitions keep their files.
    """
    if target_rows < 1:
        raise ValueError("target_rows must be positive")
    number, content = _newest(spark, root)
    by = content["partition_by"] if content else []
    files = stored_table(spark, root).groupBy(*by, "data_file").agg(F.count(F.lit(1)).alias("n"))
    crowded = files.groupBy(*by).agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("n"), F.max("n").alias("most")) \
        .where(((F.col("files") - 1) * target_rows > 2 * F.col("n")) | (F.col("most") > target_rows))
    merged = {tuple(r[name] for name in by) for r in crowded.collect()}
    if not merged:
        return 0
    old = [place for place in content["places"] if tuple(place[1:]) in merged]
    rows = _read(spark, root, content, _folders(content, old))

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        """Files go into one merged file until the next has no room; two neighbours then exceed the target."""
        target, filled, targets = 0, 0, []
        part = part.sort_values(["n", "data_file"])
        for n in part["n"]:
            if filled and filled + n > target_rows:
                target, filled = target + 1, 0
            filled += n
            targets.append(target)
        return part[["data_file"]].assign(target=targets)

    # One row per file of the crowded partitions, each partition's list on its own.
    targets = rows.groupBy(*by, "data_file").agg(F.count(F.lit(1)).alias("n")).groupBy(*by) \
        .applyInPandas(fill, "data_file string, target long")
    together = rows.join(targets, "data_file").repartition(*by, "target").drop("data_file", "target")
    new = _write(together.withColumn("piece", F.lit("all")), root, content, target_rows)
    kept = [place for place in content["places"] if tuple(place[1:]) not in merged]
    _publish(spark, root, number + 1, content | {"places": kept + new})
    return len(merged)
