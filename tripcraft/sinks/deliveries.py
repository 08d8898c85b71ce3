"""A stored table whose rows arrive in files that may be sent again.

Every delivery writes its rows as new Parquet files beside the old ones. Which
deliveries are valid stands in a small version file, and readers take the newest
one. A re-sent file therefore replaces all rows of its earlier version at the moment
the next version file is put in place: until then, and if the job fails before, the
table reads as it did. Nothing is rewritten but the files that were sent.

    rows/year=2021/month=3/delivery=<run>-<file>/part-*.parquet
    versions/00000002.json
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.sinks.files import DEFAULT_MAX_ROWS, file_system


def _newest(spark: SparkSession, root: str) -> tuple[int, dict | None]:
    """Number and content of the newest version; 0 and None for a table that isn't there."""
    folder, fs = file_system(spark, f"{root}/versions")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()]
    if not numbers:
        return 0, None
    stream = fs.open(file_system(spark, f"{root}/versions/{max(numbers):08d}.json")[0])
    try:
        return max(numbers), json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _publish(spark: SparkSession, root: str, number: int, content: dict) -> None:
    """Put the version file in place by one rename; fails if another job published that number first."""
    target, fs = file_system(spark, f"{root}/versions/{number:08d}.json")
    staged = file_system(spark, f"{root}/versions/_{uuid.uuid4().hex}")[0]
    stream = fs.create(staged, False)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()
    if fs.exists(target) or not fs.rename(staged, target):
        fs.delete(staged, False)
        raise FileExistsError(f"{root} got another delivery in the meantime; deliver again")


def deliver(rows: DataFrame, root: str, files: Iterable[str] = (), file_column: str = "landed_file",
            partition_by: Sequence[str] = ("year", "month"), max_rows: int = DEFAULT_MAX_ROWS) -> int:
    """Store ``rows`` in the table at ``root``; returns the number of the new version.

    The rows replace all stored rows with the same ``file_column``, whatever
    partition these are in. ``files`` names files that are delivered even if ``rows``
    has none of theirs, so that a file can become empty. Rows without a file name
    count as one file. The columns have to be those of earlier deliveries.
    """
    spark = rows.sparkSession
    number, content = _newest(spark, root)
    schema = rows.schema.jsonValue()
    if content and T.StructType.fromJson(content["schema"]).simpleString() != rows.schema.simpleString():
        raise ValueError(f"{root} holds other columns: {T.StructType.fromJson(content['schema']).simpleString()}")
    run = uuid.uuid4().hex[:12]
    name = F.col(file_column).cast("string")
    delivery = F.concat(F.lit(f"{run}-"), F.coalesce(F.substring(F.sha2(name, 256), 1, 16), F.lit("none")))
    rows.withColumn("delivery", delivery).write.mode("append").option("maxRecordsPerFile", max_rows) \
        .partitionBy(*partition_by, "delivery").parquet(f"{root}/rows")
    # One name for each delivered file, read back from what was written.
    stored = _stored_rows(spark, root, rows.schema).where(F.col("delivery").startswith(run))
    sent = {r[0] for r in stored.select(name).distinct().collect()} | set(files)
    code = lambda x: "none" if x is None else sha256(x.encode()).hexdigest()[:16]
    valid = {d.split("-")[1]: d for d in (content or {"deliveries": []})["deliveries"]}
    valid |= {code(x): f"{run}-{code(x)}" for x in sent}
    _publish(spark, root, number + 1, {"schema": schema, "deliveries": sorted(valid.values())})
    return number + 1


def _stored_rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of all deliveries, replaced ones included."""
    fields = [*schema.fields, T.StructField("delivery", T.StringType())]
    return spark.read.schema(T.StructType(fields)).parquet(f"{root}/rows")


def delivered(spark: SparkSession, root: str) -> DataFrame:
    """The valid rows of the table at ``root``; files of replaced deliveries are not read."""
    content = _newest(spark, root)[1]
    if content is None:
        raise FileNotFoundError(f"{root} holds no delivered table")
    schema = T.StructType.fromJson(content["schema"])
    return _stored_rows(spark, root, schema) \
        .where(F.col("delivery").isin(content["deliveries"])).select(*schema.names)
