"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits below the partition number in the ids that Spark numbers rows with.
ROW_BITS = 33


def stored_in_order(rows: DataFrame, order: list[Column], path: str) -> DataFrame:
    """``rows`` written to ``path`` sorted by ``order``, with ``rank`` from 1.

    All tasks sort, each a range of its own. The rows before a range are then known
    from the size of the earlier ones, so only one number per range is ordered in one
    place. Ties that ``order`` leaves are broken arbitrarily.
    """
    rows.orderBy(*order).withColumn("rank", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    part = F.shiftright("rank", ROW_BITS).alias("part")
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = stored.groupBy(part).agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return stored.withColumn("part", part).join(ranges, "part").withColumn(
        "rank", F.col("before") + F.col("rank").bitwiseAND((1 << ROW_BITS) - 1) + 1).drop("part", "before")
