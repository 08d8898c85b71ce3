"""Joins against lookup tables.

A lookup read from files has a known size, so Spark broadcasts it while that lies
under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides beyond it.
Callers aggregate the trips by the join key first wherever they can, so the join
input is bounded by the number of keys and calendar periods, not by the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_lookup(facts: DataFrame, lookup: DataFrame, on, how: str = "left") -> DataFrame:
    """``facts`` with the columns of ``lookup``; rows without an entry keep nulls."""
    return facts.join(lookup, on=on, how=how)
