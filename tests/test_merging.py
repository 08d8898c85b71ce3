"""Merging small files keeps every row, leaves other partitions alone and never breaks the table."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripcraft.sinks import merge_small_files, merging, store_table, stored_table


def content(spark, root):
    return Counter(tuple(r)[:-1] for r in stored_table(spark, root).collect())


def files(spark, root):
    """Rows of each file by partition."""
    found = {}
    for r in stored_table(spark, root).groupBy("year", "month", "data_file").count().collect():
        found.setdefault((r.year, r.month), {})[r.data_file] = r["count"]
    return found


@pytest.fixture()
def table(spark, scratch_dir):
    """Many small files in one month and in the partition of rows without a month, one file in another month."""
    rows = spark.range(400, numPartitions=8).select(
        F.when(F.col("id") < 300, 2021).alias("year"), F.when(F.col("id") < 300, 3).alias("month"),
        (F.col("id") % 3).alias("landed"), F.floor(F.col("id") / 2).alias("x"))
    other = spark.range(7, numPartitions=1).selectExpr("2021 as year", "4 as month", "1L as landed", "id as x")
    root = f"{scratch_dir}/t"
    store_table(rows.union(other), root, max_rows=10, apart="landed")
    assert content(spark, root) == Counter(map(tuple, rows.union(other).collect()))
    assert stored_table(spark, root).groupBy("data_file").agg(F.count_distinct("landed").alias("n")).where("n > 1").count() == 0
    return root


@pytest.mark.parametrize("target", [10, 64, 1000])
def test_merging_keeps_all_rows(spark, table, target):
    rows, before = content(spark, table), files(spark, table)
    merge_small_files(spark, table, target)
    after = files(spark, table)
    assert content(spark, table) == rows and after[2021, 4] == before[2021, 4]
    for found in after.values():
        assert max(found.values()) <= target and len(found) <= 2 * sum(found.values()) / target + 1
    assert merge_small_files(spark, table, target) == 0 and files(spark, table) == after
    merge_small_files(spark, table, 5)  # larger files than wanted are divided
    assert content(spark, table) == rows and max(n for f in files(spark, table).values() for n in f.values()) <= 5


def test_a_merge_that_stops_leaves_the_table(spark, table, monkeypatch):
    before = files(spark, table)

    def stopped(*_):
        raise RuntimeError("stopped before the switch")
    monkeypatch.setattr(merging, "_publish", stopped)
    with pytest.raises(RuntimeError):
        merge_small_files(spark, table, 1000)
    assert files(spark, table) == before
    monkeypatch.undo()
    assert merge_small_files(spark, table, 1000) == 2 and files(spark, table) != before


def test_empty_and_missing_tables(spark, scratch_dir):
    none = spark.createDataFrame([], "year int, month int, x long")
    store_table(none, f"{scratch_dir}/none")
    assert merge_small_files(spark, f"{scratch_dir}/none") == 0 and stored_table(spark, f"{scratch_dir}/none").count() == 0
    with pytest.raises(FileExistsError):
        store_table(none, f"{scratch_dir}/none")
    with pytest.raises(FileNotFoundError):
        merge_small_files(spark, f"{scratch_dir}/missing")
