"""Approximate queries against exact answers computed by DuckDB."""

import math
from collections import defaultdict

from tests.oracle import duckdb_rows
from tripcraft.operators import sketches
from tripcraft.plans import hail


def test_quantiles_within_rank_bound(spark, data_root):
    folder = f"{data_root}/sf0.01"
    values = defaultdict(list)
    for year, month, minutes in duckdb_rows(sketches.EXACT_MINUTES_BY_MONTH_SQL, folder):
        values[(year, month)].append(minutes)
    result = hail.hail_duration_quantiles(spark, folder).collect()
    assert len(result) >= len(values)
    for row in result:
        group = sorted(values.get((row.year, row.month), []))
        assert row.trips == len(group)
        if not group:
            assert row.p50_minutes is None and row.p90_minutes is None
            continue
        for q, got in ((0.5, row.p50_minutes), (0.9, row.p90_minutes)):
            below = sum(1 for v in group if v < got)
            upto = sum(1 for v in group if v <= got)
            target = q * len(group)
            # Some rank of ``got`` (ties in any order) lies within 1% of the target.
            assert below - 0.01 * len(group) <= target <= upto + 0.01 * len(group)


def test_distinct_pairs_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duckdb_rows(sketches.EXACT_OD_PAIRS_SQL, folder)}
    result = hail.hail_distinct_od_pairs_approx(spark, folder).collect()
    assert len(result) == len(exact)
    for row in result:
        trips, pairs = exact[(row.year, row.month)]
        assert row.trips == trips
        assert abs(row.od_pairs - pairs) <= 0.05 * pairs


def test_sample_size_per_month(spark, data_root):
    folder = f"{data_root}/sf0.1"
    raw = hail.hail_raw(spark, folder)
    sample = hail.hail_trip_sample(spark, folder)
    assert sample.columns == raw.columns
    from pyspark.sql import functions as F
    key = [F.year("pickup_datetime").alias("y"), F.month("pickup_datetime").alias("m")]
    totals = {(r.y, r.m): r["count"] for r in raw.groupBy(*key).count().collect()}
    kept = {(r.y, r.m): r["count"] for r in sample.groupBy(*key).count().collect()}
    for group, n in totals.items():
        k = kept.get(group, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    # No row appears more often than it occurs in the input.
    assert sample.exceptAll(raw).count() == 0
