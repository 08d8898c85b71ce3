"""Readers and coverage over small files built by the tests."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from tripcraft.operators.quality import month_coverage
from tripcraft.sources import read_hail_trips


def test_coverage_flags_months_without_files(spark):
    # Files landed for 2019-02..2019-12, 2021-01..2021-12 and 2022-01..2022-05 only.
    months = ([f"2019-{m:02d}" for m in range(2, 13)] + [f"2021-{m:02d}" for m in range(1, 13)]
              + [f"2022-{m:02d}" for m in range(1, 6)])
    trips = spark.createDataFrame([(f"rideshare_trips_{m}.parquet",) for m in months for _ in range(2)],
                                  "landed_file string")
    result = {r.month: (r.trips, r.is_missing) for r in month_coverage(spark, trips).collect()}
    assert len(result) == 41
    missing = sorted(m for m, (_, flag) in result.items() if flag)
    assert missing == [f"2020-{m:02d}" for m in range(1, 13)] + ["2022-06"]
    assert all(result[m] == (2, False) for m in months)


def test_explicit_schema_reads_untyped_typed_and_absent_fee(spark, scratch_dir):
    pickup = pa.array([dt.datetime(2020, 1, 1, 8)], pa.timestamp("us"))
    files = {
        "rideshare_trips_2019-02.parquet": {"pickup_datetime": pickup, "airport_fee": pa.nulls(1, pa.null())},
        "rideshare_trips_2021-01.parquet": {"pickup_datetime": pickup, "airport_fee": pa.array([2.5])},
        "rideshare_trips_2019-03.parquet": {"pickup_datetime": pickup},
    }
    for name, columns in files.items():
        table = pa.table({**columns, "landed_file": pa.array([name])})
        pq.write_table(table, f"{scratch_dir}/{name}")
    rows = {r.landed_file: r for r in read_hail_trips(spark, scratch_dir).collect()}
    assert rows["rideshare_trips_2019-02.parquet"].airport_fee is None
    assert rows["rideshare_trips_2021-01.parquet"].airport_fee == 2.5
    assert rows["rideshare_trips_2019-03.parquet"].airport_fee is None
    assert all(r.pickup_datetime == dt.datetime(2020, 1, 1, 8) for r in rows.values())
