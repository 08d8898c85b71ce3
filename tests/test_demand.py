"""Demand forecasts, their ranks, and the stored model."""

import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripcraft.models.demand import MODEL_SCHEMA, busiest_cells, forecast_demand, train_demand
from tripcraft.operators.ranks import stored_in_order

DAY = datetime.date(2022, 5, 2)  # a Monday


@pytest.fixture()
def zones(spark):
    return spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "location_id long, borough string")


def test_ranks_equal_a_single_sort(spark, scratch_dir):
    rows = spark.range(5000, numPartitions=7).select((F.col("id") * 7919 % 613).alias("a"), "id")
    order = [F.desc("a"), F.asc("id")]
    ranked = stored_in_order(rows, order, f"{scratch_dir}/ranked")
    expected = rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    assert sorted(map(tuple, ranked.select("a", "id", "rank").collect())) == sorted(map(tuple, expected.collect()))
    assert stored_in_order(rows.where("false"), order, f"{scratch_dir}/none").count() == 0


def test_forecasts_of_a_weekly_pattern(spark, zones, scratch_dir):
    # Made-up trips: for 40 weeks, 5 on Mondays at 8 in zone 1, one on Sundays at 20 in zone 2.
    rows = [(datetime.datetime(2022, 5, 2, 8) - datetime.timedelta(weeks=w), 1) for w in range(1, 41) for _ in range(5)] \
        + [(datetime.datetime(2022, 5, 1, 20) - datetime.timedelta(weeks=w), 2) for w in range(40)]
    trips = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, PULocationID long")
    train_demand(trips, zones, DAY, borough_trips=0.0).write.parquet(f"{scratch_dir}/model")
    model = spark.read.schema(MODEL_SCHEMA).parquet(f"{scratch_dir}/model")
    cells = forecast_demand(model, zones, DAY, DAY + datetime.timedelta(days=6))
    assert cells.count() == 7 * 24 * 3
    found = {(r.date, r.hour, r.location_id): r.forecast for r in cells.where("forecast > 0").collect()}
    assert found == {(DAY, 8, 1): pytest.approx(5, rel=0.03),
                     (DAY + datetime.timedelta(days=6), 20, 2): pytest.approx(1, rel=0.03)}
    # Zones near each other share their borough's pattern, and a zone without trips expects none.
    shared = {(r.location_id, r.hour) for r in train_demand(trips, zones, DAY).where("pickups > 0").collect()}
    assert shared == {(1, 8), (1, 20), (2, 8), (2, 20)}


def test_without_any_trip(spark, zones, scratch_dir):
    none = spark.createDataFrame([], "pickup_datetime timestamp_ntz, PULocationID long")
    cells = forecast_demand(train_demand(none, zones, DAY), zones, DAY, DAY)
    ranked = stored_in_order(cells, [F.desc("forecast"), F.asc("hour"), F.asc("location_id")], f"{scratch_dir}/cells")
    assert tuple(busiest_cells(ranked, none).first()) == (72, 0, None)
