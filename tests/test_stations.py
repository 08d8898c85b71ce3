"""Station list and shortfall on hand-worked lines of both layouts."""

import datetime

from tripcraft.operators.bike_clean import classify_bike_lines, kept_lines
from tripcraft.operators.stations import station_registry, station_shortfall, station_uses


def old(start, end, a, b, lat="40.5"):
    return (f'60,"2020-03-01 {start}.1230","2020-03-01 {end}.0000",{a[0]},"{a[1]}",{lat},-73.5,{b[0]},"{b[1]}",41.0,-74.0,'
            '9,"Subscriber",1990,1')


def new(start, end, a, b, lat="40.7"):
    return f"R,classic_bike,2021-03-01 {start},2021-03-01 {end},{a[1]},{a[0]},{b[1]},{b[0]},{lat},-73.5,,,member"


def kept(spark, lines):
    return kept_lines(classify_bike_lines(spark.createDataFrame([(x, "f") for x in lines],
                                                                "value string, source_file string")))


def test_registry_by_hand(spark):
    elm, oak = ("7", "Elm"), ("9", "Oak")
    lines = [old("08:00:00", "08:10:00", elm, oak), old("08:00:00", "08:10:00", ("10", "Elm"), oak, "40.6"),
             new("09:00:00", "09:30:00", ("E1", "Elm"), ("", "")), new("07:00:00", "07:30:00", ("", "Elm"), elm, "x")]
    found = {r.station_name: tuple(r)[1:] for r in station_registry(station_uses(kept(spark, lines))).collect()}
    at = lambda *x: datetime.datetime(*x)
    # Ids 7 and 10 tie once each in the older layout: "10" comes first in code-point order. So do 7 and E1.
    assert found["Elm"] == ("10", "7", 40.6, -73.5, 4, 1, at(2020, 3, 1, 8), at(2021, 3, 1, 9))
    assert found["Oak"] == ("9", None, 41.0, -74.0, 0, 2, at(2020, 3, 1, 8, 10), at(2020, 3, 1, 8, 10))
    assert set(found) == {"Elm", "Oak"}
    assert station_registry(station_uses(kept(spark, []))).count() == 0


def test_shortfall_by_hand(spark):
    elm, oak = ("7", "Elm"), ("9", "Oak")
    lines = [new("08:00:00", "08:10:00", elm, oak), new("08:05:00", "08:20:00", elm, oak),
             new("08:10:00", "08:30:00", oak, elm),  # leaves Oak in the second in which a bike arrives
             new("09:00:00", "09:01:00", elm, ("", "")), new("23:59:00", "23:59:30", oak, elm)]
    found = {r.station_name: tuple(r)[2:] for r in station_shortfall(kept(spark, lines)).collect()}
    # Elm: -1, -2 at 08:05, -1, -2 at 09:00, -1. Oak: 0 at 08:10, 1, 0.
    assert found == {"Elm": (3, 2, 2, datetime.datetime(2021, 3, 1, 8, 5)), "Oak": (2, 2, 0, None)}
