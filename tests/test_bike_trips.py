"""The typed bike trip table and moved bikes, against a plain Python reading of the same lines."""

import datetime
import re
from collections import Counter

import pytest

from tripcraft.operators.bike_trips import TRIP_COLUMNS, relocations, typed_bike_lines
from tripcraft.plans import bike

NEW = "ride_id bike_type started_at ended_at start_name start_id end_name end_id start_lat start_lng end_lat end_lng rider_type"
OLD = "- started_at ended_at start_id start_name start_lat start_lng end_id end_name end_lat end_lng bike_id rider_type " \
      "birth_year gender"


def fields_plainly(line):
    fields, quotes = [""], 0
    for c in line.removesuffix("\r"):
        quotes += c == '"'
        if c == "," and quotes % 2 == 0:
            fields.append("")
        else:
            fields[-1] += c
    return [f[1:-1] if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]


def trip_plainly(line):
    """The trip's columns, or None for a line that isn't one."""
    fields = fields_plainly(line or "")
    names = {13: NEW, 15: OLD}.get(len(fields), "").split()
    trip = dict.fromkeys(TRIP_COLUMNS) | {n: f or None for n, f in zip(names, fields) if n != "-"}
    for name, kind in TRIP_COLUMNS.items():
        if kind == "timestamp_ntz":
            text = (trip[name] or "")[:19]
            try:
                trip[name] = datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if len(text) == 19 else None
            except ValueError:
                trip[name] = None
        elif kind != "string":
            number = re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", trip[name] or "", re.ASCII)
            trip[name] = (int if kind == "int" else float)(float(number[0])) if number else None
    trip["rider_type"] = {"Subscriber": "member", "Customer": "casual"}.get(trip["rider_type"], trip["rider_type"])
    start, end = trip["started_at"], trip["ended_at"]
    return tuple(trip.values()) if start and end and end > start else None


def moves_plainly(trips):
    at = {name: i for i, name in enumerate(TRIP_COLUMNS)}
    by_bike = {}
    for t in trips:
        if t[at["bike_id"]] is not None:
            by_bike.setdefault(t[at["bike_id"]], set()).add(
                tuple(t[at[x]] for x in ("started_at", "ended_at", "start_name", "end_name")))
    moves = []
    for bike_id, own in by_bike.items():
        own = sorted(own, key=lambda t: (*t[:2], *((x is not None, x or "") for x in t[2:])))
        for (_, left, _, a), (found, _, b, _) in zip(own, own[1:]):
            if found >= left and None not in (a, b) and a != b:
                moves.append((bike_id, a, b, left, found))
    return moves


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_a_plain_reading(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    lines = bike.bike_lines(spark, path).collect()
    expected = Counter((*trip, r.source_file) for r in lines if (trip := trip_plainly(r.value)))
    assert Counter(map(tuple, bike.bike_trip_table(spark, path).collect())) == expected != Counter()
    assert Counter(map(tuple, bike.bike_relocations(spark, path).collect())) == Counter(moves_plainly(expected))


def test_quotes_and_reasons(spark):
    old = '60,"2020-03-01 08:00:00.1","2020-03-01 08:10:00.2",7,"Elm, ""the"" old",40.5,x,9,"Oak",,-74,"B1","Customer",1990,1\r'
    new = "R,classic,2021-03-01 08:00:00,2021-03-01 08:10:00,Elm,E1,,,1,2,,,member"
    lines = [old, new, new.replace("08:10", "08:00"), new.replace("2021-03-01 08:10:00", "soon"), new + ",", "", None,
             "ride_id,bike,started_at,ended_at,a,b,c,d,e,f,g,h,i"]
    rows = typed_bike_lines(spark.createDataFrame([(x, "f") for x in lines], "value string, source_file string"))
    found = {r.value: r for r in rows.collect()}
    assert [found[x].outcome for x in lines] == ["kept", "kept", "non_positive", "bad_timestamp", "field_count",
                                                 "field_count", "field_count", "header"]
    first = found[old]
    assert (first.start_name, first.start_lng, first.end_lat, first.rider_type, first.birth_year) == \
        ('Elm, ""the"" old', None, None, "casual", 1990)
    assert typed_bike_lines(rows.select("value", "source_file").where("false")).count() == 0


def test_moves_across_months(spark):
    at = lambda month, hour: datetime.datetime(2020, month, 1, hour)
    rides = [("b", at(1, 8), at(1, 9), "Elm", "Oak"), ("b", at(1, 8), at(1, 9), "Elm", "Oak"),
             ("b", at(4, 8), at(4, 9), "Fir", "Elm"), ("b", at(4, 9), at(4, 10), "Elm", None),
             ("b", at(5, 9), at(5, 10), "Oak", "Oak"), (None, at(6, 9), at(6, 10), "Elm", "Oak")]
    trips = spark.createDataFrame(rides, "bike_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
                                         "start_name string, end_name string")
    assert list(map(tuple, relocations(trips).collect())) == [("b", "Oak", "Fir", at(1, 9), at(4, 8))]
