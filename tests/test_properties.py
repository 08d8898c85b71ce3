"""Property tests: Spark expressions against plain-Python statements of the same rules."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripcraft.functions import hour_band, trip_minutes
from tripcraft.functions.text import split_fields

EPOCH = dt.datetime(1970, 1, 1)
times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1995, 1, 1), max_value=dt.datetime(2030, 12, 31)))


def _minutes(p, d):
    if p is None or d is None:
        return None
    whole = lambda t: math.floor((t - EPOCH).total_seconds())
    return math.floor((whole(d) - whole(p)) / 60)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(times, times), min_size=1, max_size=300))
def test_trip_minutes_and_band(spark, pairs):
    df = spark.createDataFrame(pairs, "p timestamp_ntz, d timestamp_ntz")
    got = df.select(trip_minutes(F.col("p"), F.col("d")).alias("m"),
                    hour_band(F.hour("p")).alias("band")).collect()
    for (p, d), row in zip(pairs, got):
        assert row.m == _minutes(p, d)
        low = None if p is None else p.hour - p.hour % 3
        assert row.band == ("21-24" if low is None else f"{low}-{low + 3}")


fields = st.text(alphabet=st.sampled_from(['a', '1', ' ', '"', 'é', ',']), max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(fields, st.booleans()), min_size=1, max_size=200))
def test_split_drops_final_return_and_trailing_empties(spark, lines):
    values = [text + ("\r" if cr else "") for text, cr in lines]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r.f for r in df.select(split_fields(F.col("value")).alias("f")).collect()]
    for value, parts in zip(values, got):
        line = value[:-1] if value.endswith("\r") else value
        expected = line.split(",")
        while len(expected) > 1 and expected[-1] == "":
            expected.pop()
        assert parts == expected


def _pct_reference(values):
    out, prev, first = [], None, True
    for v in values:
        if first or prev is None or prev == 0:
            out.append(None)
        else:
            diff = 0 if v is None else v - prev
            out.append(diff / prev * 100)
        prev, first = v, False
    return out


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(min_value=1, max_value=500),
                       st.one_of(st.none(), st.integers(min_value=-3, max_value=50)), min_size=1, max_size=60))
def test_pct_change_matches_reference(spark, series):
    from tripcraft.functions import pct_change
    rows = sorted(series.items())
    df = spark.createDataFrame(rows, "period int, value long")
    got = [r.pct for r in df.select("period", pct_change("value", ["period"]).alias("pct"))
           .orderBy("period").collect()]
    assert got == _pct_reference([v for _, v in rows])
