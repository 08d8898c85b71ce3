"""Monthly trip forecast per company, and how far it can be trusted.

The trips are summed up to one row per company and month; only these short series
are modelled. A series is read as trips per day, since months differ in length. First
the last change of level is searched, going back month by month: a month belongs to
the present level as long as it differs from the mean of the later ones by no more
than chance and a fifth. From there on, exponential smoothing follows level and trend,
and the trend fades out over the months ahead. Collapses, recoveries and companies that
leave the market are thus followed within a month or two.
"""

from __future__ import annotations

import calendar
import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.functions import month_text

# Weight of the newest month in level and trend, and what is left of a trend one month on.
LEVEL, TREND, FADING = 0.6, 0.3, 0.8
# A month has another level beyond so many standard deviations of its count and this change.
CHANCE, CHANGE = 3.0, 0.2


def _days(month: int) -> int:
    """Days of a month counted from year 0."""
    return calendar.monthrange(month // 12, month % 12 + 1)[1]


def month_number(text: str) -> int:
    """Months since year 0 of 'yyyy-MM'."""
    return int(text[:4]) * 12 + int(text[5:]) - 1


def level_start(trips: Sequence[int], days: Sequence[int]) -> int:
    """Place of the first month on the present level."""
    start = len(trips) - 1
    while start > 0:
        expected = sum(trips[start:]) / sum(days[start:]) * days[start - 1]
        found = trips[start - 1]
        # The square root of a count has the same spread whatever its size.
        spread = math.sqrt(1 + days[start - 1] / sum(days[start:])) / 2
        apart = abs(math.sqrt(found + 3 / 8) - math.sqrt(expected + 3 / 8)) / spread
        if apart > CHANCE and abs(math.log((found + 1) / (expected + 1))) > CHANGE:
            break
        start -= 1
    return start


def forecast_series(trips: Sequence[int], first: int, horizon: int) -> list[float]:
    """Trips of the ``horizon`` months after a series that starts in month ``first``."""
    days = [_days(first + k) for k in range(len(trips) + horizon)]
    start = level_start(trips, days[:len(trips)])
    level, trend = trips[start] / days[start], 0.0
    for n, d in zip(trips[start + 1:], days[start + 1:]):
        before = level
        level = LEVEL * n / d + (1 - LEVEL) * (level + FADING * trend)
        trend = TREND * (level - before) + (1 - TREND) * FADING * trend
    ahead = [sum(FADING ** k for k in range(1, step + 1)) for step in range(1, horizon + 1)]
    return [max(0.0, level + trend * a) * d for a, d in zip(ahead, days[len(trips):])]


def _monthly(trips: DataFrame, first: str, last: str) -> DataFrame:
    """Trips per company and month number within the range; months without any are absent."""
    number = F.col("year") * 12 + F.col("month") - 1
    return trips.select("company", number.alias("t")).where(F.col("t").between(month_number(first), month_number(last))) \
        .groupBy("company", "t").agg(F.count(F.lit(1)).alias("trips"))


def _filled(own: pd.DataFrame, first: int, last: int) -> list[int]:
    return own.set_index("t")["trips"].reindex(range(first, last + 1), fill_value=0).tolist()


def monthly_volume_forecast(trips: DataFrame, horizon: int = 6, first: str = "2019-02",
                            last: str = "2022-06") -> DataFrame:
    """``company``, ``month`` ('yyyy-MM'), ``step`` and ``forecast_trips`` for the months after ``last``.

    Learns from all enriched trips from ``first`` to ``last``; months without trips count as 0.
    """
    start, end = month_number(first), month_number(last)

    def ahead(own: pd.DataFrame) -> pd.DataFrame:
        found = forecast_series(_filled(own, start, end), start, horizon)
        return pd.DataFrame({"company": own["company"].iloc[0], "t": range(end + 1, end + 1 + horizon),
                             "step": range(1, horizon + 1), "forecast_trips": found})

    # One row for each company and month reaches a task.
    found = _monthly(trips, first, last).groupBy("company").applyInPandas(
        ahead, "company string, t int, step int, forecast_trips double")
    return found.select("company", month_text(F.floor(F.col("t") / 12), F.col("t") % 12 + 1).alias("month"), "step",
                        "forecast_trips")


def backtest(trips: DataFrame, months: int = 12, first: str = "2019-02", last: str = "2022-06") -> DataFrame:
    """The last ``months`` months, each forecast from the months before it.

    One row per company and month: ``trips``, ``month_before`` (its trips) and ``forecast_trips``.
    """
    start, end = month_number(first), month_number(last)

    def past(own: pd.DataFrame) -> pd.DataFrame:
        series = _filled(own, start, end)
        tested = range(len(series) - months, len(series))
        return pd.DataFrame({
            "company": own["company"].iloc[0], "t": [start + k for k in tested], "trips": [series[k] for k in tested],
            "month_before": [series[k - 1] for k in tested],
            "forecast_trips": [forecast_series(series[:k], start, 1)[0] for k in tested]})

    found = _monthly(trips, first, last).groupBy("company").applyInPandas(
        past, "company string, t int, trips long, month_before long, forecast_trips double")
    return found.select("company", month_text(F.floor(F.col("t") / 12), F.col("t") % 12 + 1).alias("month"), "trips",
                        "month_before", "forecast_trips")


def backtest_errors(tested: DataFrame) -> DataFrame:
    """Mean absolute errors per company: of the forecasts, and of repeating the month before."""
    return tested.groupBy("company").agg(
        F.sum("trips").alias("trips"), F.avg(F.abs(F.col("trips") - F.col("month_before"))).alias("baseline_mae"),
        F.avg(F.abs(F.col("trips") - F.col("forecast_trips"))).alias("mae"))
