"""Period-on-period change and the fixed calendar divisors of the volume reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Days per month used for every monthly daily average.
DAYS_IN_MONTH = 30
# Months, days and weeks of trip data per year, as the volume reports fix them
# (2019 starts in February, 2022 ends in June; other years get no divisor).
MONTHS_BY_YEAR = {2019: 11, 2020: 12, 2021: 12, 2022: 6}
DAYS_BY_YEAR = {2019: 333, 2020: 365, 2021: 365, 2022: 180}
WEEKS_BY_YEAR = {2019: 48, 2020: 52, 2021: 52, 2022: 26}


def by_year(year: Column, table: Mapping[int, int | float]) -> Column:
    """Look a year up in a small constant table; years not in it give null."""
    expr = None
    for key, value in table.items():
        expr = F.when(year == key, F.lit(value)) if expr is None else expr.when(year == key, F.lit(value))
    return expr


def previous(value: str | Column, order_by: Sequence[str | Column],
             partition_by: Sequence[str] = ()) -> Column:
    """Value of the previous row in ``order_by`` order; null on the first row."""
    value = F.col(value) if isinstance(value, str) else value
    return F.lag(value).over(Window.partitionBy(*partition_by).orderBy(*order_by))


def pct_change(value: str | Column, order_by: Sequence[str | Column],
               partition_by: Sequence[str] = ()) -> Column:
    """Percent change of ``value`` on the previous row in ``order_by`` order.

    Null on the first row. The difference is taken as 0 when it is null (so a
    null value after a non-zero one gives 0.0), and the result is null when
    the previous value is null or zero. Periods absent from the data are
    skipped over, not filled. Without ``partition_by`` this is a single
    window over an already aggregated, small report.
    """
    value = F.col(value) if isinstance(value, str) else value
    prev = previous(value, order_by, partition_by)
    diff = F.coalesce(value - prev, F.lit(0))
    return F.try_divide(diff, prev) * 100
