"""Row order of the reports whose order is part of their definition."""

import pytest

from tripcraft.plans import bike, hail

LOW = float("-inf")


def _asc(v):
    return LOW if v is None else v


def _desc_nulls_last(v):
    return LOW if v is None else -v


ASCENDING = {
    hail.volume_monthly: ("year", "month"),
    hail.volume_yearly: ("year",),
    hail.volume_weekday: ("year", "weekday"),
    hail.duration_monthly: ("year", "month"),
    hail.duration_yearly: ("year",),
    hail.volume_yearly_calendar_days: ("year",),
}
NEWEST_FIRST = {
    hail.volume_monthly_company: ("month", "company"),
    hail.volume_yearly_company: ("company",),
    hail.volume_hour_band: ("hour_band",),
    hail.duration_monthly_company: ("month", "company"),
    hail.duration_yearly_company: ("company",),
    hail.volume_yearly_company_daily_avg: ("company",),
    hail.volume_hour_band_daily_avg: ("hour_band",),
}


@pytest.mark.parametrize("query", list(ASCENDING), ids=lambda q: q.__name__)
def test_ascending_with_nulls_first(spark, data_root, query):
    keys = ASCENDING[query]
    rows = query(spark, f"{data_root}/odd").collect()
    order = [tuple(_asc(r[k]) for k in keys) for r in rows]
    assert order == sorted(order)


@pytest.mark.parametrize("query", list(NEWEST_FIRST), ids=lambda q: q.__name__)
def test_newest_year_first(spark, data_root, query):
    rest = NEWEST_FIRST[query]
    rows = query(spark, f"{data_root}/odd").collect()
    # Year descending with nulls last, then the other keys ascending with nulls first.
    order = [(0 if r.year is None else -1, _desc_nulls_last(r.year) if r.year is not None else 0,
              *[("" if r[k] is None else "~" + str(r[k])) if isinstance(r[k], str) or r[k] is None
                else r[k] for k in rest]) for r in rows]
    assert [o[:2] for o in order] == sorted(o[:2] for o in order)
    for year in {r.year for r in rows}:
        group = [o[2:] for r, o in zip(rows, order) if r.year == year]
        assert group == sorted(group)


@pytest.mark.parametrize("query", [bike.bike_by_year, bike.bike_by_month, bike.bike_by_year_month,
                                   bike.bike_by_hour], ids=lambda q: q.__name__)
def test_bike_counts_sorted_by_key(spark, data_root, query):
    keys = [r[0] for r in query(spark, f"{data_root}/odd").collect()]
    assert keys == sorted(keys)
