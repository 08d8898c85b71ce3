"""Column builders: pure Spark expressions shared by the operators."""

from tripcraft.functions.calendar import (
    calendar_columns,
    epoch_seconds,
    month_text,
    parse_wallclock,
    seconds_between,
    trip_minutes,
)
from tripcraft.functions.change import (
    DAYS_BY_YEAR,
    DAYS_IN_MONTH,
    MONTHS_BY_YEAR,
    WEEKS_BY_YEAR,
    by_year,
    pct_change,
    previous,
)
from tripcraft.functions.text import split_fields
from tripcraft.functions.labels import (
    COMPANY_BY_LICENCE,
    FEE_COLUMNS,
    company_label,
    hour_band,
    total_fee,
)

__all__ = [
    "COMPANY_BY_LICENCE", "DAYS_BY_YEAR", "DAYS_IN_MONTH", "FEE_COLUMNS", "MONTHS_BY_YEAR",
    "WEEKS_BY_YEAR", "by_year", "calendar_columns", "company_label", "epoch_seconds",
    "hour_band", "month_text", "parse_wallclock", "pct_change", "previous", "seconds_between",
    "split_fields", "total_fee", "trip_minutes",
]
