"""Row labels of the enrichment: company, total fee and three-hour band."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Licence number -> company name; any other licence, or none, is "Others".
COMPANY_BY_LICENCE = {"HV0003": "Uber", "HV0005": "Lyft"}
OTHER_COMPANY = "Others"

# Fee parts paid by the passenger, summed in this order (tips included, driver pay not).
FEE_COLUMNS = ("base_passenger_fare", "tolls", "bcf", "sales_tax",
               "congestion_surcharge", "airport_fee", "tips")


def company_label(licence: Column, mapping: Mapping[str, str] = COMPANY_BY_LICENCE,
                  other: str = OTHER_COMPANY) -> Column:
    """Company name of an exact licence match; case and spaces matter, null is ``other``."""
    expr = None
    for code, name in mapping.items():
        expr = F.when(licence == code, name) if expr is None else expr.when(licence == code, name)
    return F.lit(other) if expr is None else expr.otherwise(other)


def total_fee(columns: Sequence[str] = FEE_COLUMNS) -> Column:
    """Left-to-right sum of the fee parts with each null taken as 0."""
    parts = [F.coalesce(F.col(c), F.lit(0.0)) for c in columns]
    total = parts[0]
    for part in parts[1:]:
        total = total + part
    return total


def hour_band(hour: Column, width: int = 3) -> Column:
    """Half-open band of the day such as '0-3' or '21-24'; a null hour falls in the last band."""
    low = hour - hour % width
    label = F.concat(low.cast("string"), F.lit("-"), (low + width).cast("string"))
    last = 24 - 24 % width if 24 % width else 24 - width
    return F.coalesce(label, F.lit(f"{last}-{last + width}"))
