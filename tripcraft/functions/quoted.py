"""Splitting of comma-separated lines whose quoted fields may hold commas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_fields(value: Column) -> Column:
    """Fields of a line without its final carriage return; empty ones at the end count.

    A comma separates fields unless an odd number of double quotes stands before it.
    One pair of quotes around a field is dropped, any other quote stays.
    """
    # Between two quotes there is none, so a quote and a letter can mark what stood there:
    # "s for a separating comma, "q for a quote of the line.
    pieces = F.split(F.regexp_replace(value, r"\r\z", ""), '"', -1)
    marked = F.array_join(F.transform(pieces, lambda piece, i: F.when(
        i % 2 == 0, F.replace(piece, F.lit(","), F.lit('"s'))).otherwise(piece)), '"q')
    return F.transform(F.split(marked, '"s', -1), lambda x: _without_quotes(F.replace(x, F.lit('"q'), F.lit('"'))))


def _without_quotes(field: Column) -> Column:
    around = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.when(around, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(field)
