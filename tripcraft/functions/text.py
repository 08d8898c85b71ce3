"""Splitting of comma-separated text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(value: Column) -> Column:
    """Comma split of a line without its final carriage return and trailing empty fields.

    Quotes are not special, so a quoted comma splits a field in two. An empty
    line gives one empty field.
    """
    line = F.regexp_replace(value, r"\r\z", "")
    return F.split(F.regexp_replace(line, r",+\z", ""), ",")
