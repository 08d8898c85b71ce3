"""Comparison of Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("hail_trips", "bike_lines", "taxi_zones", "hail_bases")


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _same(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return abs(x - y) <= rel * max(1.0, abs(y))
    return x == y


def _key(row: tuple) -> tuple:
    return tuple((v is None, repr(type(v).__name__), repr(round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Equal as multisets of rows, floats within ``rel``."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    b = sorted(expected, key=_key)
    for r, s in zip(a, b):
        assert len(r) == len(s) and all(_same(x, y, rel) for x, y in zip(r, s)), f"{r} != {s}"
