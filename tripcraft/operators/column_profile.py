"""Profile of every column of every monthly trip file, from one scan of the trips.

Distinct values are counted by HyperLogLog sketches. They are small, merge between
tasks and stay exact while a column has few values, so neither a hot file nor a column
of billions of different values needs a shuffle of the values themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 2 ** 13 buckets: a standard error of about one percent.
SKETCH_BITS = 13

# Output columns for the extremes of each kind of column.
KINDS = {"number": "double", "time": "timestamp_ntz", "text": "string"}


def _kind(dtype: T.DataType) -> str | None:
    if isinstance(dtype, T.NumericType):
        return "number"
    if isinstance(dtype, T.StringType):
        return "text"
    return "time" if isinstance(dtype, T.TimestampNTZType) else None


def _measures(field: T.StructField, sketch_bits: int) -> Column:
    """Null count, distinct count and extremes of one column, the extremes in the fields of their kind."""
    value, own = F.col(field.name), _kind(field.dataType)
    distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(sketch_bits)))
    extremes = [(pick(value).cast(kind) if kind_name == own else F.lit(None).cast(kind)).alias(f"{side}_{kind_name}")
                for kind_name, kind in KINDS.items() for side, pick in (("min", F.min), ("max", F.max))]
    return F.struct(F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"),
                    F.count_if(value.isNull()).alias("nulls"), F.coalesce(distinct, F.lit(0)).alias("distinct_values"),
                    *extremes)


def column_profile(trips: DataFrame, file_column: str = "landed_file", sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """One row per file and column: rows, nulls, estimated distinct values, smallest and largest value.

    The extremes stand in the columns of their kind: numbers, times or text (in
    code-point order). They are null for other kinds and where a file has no value.
    """
    fields = [f for f in trips.schema.fields if f.name != file_column]
    measured = trips.groupBy(file_column).agg(*[_measures(f, sketch_bits).alias(f"c{i}") for i, f in enumerate(fields)])
    return measured.select(file_column, F.explode(F.array(*[f"c{i}" for i in range(len(fields))])).alias("c")) \
        .select(file_column, "c.*")


# The same result as DuckDB SQL for the tests, with exact distinct counts; {columns} is one SELECT per column.
HAIL_COLUMN_PROFILE_PART_SQL = """
SELECT landed_file, '{name}' AS column_name, count(*) AS rows, count(*) - count("{name}") AS nulls,
       count(DISTINCT "{name}") AS distinct_values, {extremes}
FROM hail_trips GROUP BY landed_file"""


def column_profile_sql(schema: T.StructType, file_column: str = "landed_file") -> str:
    """The statement for all columns of ``schema``."""
    parts = []
    for field in schema.fields:
        if field.name != file_column:
            own = _kind(field.dataType)
            types = {"number": "DOUBLE", "time": "TIMESTAMP", "text": "VARCHAR"}
            extremes = ", ".join(
                f'CAST({side}("{field.name}") AS {types[kind]})' if kind == own else f"CAST(NULL AS {types[kind]})"
                for kind in KINDS for side in ("min", "max"))
            parts.append(HAIL_COLUMN_PROFILE_PART_SQL.format(name=field.name, extremes=extremes))
    return "\nUNION ALL".join(parts)
