"""Cleaning of raw bike-share CSV lines in two layouts.

Lines are split on every comma (quotes are not special) after a final
carriage return and trailing empty fields are dropped. The field count picks
the layout:

* 15 fields (older files): times in fields 1 and 2, quoted and carrying a
  fraction; the 19 characters after the opening quote are used. Start
  coordinates in fields 5 and 6, end coordinates in 9 and 10.
* 13 fields (newer files): start time is field 2 as written, end time is the
  first 19 characters of field 3; coordinates in fields 8 to 11.

A line is rejected with the first reason that applies, tested in this order:
``field_count``, ``header`` (field 0 contains 'duration' in 15 fields or
'ride' in 13), ``bad_timestamp`` (not a valid 'yyyy-MM-dd HH:mm:ss') and
``non_positive`` (end not after start). Kept lines, duplicates included,
become typed trips; rejected lines go to a quarantine with their reason.

Everything is one narrow projection per line with no shuffle, so cleaning
scales with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.functions import parse_wallclock
from tripcraft.functions.text import split_fields

FIELD_COUNT = "field_count"
HEADER = "header"
BAD_TIMESTAMP = "bad_timestamp"
NON_POSITIVE = "non_positive"
REASONS = (FIELD_COUNT, HEADER, BAD_TIMESTAMP, NON_POSITIVE)

# Zero-based positions of (start time, end time, start lat, start lng, end lat, end lng).
LAYOUT_13 = (2, 3, 8, 9, 10, 11)
LAYOUT_15 = (1, 2, 5, 6, 9, 10)
COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")

NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def bike_layout(fields: Column) -> Column:
    """13 or 15 for the two known layouts, null for any other field count."""
    n = F.size(fields)
    return F.when(n.isin(13, 15), n)


def bike_is_header(fields: Column) -> Column:
    """A header line: field 0 contains 'duration' (15 fields) or 'ride' (13), case-sensitive."""
    n, first = F.size(fields), F.get(fields, 0)
    return ((n == 15) & first.contains("duration")) | ((n == 13) & first.contains("ride"))


def _layout_texts(fields: Column, positions: tuple[int, ...], quoted_times: bool) -> dict[str, Column]:
    start, end = F.get(fields, positions[0]), F.get(fields, positions[1])
    if quoted_times:
        start, end = F.substring(start, 2, 19), F.substring(end, 2, 19)
        end_cut = end
    else:
        end_cut = F.substring(end, 1, 19)
    texts = {"start_text": start, "end_text": end, "end_cut": end_cut}
    texts.update({f"{name}_text": F.get(fields, i) for name, i in zip(COORDINATES, positions[2:])})
    return texts


def bike_parse_13(fields: Column) -> dict[str, Column]:
    """Source texts of a 13-field line: the start time as written, the end time as
    written and cut to its first 19 characters (``end_cut``), and the coordinates."""
    return _layout_texts(fields, LAYOUT_13, quoted_times=False)


def bike_parse_15(fields: Column) -> dict[str, Column]:
    """Source texts of a 15-field line: both times are the 19 characters after the
    opening quote (dropping the fraction), and the coordinates."""
    return _layout_texts(fields, LAYOUT_15, quoted_times=True)


def bike_positive_duration(started_at: Column, ended_at: Column) -> Column:
    """The trip lasts at least one whole second."""
    return ended_at > started_at


def bike_line_guard(line: Column) -> Column:
    """Lines of cleaned text with at least two comma-separated fields."""
    return F.size(split_fields(line)) > 1


def bike_unify_layouts(rows13: DataFrame, rows15: DataFrame) -> DataFrame:
    """Trips parsed separately from each layout as one table, duplicates kept.

    ``classify_bike_lines`` reaches the same result in a single pass over the
    lines; this is for callers that parse the layouts apart.
    """
    return rows13.unionByName(rows15)


def classify_bike_lines(lines: DataFrame) -> DataFrame:
    """Parse every line and give it a rejection reason, null for kept lines.

    Output columns: ``value``, ``source_file``, ``fields`` (the split line),
    ``start_text`` and ``end_text`` (the time texts as written to the cleaned
    text form), the four coordinate texts, ``started_at``, ``ended_at``, the
    four coordinates as doubles, and ``reason``.
    """
    # The split is computed once per line: exploding a one-element array stops
    # the optimizer from inlining the split into every later expression.
    parsed = lines.select("value", "source_file",
                          F.explode(F.array(split_fields(F.col("value")))).alias("fields"))
    f = F.col("fields")
    n = F.size(f)
    is13, is15 = n == 13, n == 15
    p13, p15 = bike_parse_13(f), bike_parse_15(f)
    text = {name: F.when(is13, p13[name]).when(is15, p15[name]) for name in p13}
    texts = parsed.select("value", "source_file", "fields", *[c.alias(name) for name, c in text.items()],
                          bike_layout(f).alias("layout"))
    # Parse each time once per line; the one-element explode keeps the parsed
    # values from being re-derived inside the filters that test them.
    times = F.struct(parse_wallclock(F.col("start_text")).alias("started_at"),
                     parse_wallclock(F.col("end_cut")).alias("ended_at"))
    staged = texts.select("*", F.explode(F.array(times)).alias("t")).select(
        "value", "source_file", "fields", "start_text", "end_text",
        *[f"{k}_text" for k in COORDINATES], "t.started_at", "t.ended_at",
        *[number(F.col(f"{k}_text")).alias(k) for k in COORDINATES], "layout")
    reason = (F.when(F.col("layout").isNull(), F.lit(FIELD_COUNT))
              .when(bike_is_header(F.col("fields")), F.lit(HEADER))
              .when(F.col("started_at").isNull() | F.col("ended_at").isNull(), F.lit(BAD_TIMESTAMP))
              .when(~bike_positive_duration(F.col("started_at"), F.col("ended_at")), F.lit(NON_POSITIVE)))
    return staged.withColumn("reason", reason).drop("layout")


def number(text: Column) -> Column:
    """A decimal number, else null; a plain cast would also take '1d', '40.7f' and 'NaN'."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def _fail_on_reject() -> Column:
    message = F.concat(F.lit("rejected bike line ("), F.col("reason"), F.lit("): "), F.col("value"))
    return F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
        F.raise_error(message).cast("boolean"))


def kept_lines(classified: DataFrame, strict: bool = False) -> DataFrame:
    """Classified lines that pass every test; ``strict`` fails the job on the first reject."""
    if strict:
        return classified.where(_fail_on_reject())
    return classified.where(F.col("reason").isNull())


def clean_bike_trips(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Raw lines -> typed trips (started_at, ended_at and four coordinates)."""
    return kept_lines(classify_bike_lines(lines), strict).select(
        "started_at", "ended_at", *COORDINATES)


def rejected_bike_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: each rejected line, unchanged, with the first reason that rejects it."""
    return (classify_bike_lines(lines).where(F.col("reason").isNotNull())
            .select("value", "source_file", "reason"))


def clean_text(classified: DataFrame) -> Column:
    """Text form of a kept line: the six source strings joined by commas, then a tab."""
    parts = ["start_text", "end_text"] + [f"{k}_text" for k in COORDINATES]
    return F.concat(F.concat_ws(",", *[F.coalesce(F.col(p), F.lit("")) for p in parts]), F.lit("\t"))


# The same results as DuckDB SQL for the tests (over the bike_lines view): every line with its reason.
BIKE_CLASSIFIED_SQL = r"""
WITH s AS (
  SELECT value, source_file,
         string_split(regexp_replace(regexp_replace(value, '\r$', ''), ',+$', ''), ',') AS f
  FROM bike_lines),
p AS (
  SELECT *, len(f) AS n,
    CASE WHEN len(f) = 13 THEN f[3] WHEN len(f) = 15 THEN substr(f[2], 2, 19) END AS start_text,
    CASE WHEN len(f) = 13 THEN f[4] WHEN len(f) = 15 THEN substr(f[3], 2, 19) END AS end_text,
    CASE WHEN len(f) = 13 THEN substr(f[4], 1, 19) WHEN len(f) = 15 THEN substr(f[3], 2, 19) END AS end_cut,
    CASE WHEN len(f) = 13 THEN f[9] WHEN len(f) = 15 THEN f[6] END AS start_lat_text,
    CASE WHEN len(f) = 13 THEN f[10] WHEN len(f) = 15 THEN f[7] END AS start_lng_text,
    CASE WHEN len(f) = 13 THEN f[11] WHEN len(f) = 15 THEN f[10] END AS end_lat_text,
    CASE WHEN len(f) = 13 THEN f[12] WHEN len(f) = 15 THEN f[11] END AS end_lng_text
  FROM s),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(start_text, '%Y-%m-%d %H:%M:%S') END AS started_at,
    CASE WHEN regexp_full_match(end_cut, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(end_cut, '%Y-%m-%d %H:%M:%S') END AS ended_at
  FROM p)
SELECT *,
  CASE WHEN n NOT IN (13, 15) THEN 'field_count'
       WHEN (n = 15 AND contains(f[1], 'duration')) OR (n = 13 AND contains(f[1], 'ride')) THEN 'header'
       WHEN started_at IS NULL OR ended_at IS NULL THEN 'bad_timestamp'
       WHEN ended_at <= started_at THEN 'non_positive' END AS reason
FROM t
"""

BIKE_CLEAN_TRIPS_SQL = f"""WITH c AS ({BIKE_CLASSIFIED_SQL})
SELECT started_at, ended_at, try_cast(start_lat_text AS DOUBLE) AS start_lat,
       try_cast(start_lng_text AS DOUBLE) AS start_lng, try_cast(end_lat_text AS DOUBLE) AS end_lat,
       try_cast(end_lng_text AS DOUBLE) AS end_lng
FROM c WHERE reason IS NULL"""

BIKE_REJECTED_LINES_SQL = f"""WITH c AS ({BIKE_CLASSIFIED_SQL})
SELECT value, source_file, reason FROM c WHERE reason IS NOT NULL"""

BIKE_CLEAN_TEXT_ROUNDTRIP_SQL = f"""WITH c AS ({BIKE_CLASSIFIED_SQL})
SELECT start_text AS started_at, end_text AS ended_at, start_lat_text AS start_lat,
       start_lng_text AS start_lng, end_lat_text AS end_lat, end_lng_text AS end_lng
FROM c WHERE reason IS NULL"""
