"""Bike stations: one list across both file layouts, and the bikes each runs short of.

Both reports see a trip as two station events: a bike taken at its start and one
brought at its end. Events are summed by station and value before anything is
ordered, so a station with a tenth of all trips costs no more than its different
ids, coordinates or seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.operators.bike_clean import BIKE_CLASSIFIED_SQL, number
from tripcraft.operators.bike_counts import station_name

# Zero-based positions of (id, name, latitude, longitude) of the start and the end station.
STATIONS_15 = ((3, 4, 5, 6), (7, 8, 9, 10))
STATIONS_13 = ((5, 4, 8, 9), (7, 6, 10, 11))


def station_events(kept: DataFrame) -> DataFrame:
    """Two rows per trip of cleaned lines: ``station_name``, ``layout``, ``id``, coordinates, ``at``, ``arrival``.

    Ends without a station name are left out.
    """
    fields, layout = F.col("fields"), F.size("fields")

    def end(which: int, at: str) -> F.Column:
        texts = [F.when(layout == 15, F.get(fields, old)).otherwise(F.get(fields, new))
                 for old, new in zip(STATIONS_15[which], STATIONS_13[which])]
        return F.struct(station_name(texts[1]).alias("station_name"), layout.alias("layout"), texts[0].alias("id"),
                        number(texts[2]).alias("latitude"), number(texts[3]).alias("longitude"),
                        F.col(at).alias("at"), F.lit(which == 1).alias("arrival"))

    return kept.select(F.explode(F.array(end(0, "started_at"), end(1, "ended_at"))).alias("e")).select("e.*") \
        .where("station_name is not null")


def _most_frequent(uses: DataFrame, layout: int, name: str) -> DataFrame:
    """The id seen most often with each station in one layout; ties go to the first in code-point order."""
    counts = uses.where((F.col("layout") == layout) & (F.col("id") != "")).groupBy("station_name", "id") \
        .agg(F.sum("n").alias("n"))
    return counts.groupBy("station_name").agg(F.min(F.struct((-F.col("n")).alias("n"), "id")).alias("first")) \
        .select("station_name", F.col("first.id").alias(name))


def _median(uses: DataFrame, value: str) -> DataFrame:
    """Exact median per station, from how often each different value occurs."""
    counts = uses.where(F.col(value).isNotNull()).groupBy("station_name", value).agg(F.sum("n").alias("n"))
    upto = Window.partitionBy("station_name").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.select("station_name", value, "n", F.sum("n").over(upto).alias("last"),
                           F.sum("n").over(Window.partitionBy("station_name")).alias("total"))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    holds = lambda place: (F.col("last") >= place) & (F.col("last") - F.col("n") < place)
    return placed.groupBy("station_name").agg(
        ((F.max(F.when(holds(low), F.col(value))) + F.max(F.when(holds(high), F.col(value)))) / 2).alias(value))


def station_uses(kept: DataFrame) -> DataFrame:
    """Events summed up by station, layout, id and coordinates."""
    return station_events(kept).groupBy("station_name", "layout", "id", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("arrival").alias("arrivals"),
        F.min("at").alias("first_used"), F.max("at").alias("last_used"))


def station_registry(uses: DataFrame) -> DataFrame:
    """One row per station name, from ``station_uses``.

    ``old_id`` and ``new_id`` are the ids seen most often in the 15-field and the
    13-field layout, coordinates the medians over all uses. ``uses`` is read several
    times and should be stored.
    """
    totals = uses.groupBy("station_name").agg(
        F.sum(F.col("n") - F.col("arrivals")).alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.min("first_used").alias("first_used"), F.max("last_used").alias("last_used"))
    for part in (_most_frequent(uses, 15, "old_id"), _most_frequent(uses, 13, "new_id"),
                 _median(uses, "latitude"), _median(uses, "longitude")):
        totals = totals.join(part, "station_name", "left")
    return totals.select("station_name", "old_id", "new_id", "latitude", "longitude", "departures", "arrivals",
                         "first_used", "last_used")


def station_shortfall(kept: DataFrame) -> DataFrame:
    """How far each station's balance of bikes falls below that of midnight, per date.

    A departure takes a bike and an arrival brings one; all events of a second count
    together. ``shortfall_at`` is when the balance first is at its lowest, null if it
    never falls below zero.
    """
    day = F.to_date("at").alias("date")
    seconds = station_events(kept).groupBy(day, "station_name", "at").agg(
        F.count_if(~F.col("arrival")).alias("departures"), F.count_if("arrival").alias("arrivals"))
    upto = Window.partitionBy("date", "station_name").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.sum(F.col("arrivals") - F.col("departures")).over(upto)
    return seconds.withColumn("balance", balance).groupBy("date", "station_name").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.min(F.struct("balance", "at")).alias("lowest")) \
        .select("date", "station_name", "departures", "arrivals",
                F.greatest(-F.col("lowest.balance"), F.lit(0)).alias("shortfall"),
                F.when(F.col("lowest.balance") < 0, F.col("lowest.at")).alias("shortfall_at"))


# The same results as DuckDB SQL for the tests (over the bike_lines view).
_NUMBER = r"CASE WHEN regexp_full_match({0}, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') " \
          "THEN TRY_CAST({0} AS DOUBLE) END"
_EVENTS_SQL = rf"""c AS ({BIKE_CLASSIFIED_SQL}), k AS (SELECT * FROM c WHERE reason IS NULL),
e AS (
  SELECT n, CASE n WHEN 15 THEN f[4] ELSE f[6] END AS id, f[5] AS name, {_NUMBER.format('start_lat_text')} AS lat,
         {_NUMBER.format('start_lng_text')} AS lng, started_at AS moment, -1 AS change FROM k
  UNION ALL
  SELECT n, f[8], CASE n WHEN 15 THEN f[9] ELSE f[7] END, {_NUMBER.format('end_lat_text')},
         {_NUMBER.format('end_lng_text')}, ended_at, 1 FROM k),
s AS (SELECT * REPLACE (regexp_replace(name, '^"(.*)"$', '\1') AS name) FROM e
      WHERE regexp_replace(name, '^"(.*)"$', '\1') <> '')"""
BIKE_STATION_REGISTRY_SQL = f"""WITH {_EVENTS_SQL},
i AS (SELECT name, n, id, row_number() OVER (PARTITION BY name, n ORDER BY count(*) DESC, id) AS place
      FROM s WHERE id <> '' GROUP BY name, n, id)
SELECT name AS station_name, (SELECT id FROM i WHERE i.name = s.name AND n = 15 AND place = 1) AS old_id,
       (SELECT id FROM i WHERE i.name = s.name AND n = 13 AND place = 1) AS new_id,
       median(lat) AS latitude, median(lng) AS longitude, count(*) FILTER (WHERE change = -1) AS departures,
       count(*) FILTER (WHERE change = 1) AS arrivals, min(moment) AS first_used, max(moment) AS last_used
FROM s GROUP BY name"""
BIKE_STATION_SHORTFALL_SQL = f"""WITH {_EVENTS_SQL},
b AS (SELECT name, moment, sum(sum(change)) OVER (PARTITION BY name, CAST(moment AS DATE) ORDER BY moment) AS balance,
             count(*) FILTER (WHERE change = -1) AS departures, count(*) FILTER (WHERE change = 1) AS arrivals
      FROM s GROUP BY name, moment)
SELECT CAST(moment AS DATE) AS date, name AS station_name, CAST(sum(departures) AS BIGINT) AS departures,
       CAST(sum(arrivals) AS BIGINT) AS arrivals, CAST(greatest(-min(balance), 0) AS BIGINT) AS shortfall,
       CASE WHEN min(balance) < 0 THEN arg_min(moment, (balance, moment)) END AS shortfall_at
FROM b GROUP BY ALL"""
