"""Days on which travel left its usual level, such as holidays, storms and closures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.operators.bike_clean import BIKE_CLASSIFIED_SQL

WEEKS = 4


def travel_day_deviation(hail_raw: DataFrame, bike_trips: DataFrame, first: str = "2019-02-01",
                         last: str = "2022-06-30") -> DataFrame:
    """Each date's ride-hailing and bike-share trips against the usual number.

    Usual is the median over the same weekday in the four weeks before and after, as far
    as these lie between ``first`` and ``last``. A date without trips has 0; a deviation
    from a usual number of 0 is null.
    """
    spark = hail_raw.sparkSession
    dates = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("date"))

    def counts(trips: DataFrame, at: str, name: str) -> DataFrame:
        return trips.groupBy(F.to_date(at).alias("date")).agg(F.count(F.lit(1)).alias(name))

    days = dates.join(counts(hail_raw, "pickup_datetime", "hail_trips"), "date", "left") \
        .join(counts(bike_trips, "started_at", "bike_trips"), "date", "left") \
        .fillna(0, ["hail_trips", "bike_trips"])
    # Every date tells its numbers to the dates that they are usual for, and keeps its own.
    weeks = F.explode(F.array(*[F.lit(w) for w in range(-WEEKS, WEEKS + 1)])).alias("week")
    told = days.select("*", weeks).withColumn("date", F.date_add("date", F.col("week") * 7))
    own, others = F.col("week") == 0, F.col("week") != 0
    both = [(name, F.max(F.when(own, F.col(f"{name}_trips"))).alias(f"{name}_trips"),
             F.median(F.when(others, F.col(f"{name}_trips"))).alias(f"{name}_usual")) for name in ("hail", "bike")]
    found = told.groupBy("date").agg(*[c for _, *columns in both for c in columns]).where("hail_trips is not null")
    deviation = lambda name: (F.try_divide(f"{name}_trips", f"{name}_usual") - 1).alias(f"{name}_deviation")
    return found.select("date", "hail_trips", "hail_usual", deviation("hail"), "bike_trips", "bike_usual",
                        deviation("bike"))


TRAVEL_DAY_DEVIATION_SQL = """
WITH c AS ({classified}),
h AS (SELECT CAST(pickup_datetime AS DATE) AS d, count(*) AS n FROM hail_trips GROUP BY 1),
b AS (SELECT CAST(started_at AS DATE) AS d, count(*) AS n FROM c WHERE reason IS NULL GROUP BY 1),
x AS (SELECT CAST(r.d AS DATE) AS d, coalesce(h.n, 0) AS h, coalesce(b.n, 0) AS b
      FROM (SELECT unnest(generate_series(DATE '2019-02-01', DATE '2022-06-30', INTERVAL 1 DAY)) AS d) r
      LEFT JOIN h ON h.d = r.d LEFT JOIN b ON b.d = r.d),
u AS (SELECT x.d, x.h, x.b, median(o.h) AS hu, median(o.b) AS bu
      FROM x JOIN x o ON o.d <> x.d AND abs(o.d - x.d) <= 28 AND (o.d - x.d) % 7 = 0 GROUP BY ALL)
SELECT d AS date, h AS hail_trips, hu AS hail_usual, h / nullif(hu, 0) - 1 AS hail_deviation,
       b AS bike_trips, bu AS bike_usual, b / nullif(bu, 0) - 1 AS bike_deviation
FROM u""".replace("{classified}", BIKE_CLASSIFIED_SQL)
