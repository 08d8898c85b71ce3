"""Fare anomalies: trips whose fare is unusual for their distance, duration, zones and time.

A linear model of log fare on log distance, log duration, hour and weekday gives the
fare to expect. Trips without a usable distance or duration have terms of their own
in the model, so every trip with a fare is judged. What the model leaves is centred
and scaled per pickup zone: by the median, and the interquartile range over 1.349 (a
normal standard deviation). A refund is a negative fare and judged by its amount.
Trips without a pickup zone count as zone 0.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.models.features import trip_features
from tripcraft.session import scratch_path

# Robust z-score beyond which a fare is flagged.
THRESHOLD = 4.0
# Interquartile range of a normal distribution in standard deviations.
IQR_PER_SIGMA = 1.349
# Trips reported longer than this many minutes have a broken clock.
LONGEST_MINUTES = 600

ABOVE, BELOW = "above_expected", "below_expected"


def _model_rows(raw: DataFrame) -> DataFrame:
    """Every trip with a fare, and the features of the model."""
    miles, minutes, fare = F.col("trip_miles"), F.col("trip_minutes"), F.col("base_passenger_fare")
    timed, measured = F.coalesce(minutes.between(1, LONGEST_MINUTES), F.lit(False)), F.coalesce(miles > 0, F.lit(False))
    return trip_features(raw).where(fare.isNotNull()).select(
        "pickup_datetime", F.coalesce("PULocationID", F.lit(0)).alias("PULocationID"), "DOLocationID", "trip_miles",
        "trip_minutes", "base_passenger_fare", F.coalesce("hour", F.lit(24)).alias("hour"),
        F.coalesce("weekday", F.lit(0)).alias("weekday"),
        F.when(measured, F.log1p(miles)).otherwise(0.0).alias("log_miles"),
        F.when(timed, F.log1p(minutes.cast("double"))).otherwise(0.0).alias("log_minutes"),
        (~measured).cast("double").alias("no_miles"), (~timed).cast("double").alias("no_minutes"),
        F.log1p(F.abs(fare)).alias("label"))


def fare_anomalies(raw: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per flagged trip: its fare, the expected one, the robust score and the reason.

    ``reason`` is 'above_expected' or 'below_expected'; ``refund`` marks negative fares.
    """
    rows = _model_rows(raw)
    if rows.isEmpty():
        return rows.select("pickup_datetime", "PULocationID", "DOLocationID", "trip_miles", "trip_minutes",
                           "base_passenger_fare", F.lit(0.0).alias("expected_fare"), F.lit(0.0).alias("score"),
                           F.lit("").alias("reason"), F.lit(False).alias("refund"))
    model = Pipeline(stages=[
        OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["log_miles", "log_minutes", "no_miles", "no_minutes", "hour_vec", "weekday_vec"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01)]).fit(rows)
    scored = model.transform(rows).withColumn("resid", F.col("label") - F.col("prediction"))

    quartiles = F.percentile_approx("resid", [0.25, 0.5, 0.75], 1000)
    spread = scored.groupBy("PULocationID").agg(quartiles.alias("q")).select(
        "PULocationID", F.get("q", 1).alias("center"), ((F.get("q", 2) - F.get("q", 0)) / IQR_PER_SIGMA).alias("sigma"))
    # Zones with few trips can have a tiny spread; half the median one is the least.
    spread = spread.withColumn("least", F.percentile_approx("sigma", 0.5, 1000).over(Window.partitionBy()) / 2)
    # Stored, the table of zones has a known size: Spark broadcasts it while it is small, and no zone's trips are shuffled.
    path = scratch_path(raw.sparkSession, "fare_spread")
    spread.write.parquet(path)
    spread = raw.sparkSession.read.parquet(path)
    score = (F.col("resid") - F.col("center")) / F.greatest("sigma", "least", F.lit(1e-6))
    return scored.join(spread, "PULocationID").withColumn("score", score).where(F.abs("score") > threshold).select(
        "pickup_datetime", "PULocationID", "DOLocationID", "trip_miles", "trip_minutes", "base_passenger_fare",
        F.expm1("prediction").alias("expected_fare"), "score",
        F.when(F.col("score") > 0, ABOVE).otherwise(BELOW).alias("reason"),
        (F.col("base_passenger_fare") < 0).alias("refund"))
