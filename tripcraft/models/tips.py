"""Tip model: does the passenger tip, from fare, places, time and company."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.models.features import in_small_parts, trip_features

FEATURES = ("base_passenger_fare", "trip_miles", "trip_time", "PULocationID", "DOLocationID", "hour",
            "weekday", "month", "company_code", "shared_code", "congestion_surcharge", "airport_fee", "tolls")


def tip_rows(raw: DataFrame) -> DataFrame:
    trips = trip_features(raw).where(F.col("pickup_datetime").isNotNull() & F.col("tips").isNotNull()
                                     & F.col("base_passenger_fare").isNotNull())
    # A fee part that is absent was not paid: fill it with 0.
    return trips.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES],
                        (F.col("tips") > 0).cast("double").alias("label"), "is_train")


def tip_classifier(raw: DataFrame, model_path: str | None = None, seed: int = 7) -> DataFrame:
    """Train on days 1-24, test on 25-31; report the test AUC (ties count half)."""
    rows = tip_rows(raw)
    train, test = rows.where("is_train"), rows.where("NOT is_train")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(in_small_parts(train))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test).withColumn("score", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                        metricName="areaUnderROC", numBins=0).evaluate(scored)
    counts = rows.agg(F.count(F.when(F.col("is_train"), 1)).alias("train_rows"),
                      F.count(F.when(~F.col("is_train"), 1)).alias("test_rows"),
                      F.avg(F.when(~F.col("is_train"), F.col("label"))).alias("positive_rate"))
    return counts.withColumn("auc", F.lit(float(auc)))
