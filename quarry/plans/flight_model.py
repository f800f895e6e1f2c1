"""Arrival-delay classifier: learn from past flights, score later ones.

Flights that were flown (not cancelled or diverted) and have an arrival
delay are labelled late when ``ArrDelay`` exceeds ``minutes``.  The most
recent year is held out: the model is fitted on earlier years and scores the
later flights, as it would score a schedule it has not seen.

Features are what is known before departure: month, day of week, scheduled
departure hour, scheduled duration, distance, carrier, origin and
destination.  Training is Spark ML's distributed logistic regression over a
sparse one-hot encoding; rare late flights are weighted so both classes
count equally.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.flights import scheduled
from quarry.tables import read_table

NUMERIC = ["Month", "DayOfWeek", "dep_hour", "CRSElapsedTime", "Distance"]
CATEGORICAL = ["UniqueCarrier", "Origin", "Dest"]
KEEP = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime"]


def labelled(f: DataFrame, minutes: int = 15) -> DataFrame:
    """Scheduled flights, their features and the late label, null where none arrived as planned."""
    flown = ~F.col("Cancelled").eqNullSafe(1) & ~F.col("Diverted").eqNullSafe(1)
    return scheduled(f).select(
        *KEEP, "DayOfWeek", "CRSElapsedTime", "Distance",
        F.floor(F.col("CRSDepTime") / 100).cast("int").alias("dep_hour"),
        F.when(flown, (F.col("ArrDelay") > F.lit(minutes)).cast("double")).alias("label"),
    ).fillna(0, subset=NUMERIC).fillna("?", subset=CATEGORICAL)


def pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC + encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=30, regParam=0.01, standardization=True),
    ])


def fit(train: DataFrame) -> PipelineModel:
    """Fit on ``train`` with class weights so late and on-time flights weigh the same."""
    share_late = train.agg(F.avg("label")).first()[0] or 0.0
    share_late = min(max(share_late, 1e-6), 1 - 1e-6)
    weighted = train.withColumn(
        "weight", F.when(F.col("label") == 1, 0.5 / share_late).otherwise(0.5 / (1 - share_late)))
    return pipeline().fit(weighted)


def score(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Probability of a late arrival and the 0/1 prediction for each flight."""
    out = model.transform(flights)
    return out.select(
        *KEEP,
        F.col("label").cast("int").alias("late"),
        vector_to_array("probability")[1].alias("p_late"),
        F.col("prediction").cast("int").alias("predicted"),
    )


def held_out_split(data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Earlier years' flights with a known outcome for training, all of the latest year for scoring."""
    last = data.agg(F.max("Year")).first()[0]
    return data.where((F.col("Year") < last) & F.col("label").isNotNull()), data.where(F.col("Year") == last)


def area_under_roc(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="late_d").evaluate(
        scored.where(F.col("late").isNotNull()).withColumn("late_d", F.col("late").cast("double")))


def flight_delay_classifier(spark: SparkSession, tables_dir: str, minutes: int = 15) -> DataFrame:
    """Scores of the latest year's flights by a model fitted on the earlier years."""
    data = labelled(read_table(spark, tables_dir, "flights"), minutes)
    train, later = held_out_split(data)
    return score(fit(train), later)
