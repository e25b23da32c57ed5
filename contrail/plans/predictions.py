"""How likely flights are to arrive late, learnt from earlier flights."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.cdc import current_state, to_staging_names
from contrail.sources.tables import materialize, new_output_dir, read_table

DEFAULT_SPLIT = dt.date(2024, 7, 1)
LATE_MINUTES = 15
HASHED_TRAITS = 1 << 14
#: Weighs against large effects of a trait as strongly as so many flights; few flights then teach little.
CAUTION = 20.0


def flight_traits() -> dict[str, Column]:
    """What is known of a flight before it departs, each as a text."""
    return {
        "carrier": F.upper(F.trim("CarrierCode")),
        "origin": F.upper(F.trim("OriginCode")),
        "destination": F.upper(F.trim("DestCode")),
        "hour": F.floor(F.col("DepTime") / 100).cast("string"),
        "weekday": F.dayofweek("FlightDate").cast("string"),
        "month": F.month("FlightDate").cast("string"),
        "reach": F.floor(F.log2(F.greatest("Distance", F.lit(1)))).cast("string"),
    }


def late_probabilities(past: DataFrame, coming: DataFrame) -> DataFrame:
    """``FlightID``, ``FlightDate`` and ``LateProbability`` of every ``coming`` flight.

    A logistic regression on carrier, airports, hour, weekday, month and distance.  Absent
    or unknown traits say nothing.  It learns from the ``past`` flights that arrived, counted
    by their traits first, so that its passes read combinations of traits, not flights.
    If none or all of them were late, every flight gets their share, drawn towards a half.
    """
    names, traits = [*flight_traits()], [c.alias(n) for n, c in flight_traits().items()]
    hasher = FeatureHasher(inputCols=names, outputCol="features", numFeatures=HASHED_TRAITS)
    arrived = past.where((F.col("Cancelled") == 0) & F.col("ArrDelay").isNotNull())
    late = (F.col("ArrDelay") >= LATE_MINUTES).cast("double").alias("label")
    counted = materialize(arrived.select(*traits, late).groupBy(*names, "label").agg(F.count(F.lit(1)).cast("double").alias("flights")))
    share = counted.agg(F.sum("flights").alias("n"), F.sum(F.col("flights") * F.col("label")).alias("late")).first()
    n, n_late = share.n or 0.0, share.late or 0.0
    if n_late in (0.0, n):
        return coming.select("FlightID", "FlightDate", F.lit((n_late + 0.5) / (n + 1)).alias("LateProbability"))
    learner = LogisticRegression(weightCol="flights", regParam=CAUTION / n, standardization=False, maxIter=50)
    # A fitted model holds its session through its summary, and can't be sent to tasks once
    # the session has counted rows with an Observation.  A stored model has no summary.
    path = f"{new_output_dir(coming.sparkSession, 'late-arrivals')}/model"
    learner.fit(hasher.transform(counted)).save(path)
    scored = LogisticRegressionModel.load(path).transform(hasher.transform(coming.select("FlightID", "FlightDate", *traits)))
    return scored.select("FlightID", "FlightDate", vector_to_array("probability")[1].alias("LateProbability"))


def predict_late_arrivals(spark: SparkSession, tables_dir: str, split: dt.date = DEFAULT_SPLIT) -> DataFrame:
    """Learn from the flights before ``split`` and score those from then on, cancelled ones included."""
    image = ["flight_date", "carrier_code", "origin_code", "dest_code", "dep_time", "arr_delay", "cancelled", "distance"]
    flights = to_staging_names(current_state(read_table(spark, tables_dir, "change_feed"), image=image))
    flights = flights.withColumnRenamed("flight_id", "FlightID")
    return late_probabilities(flights.where(F.col("FlightDate") < F.lit(split)), flights.where(F.col("FlightDate") >= F.lit(split)))
