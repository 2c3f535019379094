"""Prediction of whether a jam will persist, based on its first observation."""

from datetime import datetime, timedelta
from math import log
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit, log1p, struct, when

from tailback.functions.columns import all_not_null
from tailback.functions.times import MINUTE, shift_time
from tailback.models.features import (
    build_feature_vector,
    known_speed,
    log_length,
    ramp_features,
)
from tailback.session import materialize

PERSISTENCE_THRESHOLD = 15 * MINUTE


class PersistenceModel(NamedTuple):
    """JSON-serializable logistic regression coefficients.

    MLlib's own model would serialize its training summary, including the SparkSession, to the executors.
    That fails in any session that has used an ``Observation``.
    """

    intercept: float
    weights: list[float]


def examples(
    jams: DataFrame, cut: datetime, duration: timedelta = PERSISTENCE_THRESHOLD
) -> DataFrame:
    """Build one example per jam: whether it ``lasted`` for ``duration``, and ``features`` from its first observation only.

    ``label`` is the outcome based only on rows before ``cut``, or null if the jam began too late to determine it.
    """
    timestamp = col("timestamp")
    observation = struct(
        timestamp.alias("first_seen"),
        known_speed().alias("speed"),
        log_length().alias("log_length"),
    )
    speed = col("first.speed")
    threshold_time = shift_time("first.first_seen", duration)
    features = [*ramp_features(speed, [20, 60]), log1p(speed), col("first.log_length")]
    return (
        jams.filter(all_not_null("idjam", "timestamp"))
        .groupBy("idjam")
        .agg(
            F.min(observation).alias("first"),
            F.max(timestamp).alias("last"),
            F.max(when(timestamp < cut, timestamp)).alias("known"),
        )
        .select(
            "idjam",
            "first.first_seen",
            (col("last") >= threshold_time).alias("lasted"),
            when(
                shift_time(threshold_time, duration) <= cut,
                col("known") >= threshold_time,
            )
            .cast("double")
            .alias("label"),
            build_feature_vector(features).alias("features"),
        )
    )


def fit(training_df: DataFrame) -> PersistenceModel:
    """Fit a logistic regression on ``examples``, falling back to the smoothed base rate if either class is missing."""
    labelled = training_df.filter(all_not_null("label"))
    positive_count, negative_count = labelled.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    if not (positive_count and negative_count):
        return PersistenceModel(log((positive_count + 1) / (negative_count + 1)), [])
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(labelled)
    return PersistenceModel(model.intercept, model.coefficients.toArray().tolist())


def score(model: PersistenceModel, examples_df: DataFrame) -> DataFrame:
    """Predict the ``probability`` that each jam in the output of ``examples`` persists."""
    features = vector_to_array("features")
    margin = sum(
        (features[index] * weight for index, weight in enumerate(model.weights)),
        lit(model.intercept),
    )
    return examples_df.select(
        "idjam", "first_seen", "lasted", (1 / (1 + exp(-margin))).alias("probability")
    )


def predict_persistence(
    jams: DataFrame, cut: datetime, duration: timedelta = PERSISTENCE_THRESHOLD
) -> DataFrame:
    """Backtest the model: fit on rows before ``cut`` and score every jam first seen at or after it."""
    examples_df = materialize(examples(jams, cut, duration))
    return score(fit(examples_df), examples_df.filter(col("first_seen") >= cut))
