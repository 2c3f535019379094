"""Prediction of a jam's speed at its next observation."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, greatest, lag, lit, log1p, struct

from tailback.functions.columns import all_not_null
from tailback.functions.times import HOUR, MINUTE, micros, micros_between, period_index
from tailback.functions.traffic import has_valid_speed
from tailback.models.features import build_feature_vector, log_length, ramp_features
from tailback.operators.groups import lookup_join
from tailback.operators.scans import with_previous
from tailback.operators.skew import transform_per_group
from tailback.session import materialize

# Jams slow down at first and recover later; knots at these ages (in minutes) let a linear model fit that curve.
_AGE_KNOTS = (2, 5, 10, 20, 60, 240)
# Knots at these speeds let the model learn that an outlier is a poor predictor of the next reading.
_SPEED_KNOTS = (60, 120)
# Residuals above this many km/h are penalized linearly, not quadratically, so no reading can dominate the fit.
_HUBER_KMH = 10.0
_IRLS_ITERATIONS = 3


def build_examples(jams: DataFrame) -> DataFrame:
    """Build one example per observation after a jam's first, with ``features`` from earlier observations only."""
    readings = jams.filter(all_not_null("idjam", "timestamp") & has_valid_speed())
    lagged = transform_per_group(
        readings, ["idjam"], _with_history, if_hot=_with_history_for_hot_keys
    ).filter(all_not_null("previous"))
    speed, outlier_ramp = ramp_features(col("previous.speedkmh"), _SPEED_KNOTS)
    first_speed, first_outlier_ramp = ramp_features(col("first.speedkmh"), _SPEED_KNOTS)
    age_ramps = ramp_features(
        micros_between("first.timestamp", "previous.timestamp") / micros(MINUTE),
        _AGE_KNOTS,
    )
    features = [
        speed,
        outlier_ramp,
        first_speed,
        first_outlier_ramp,
        log1p("previous.speedkmh"),
        speed * first_speed,
    ]
    features += [
        outlier_ramp * first_speed,
        col("previous.log_length"),
        col("first.log_length"),
    ]
    return lagged.select(
        "idjam",
        "timestamp",
        col("previous.speedkmh").alias("previous_speed"),
        col("speedkmh").alias("actual_speed"),
        build_feature_vector(
            [*features, *age_ramps, *(speed * age_ramp for age_ramp in age_ramps)]
        ).alias("features"),
    )


def fit(training_df: DataFrame) -> LinearRegressionModel | None:
    """Fit a ridge regression with Huber loss by iteratively reweighted least squares. Return None for empty input."""
    if training_df.isEmpty():
        return None
    regression = LinearRegression(
        labelCol="actual_speed", weightCol="weight", solver="normal", regParam=1e-3
    )
    weight = _HUBER_KMH / greatest(
        F.abs(col("actual_speed") - col("prediction")), lit(_HUBER_KMH)
    )
    scored = training_df.withColumn("prediction", lit(0.0))
    for _ in range(_IRLS_ITERATIONS):
        model = regression.fit(scored.withColumn("weight", weight).drop("prediction"))
        scored = model.transform(training_df)
    return model


def score(model: LinearRegressionModel | None, examples_df: DataFrame) -> DataFrame:
    """Predict speeds for the output of ``build_examples``, falling back to the previous speed without a model."""
    scored = (
        model.transform(examples_df)
        if model
        else examples_df.withColumn("prediction", col("previous_speed"))
    )
    predicted = greatest("prediction", lit(0.0))
    return scored.select(
        "idjam",
        "timestamp",
        "previous_speed",
        "actual_speed",
        predicted.alias("predicted_speed"),
    )


def forecast_speeds(jams: DataFrame, cut: datetime) -> DataFrame:
    """Backtest the model: fit on observations before ``cut`` and score the rest."""
    examples_df = materialize(build_examples(jams))
    return score(
        fit(examples_df.filter(col("timestamp") < cut)),
        examples_df.filter(col("timestamp") >= cut),
    )


def _sightings(readings: DataFrame) -> DataFrame:
    return (
        readings.groupBy("idjam", "timestamp")
        .agg(
            F.min("speedkmh").alias("speedkmh"), F.max(log_length()).alias("log_length")
        )
        .withColumn("state", struct("timestamp", "speedkmh", "log_length"))
    )


def _with_history(readings: DataFrame) -> DataFrame:
    """Add the jam's ``previous`` and ``first`` state to each observation."""
    jam_window = Window.partitionBy("idjam").orderBy("timestamp")
    history_columns = {
        "previous": lag("state").over(jam_window),
        "first": first("state").over(jam_window),
    }
    return _sightings(readings).withColumns(history_columns)


def _with_history_for_hot_keys(readings: DataFrame) -> DataFrame:
    """Like ``_with_history``, but for jams with too many observations for a single task."""
    observations = materialize(_sightings(readings))
    lagged = with_previous(
        observations,
        ["idjam"],
        ["timestamp"],
        period_index("timestamp", HOUR),
        "state",
        "previous",
    )
    return lookup_join(
        lagged,
        observations.groupBy("idjam").agg(F.min("state").alias("first")),
        ["idjam"],
    )
