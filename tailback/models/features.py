"""Feature engineering helpers shared by the models."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, log1p, when

from tailback.functions.traffic import has_valid_length, has_valid_speed


def known_speed() -> Column:
    """Return the speed, or null if it is missing or invalid."""
    return when(has_valid_speed(), col("speedkmh"))


def ramp_features(value: Column, knots: Iterable[float]) -> list[Column]:
    """Build a piecewise linear basis: one feature per knot, rising from 0 and saturating at 1 at the knot."""
    return [when(value > knot, 1.0).otherwise(value / knot) for knot in knots]


def log_length() -> Column:
    """Return ``log1p`` of the length, or null if it is missing or invalid."""
    return when(has_valid_length(), log1p("length"))


def build_feature_vector(features: Iterable[Column]) -> Column:
    """Assemble zero-imputed features, each followed by a missing-value indicator, so rows with nulls are not dropped."""
    pairs = [(coalesce(feature, lit(0)), feature.isNull()) for feature in features]
    return array_to_vector(
        array(*(column.cast("double") for pair in pairs for column in pair))
    )
