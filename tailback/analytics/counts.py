"""Deduplication and tumbling-window counts: the batch version of the application's statistics."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from tailback.defaults import COUNT_WINDOW, SLOW_THRESHOLD_KMH
from tailback.functions.columns import all_not_null
from tailback.functions.times import HOUR, floor_time, shift_time
from tailback.functions.traffic import is_slow
from tailback.operators.skew import transform_per_group
from tailback.schemas import JAMS, RecordKind


def kept(
    observations: DataFrame,
    kind: RecordKind,
    slow_threshold_kmh: float = SLOW_THRESHOLD_KMH,
) -> DataFrame:
    """Filter to the observations that are stored and counted: slow jams and all alerts."""
    return (
        observations.filter(is_slow(slow_threshold_kmh))
        if kind == JAMS
        else observations
    )


def with_window_start(
    observations: DataFrame, window: timedelta = COUNT_WINDOW
) -> DataFrame:
    """Add the epoch-aligned ``window_start``, dropping rows with a null timestamp."""
    return observations.filter(all_not_null("timestamp")).withColumn(
        "window_start", floor_time("timestamp", window)
    )


def with_hour_start(observations: DataFrame) -> DataFrame:
    """Add ``hour_start``, dropping rows with a null timestamp."""
    return observations.filter(all_not_null("timestamp")).withColumn(
        "hour_start", floor_time("timestamp", HOUR)
    )


def window_bounds(window: timedelta = COUNT_WINDOW) -> list[Column]:
    """Return the ``window_start`` and exclusive ``window_end`` columns."""
    return [col("window_start"), shift_time("window_start", window).alias("window_end")]


def deduplicate(observations: DataFrame, kind: RecordKind) -> DataFrame:
    """Keep one whole row per id and timestamp, with counts of total ``copies`` and distinct ``variants``."""
    keys = [kind.id_column, "timestamp"]
    attributes = [field.column for field in kind.attributes]

    def collapse_duplicates(df: DataFrame) -> DataFrame:
        variants = df.groupBy(kind.columns).count()
        return variants.groupBy(keys).agg(
            F.max(struct(*attributes)).alias("survivor"),
            F.sum("count").alias("copies"),
            count("*").alias("variants"),
        )

    return transform_per_group(observations, keys, collapse_duplicates).select(
        kind.id_column, "survivor.*", "timestamp", "copies", "variants"
    )


def window_counts(
    observations: DataFrame, kind: RecordKind, window: timedelta = COUNT_WINDOW
) -> DataFrame:
    """Count the observations of each jam or alert per window. Duplicates count once."""
    counts = _count_observations(with_window_start(observations, window), kind)
    return counts.select(*kind.count_keys, "count", *window_bounds(window))


def archive_window_counts(
    archive: DataFrame, kind: RecordKind, window: timedelta = COUNT_WINDOW
) -> DataFrame:
    """Compute ``window_counts`` with a single shuffle. Intended for stored rows, which are cheap to scan twice."""
    partition_keys = [*kind.area_keys, "window_start"]
    counts = transform_per_group(
        with_window_start(archive, window),
        partition_keys,
        partial(_count_observations, kind=kind),
    )
    return counts.select(*kind.count_keys, "count", *window_bounds(window))


def area_counts(
    archive: DataFrame, kind: RecordKind, window: timedelta = COUNT_WINDOW
) -> DataFrame:
    """Aggregate ``window_counts`` per area and window, with the number of ids in a column named after the topic."""
    return (
        archive_window_counts(archive, kind, window)
        .groupBy(*kind.area_keys, "window_start")
        .agg(F.sum("count").alias("count"), count(kind.id_column).alias(kind.topic))
        .select(*kind.area_keys, "count", kind.topic, *window_bounds(window))
    )


def _count_observations(windowed: DataFrame, kind: RecordKind) -> DataFrame:
    return windowed.groupBy(*kind.count_keys, "window_start").agg(
        count_distinct("timestamp").alias("count")
    )
