"""Congestion over time: episodes per street, state changes per jam, and slow traffic around accidents.

The same transformations run in batch on an archive and on each micro-batch in ``streaming.revising``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    nullif,
    sort_array,
    upper,
    when,
)

from tailback.functions.columns import all_not_null
from tailback.functions.times import HOUR, MINUTE, period_index, shift_time
from tailback.functions.traffic import is_alert_type, is_slow, street_key
from tailback.operators.groups import with_group_aggregates
from tailback.operators.scans import with_previous
from tailback.operators.skew import transform_per_group
from tailback.operators.temporal import with_nearby_members, with_run_start
from tailback.schemas import KINDS, STREET, TOPICS
from tailback.session import materialize

EPISODE_GAP = 10 * MINUTE
ACCIDENT_TIME_TOLERANCE = 5 * MINUTE
ACTIVE_DURATION = 10 * MINUTE


def slow_sightings(jams: DataFrame) -> DataFrame:
    """Select the slow jam observations used as input to ``street_episodes``."""
    return jams.filter(all_not_null(*STREET, "timestamp") & is_slow()).select(
        *STREET, "idjam", "timestamp", "speedkmh"
    )


def street_episodes(sightings: DataFrame) -> DataFrame:
    """Sessionize each street's observations into episodes, splitting on gaps longer than ``EPISODE_GAP``."""
    return transform_per_group(
        sightings,
        STREET,
        partial(_street_episodes, small_groups=True),
        if_hot=_street_episodes,
    )


def _street_episodes(sightings: DataFrame, small_groups: bool = False) -> DataFrame:
    deduplicated = sightings.groupBy(*STREET, "idjam", "timestamp").agg(
        F.min("speedkmh").alias("speedkmh")
    )
    return (
        with_run_start(
            deduplicated, STREET, "timestamp", "timestamp", EPISODE_GAP, small_groups
        )
        .groupBy(*STREET, col("run_start").alias("first_seen"))
        .agg(
            F.max("timestamp").alias("last_seen"),
            count("*").alias("sightings"),
            count_distinct("idjam").alias("jams"),
            F.min("speedkmh").alias("min_speed"),
        )
    )


def speed_readings(jams: DataFrame) -> DataFrame:
    """Select the non-null speed readings used as input to ``state_changes``."""
    return jams.filter(all_not_null("idjam", "timestamp", "speedkmh")).select(
        "idjam", "timestamp", "speedkmh"
    )


def state_changes(readings: DataFrame) -> DataFrame:
    """Return each jam's first observation and every transition between 'slow' and 'flowing'."""
    changes = transform_per_group(
        readings,
        ["idjam"],
        partial(_state_changes, small_groups=True),
        if_hot=_state_changes,
    )
    state = when(is_slow(), "slow").otherwise("flowing")
    return changes.select(
        "idjam", "timestamp", state.alias("state"), "speedkmh", "previous_change"
    )


def _state_changes(readings: DataFrame, small_groups: bool = False) -> DataFrame:
    bucket = None if small_groups else period_index("timestamp", HOUR)
    observations = readings.groupBy("idjam", "timestamp").agg(
        F.min("speedkmh").alias("speedkmh")
    )
    observations = with_previous(
        observations, ["idjam"], ["timestamp"], bucket, is_slow(), "was_slow"
    )
    changes = observations.filter(~is_slow().eqNullSafe(col("was_slow")))
    if not small_groups:
        # Materialize because a bucketed scan reads its input twice.
        changes = materialize(changes)
    return with_previous(
        changes, ["idjam"], ["timestamp"], bucket, "timestamp", "previous_change"
    )


def accidents_and_slow_jams(observations: DataFrame) -> DataFrame:
    """Select the input to ``match_accidents`` from both topics. Each row has an ``idalert`` or an ``idjam``."""
    id_columns = [
        when(col("topic") == kind.topic, col("id")).alias(kind.id_column)
        for kind in KINDS
    ]
    filtered = observations.filter(
        all_not_null(*STREET, "id", "timestamp")
        & (is_alert_type("ACCIDENT") | is_slow())
    )
    return filtered.select(*STREET, *id_columns, "timestamp", "speedkmh")


def match_accidents(sightings: DataFrame) -> DataFrame:
    """Return the count and minimum speed of the slow jams matching each accident observation.

    A jam matches if it was observed on the same street within ``ACCIDENT_TIME_TOLERANCE``.
    """
    accidents = (
        sightings.filter(all_not_null("idalert"))
        .select(*STREET, "idalert", "timestamp")
        .distinct()
    )
    probes = materialize(accidents.withColumn("street", street_key()))
    events = sightings.filter(all_not_null("idjam")).withColumn("street", street_key())
    matched = with_nearby_members(
        probes,
        events,
        ["street"],
        "timestamp",
        ACCIDENT_TIME_TOLERANCE,
        "idjam",
        "speedkmh",
    )
    return matched.drop("street").withColumnsRenamed(
        {"members": "slow_jams", "least": "min_speed"}
    )


def street_observations(observations: DataFrame) -> DataFrame:
    """Select the input to ``latest_street_state`` from both topics."""
    valid_observations = observations.filter(all_not_null(*STREET, "id", "timestamp"))
    return valid_observations.select(
        *STREET, "topic", "id", "typealert", "speedkmh", "timestamp"
    )


def latest_street_state(sightings: DataFrame) -> DataFrame:
    """Aggregate each street's jams and alerts seen less than ``ACTIVE_DURATION`` before its latest observation."""
    alert_type = nullif(upper("typealert"), lit(""))
    return (
        with_group_aggregates(sightings, STREET, F.max("timestamp").alias("last_seen"))
        .filter(shift_time("timestamp", ACTIVE_DURATION) > col("last_seen"))
        .groupBy(*STREET, "last_seen")
        .agg(
            *(
                count_distinct(when(col("topic") == topic, col("id"))).alias(topic)
                for topic in TOPICS
            ),
            F.min(when(col("speedkmh") >= 0, col("speedkmh"))).alias("min_speed"),
            array_join(sort_array(collect_set(alert_type)), ",").alias("alert_types"),
        )
    )
