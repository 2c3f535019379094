"""Incremental jobs for congestion episodes, accident matches, jam state changes and street status.

These results depend on neighbouring rows in event time. Spark's stream-stream joins and keyed state
send all rows for a key to one task and require a watermark, so these jobs store observations in a table
instead. Each micro-batch reruns the parallel batch transformation over the affected time range of each
street or jam and upserts the changed results. No rows are dropped as late, so results do not depend on
message order or batch boundaries.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tailback.analytics import episodes
from tailback.functions.times import shift_time
from tailback.messages import decode, decode_observations
from tailback.operators.groups import get_min_timestamp, lookup_join, union_by_name
from tailback.schemas import (
    BOOLEAN,
    DOUBLE,
    JAMS,
    LONG,
    STREET,
    STRING,
    TIMESTAMP,
    schema_of,
    text_columns,
)
from tailback.session import materialize
from tailback.sinks.tables import KeyedTable
from tailback.streaming.workspace import StreamingJob, Workspace


class IncrementalJob(StreamingJob):
    """Incrementally maintains ``results``, one row per ``KEY``, to match a full recomputation over ``sightings``."""

    GROUP: tuple[str, ...]
    KEY: tuple[str, ...]
    SIGHTING: StructType
    RESULT: StructType

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        path = workspace.path(self.name)
        self.sightings = KeyedTable(
            self.spark, f"{path}_sightings", self.SIGHTING, self.SIGHTING.fieldNames()
        )
        self.results = KeyedTable(
            self.spark, path, schema_of(self.RESULT, withdrawn=BOOLEAN), self.KEY
        )

    @abstractmethod
    def _select(self, messages: DataFrame) -> DataFrame:
        """Extract the job's input observations from the message stream."""

    @abstractmethod
    def _evaluate(self, observations: DataFrame) -> DataFrame:
        """Apply the batch transformation to the observations."""

    @abstractmethod
    def _stretches(self, affected: DataFrame, results: DataFrame) -> DataFrame:
        """Return the time range to recompute, ``since`` to ``until``, for each affected group.

        ``affected`` has one row per group, with its new observations spanning ``oldest`` to ``newest``.
        The range must cover all observations needed to recompute the results matched by ``_may_change``.
        """

    @abstractmethod
    def _may_change(self) -> Column:
        """Return a predicate for the results to recompute, applied after joining them to their group's time range."""

    def _may_matter(self, min_timestamp: Column) -> Column:
        """Return a predicate that excludes results unaffected by observations at or after ``min_timestamp``.

        If it matches a result, it must also match all revisions of that result.
        """
        return lit(True)

    def start(self, messages: DataFrame) -> None:
        self.workspace.each_batch(self._select(messages), self.name, self._process)

    def read(self) -> DataFrame:
        return _drop_retracted(self.results.read())

    def _process(self, batch: DataFrame, tag: str) -> None:
        if self.results.find(tag):
            return
        commit = self.sightings.upsert(batch, tag)
        delta = self.sightings.changes([commit])
        changes = (
            self._revisions(delta)
            if commit.number
            else self._evaluate(delta).withColumn("withdrawn", lit(False))
        )
        self.results.upsert(changes, tag, unique=True)

    def _revisions(self, delta: DataFrame) -> DataFrame:
        event_time = col("timestamp")
        affected = delta.groupBy(*self.GROUP).agg(
            F.min(event_time).alias("oldest"), F.max(event_time).alias("newest")
        )
        # Use literal time bounds so both scans can skip files outside the overall range.
        is_relevant = self._may_matter(get_min_timestamp(delta, "timestamp"))
        before = self.results.read(
            lambda df: lookup_join(
                df.filter(is_relevant), affected, self.GROUP, "left_semi"
            )
        )
        before = materialize(_drop_retracted(before))
        ranges = materialize(self._stretches(affected, before))
        bounds = ranges.agg(
            F.min(unix_micros("since")), F.max(unix_micros("until"))
        ).first()
        in_bounds = event_time.between(
            *(timestamp_micros(lit(bound).cast("long")) for bound in bounds)
        )

        def filter_to_ranges(df: DataFrame) -> DataFrame:
            matched = lookup_join(
                df.filter(in_bounds), affected, self.GROUP, "left_semi"
            )
            return lookup_join(matched, ranges, self.GROUP).filter(
                event_time.between(col("since"), col("until"))
            )

        after = self._evaluate(materialize(self.sightings.read(filter_to_ranges)))
        versions = union_by_name(
            before.withColumn("withdrawn", lit(True)),
            after.withColumn("withdrawn", lit(False)),
        )
        row = struct(*self.RESULT.fieldNames())
        is_changed = (count("*") == 1) | (F.min(row) != F.max(row))
        return (
            lookup_join(versions, ranges, self.GROUP)
            .filter(self._may_change())
            .groupBy(*self.KEY)
            .agg(
                is_changed.alias("differs"),
                min_by(row, "withdrawn").alias("row"),
                F.min("withdrawn").alias("gone"),
            )
            .filter("differs")
            .select("row.*", col("gone").alias("withdrawn"))
        )


def _drop_retracted(results: DataFrame) -> DataFrame:
    return results.filter(~col("withdrawn")).drop("withdrawn")


class StreetEpisodes(IncrementalJob):
    """Extends and merges each street's congestion episodes as slow jam observations arrive."""

    name = "street_episodes"
    GROUP, KEY = STREET, (*STREET, "first_seen")
    SIGHTING = schema_of(
        text_columns(*STREET, "idjam"), speedkmh=DOUBLE, timestamp=TIMESTAMP
    )
    RESULT = schema_of(
        text_columns(*STREET),
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        sightings=LONG,
        jams=LONG,
        min_speed=DOUBLE,
    )

    def _select(self, messages: DataFrame) -> DataFrame:
        return episodes.slow_sightings(decode(messages, JAMS))

    def _evaluate(self, observations: DataFrame) -> DataFrame:
        return episodes.street_episodes(observations)

    def _stretches(self, affected: DataFrame, results: DataFrame) -> DataFrame:
        gap = episodes.EPISODE_GAP
        min_timestamp = col("oldest")
        max_timestamp = col("newest")
        within_gap = (shift_time("last_seen", gap) >= min_timestamp) & (
            shift_time("first_seen", -gap) <= max_timestamp
        )
        since = least(min_timestamp, F.min(when(within_gap, col("first_seen"))))
        until = greatest(max_timestamp, F.max(when(within_gap, col("last_seen"))))
        grouped_episodes = lookup_join(affected, results, STREET, "left").groupBy(
            affected.columns
        )
        return grouped_episodes.agg(since.alias("since"), until.alias("until"))

    def _may_change(self) -> Column:
        return col("first_seen").between(col("since"), col("until"))

    def _may_matter(self, min_timestamp: Column) -> Column:
        return col("last_seen") >= shift_time(min_timestamp, -episodes.EPISODE_GAP)


class AccidentMatches(IncrementalJob):
    """Joins accidents to slow jams on the same street within a time tolerance and counts the matching jams."""

    name = "accident_matches"
    GROUP, KEY = STREET, (*STREET, "idalert", "timestamp")
    SIGHTING = schema_of(
        text_columns(*STREET, "idalert", "idjam"), speedkmh=DOUBLE, timestamp=TIMESTAMP
    )
    RESULT = schema_of(
        text_columns(*STREET, "idalert"),
        timestamp=TIMESTAMP,
        slow_jams=LONG,
        min_speed=DOUBLE,
    )

    def _select(self, messages: DataFrame) -> DataFrame:
        return episodes.accidents_and_slow_jams(decode_observations(messages))

    def _evaluate(self, observations: DataFrame) -> DataFrame:
        return episodes.match_accidents(observations)

    def _stretches(self, affected: DataFrame, results: DataFrame) -> DataFrame:
        padding = 2 * episodes.ACCIDENT_TIME_TOLERANCE
        return affected.withColumns(
            {
                "since": shift_time("oldest", -padding),
                "until": shift_time("newest", padding),
            }
        )

    def _may_change(self) -> Column:
        tolerance = episodes.ACCIDENT_TIME_TOLERANCE
        return col("timestamp").between(
            shift_time("oldest", -tolerance), shift_time("newest", tolerance)
        )

    def _may_matter(self, min_timestamp: Column) -> Column:
        return col("timestamp") >= shift_time(
            min_timestamp, -episodes.ACCIDENT_TIME_TOLERANCE
        )


class JamStateChanges(IncrementalJob):
    """Tracks each jam's transitions between slow and flowing, regardless of gaps between observations."""

    name = "jam_state_changes"
    GROUP, KEY = ("idjam",), ("idjam", "timestamp")
    SIGHTING = schema_of(idjam=STRING, speedkmh=DOUBLE, timestamp=TIMESTAMP)
    RESULT = schema_of(
        idjam=STRING,
        timestamp=TIMESTAMP,
        state=STRING,
        speedkmh=DOUBLE,
        previous_change=TIMESTAMP,
    )

    def _select(self, messages: DataFrame) -> DataFrame:
        return episodes.speed_readings(decode(messages, JAMS))

    def _evaluate(self, observations: DataFrame) -> DataFrame:
        return episodes.state_changes(observations)

    def _stretches(self, affected: DataFrame, results: DataFrame) -> DataFrame:
        last_change = F.max(when(col("timestamp") < col("oldest"), col("timestamp")))
        unbounded_end = timestamp_micros(lit(2**62))
        grouped_changes = lookup_join(affected, results, self.GROUP, "left").groupBy(
            affected.columns
        )
        return grouped_changes.agg(
            coalesce(last_change, "oldest").alias("since"), unbounded_end.alias("until")
        )

    def _may_change(self) -> Column:
        return col("timestamp") >= col("oldest")


class StreetStatus(IncrementalJob):
    """Maintains a summary of the latest jams and alerts for each street."""

    name = "street_board"
    GROUP = KEY = STREET
    SIGHTING = schema_of(
        text_columns(*STREET, "topic", "id", "typealert"),
        speedkmh=DOUBLE,
        timestamp=TIMESTAMP,
    )
    RESULT = schema_of(
        text_columns(*STREET),
        last_seen=TIMESTAMP,
        jams=LONG,
        alerts=LONG,
        min_speed=DOUBLE,
        alert_types=STRING,
    )

    def _select(self, messages: DataFrame) -> DataFrame:
        return episodes.street_observations(decode_observations(messages))

    def _evaluate(self, observations: DataFrame) -> DataFrame:
        return episodes.latest_street_state(observations)

    def _stretches(self, affected: DataFrame, results: DataFrame) -> DataFrame:
        until = greatest("newest", "last_seen")
        since = shift_time(until, -episodes.ACTIVE_DURATION)
        return lookup_join(affected, results, STREET, "left").select(
            *STREET, since.alias("since"), until.alias("until")
        )

    def _may_change(self) -> Column:
        return lit(True)
