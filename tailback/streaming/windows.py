"""Tumbling, sliding and session window aggregations, backed by Spark's state store with watermark-based eviction."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, session_window, struct

from tailback.analytics.counts import kept, window_bounds
from tailback.defaults import COUNT_WINDOW, ALLOWED_LATENESS
from tailback.functions.columns import all_not_null
from tailback.functions.times import MINUTE, format_interval, utc_date
from tailback.functions.traffic import has_valid_speed, is_slow
from tailback.messages import decode
from tailback.schemas import (
    ALERTS,
    COMMUNE,
    DATE,
    DOUBLE,
    JAMS,
    LONG,
    STREET,
    TIMESTAMP,
    WINDOW_SCHEMA,
    RecordKind,
    schema_of,
    text_columns,
)
from tailback.session import session_settings
from tailback.sinks.tables import KeyedTable
from tailback.streaming.state import (
    EAGER_WATERMARK_CONF,
    drop_copies,
    deduplicate_by_arrival,
    with_watermark_column,
    with_window_watermark,
)
from tailback.streaming.workspace import BatchFilter, StreamingJob, Workspace

# Merges sessions before the shuffle; otherwise every row of a hot key would go to one task.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


class WindowedJob(StreamingJob):
    """Base class for jobs over epoch-aligned windows that close ``lateness`` after their end.

    Backlog rows are never dropped as late data.
    """

    def __init__(
        self,
        workspace: Workspace,
        window: timedelta = COUNT_WINDOW,
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(workspace)
        workspace.pin(self.name, window=window)
        self.window, self.lateness = window, lateness

    def _clocked(
        self, df: DataFrame, held_by: str | None = None, thin: BatchFilter | None = None
    ) -> DataFrame:
        return with_window_watermark(
            self.workspace.gathered(df, self.name, thin),
            self.window,
            self.lateness,
            held_by,
        )


class RunningAreaCounts(WindowedJob):
    """Counts distinct observations per area and window. Each micro-batch upserts only the counts that changed."""

    def __init__(
        self, workspace: Workspace, kind: RecordKind, **window_options: timedelta
    ):
        self.kind = kind
        self.name = f"{kind.topic}_area_counts"
        super().__init__(workspace, **window_options)
        count_schema = schema_of(
            schema_of(delivery_day=DATE), text_columns(*kind.area_keys), count=LONG
        )
        keys = [*kind.area_keys, "window_start"]
        self.table = KeyedTable(
            self.spark,
            workspace.path(self.name),
            schema_of(count_schema, WINDOW_SCHEMA),
            keys,
        )

    def start(self, messages: DataFrame) -> None:
        group_keys = ["clock", "window_start", *self.kind.area_keys]
        dedup_keys = [*self.kind.count_keys, "timestamp"]
        decoded = kept(decode(messages, self.kind), self.kind).select(
            *dedup_keys, "arrived_at"
        )
        observations = self._clocked(
            decoded, thin=partial(drop_copies, keys=dedup_keys, keep=["arrived_at"])
        )
        counts = (
            drop_copies(
                observations,
                [*group_keys, self.kind.id_column, "timestamp"],
                keep=["arrived_at"],
            )
            .groupBy(*group_keys)
            .agg(
                count("*").alias("count"),
                F.max(utc_date("arrived_at")).alias("delivery_day"),
            )
            .select(
                "delivery_day",
                *self.kind.area_keys,
                "count",
                *window_bounds(self.window),
            )
        )
        with session_settings(self.spark, EAGER_WATERMARK_CONF):
            self.workspace.each_batch(
                counts, self.name, partial(self.table.upsert, unique=True), "update"
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def updates(self) -> DataFrame:
        """Return every emitted running total, with the arrival date of its latest message."""
        return self.table.changes()


class ClosedWindows(WindowedJob):
    """Appends each commune's slow-jam count and minimum speed once the window is finalized."""

    name = "closed_windows"
    SCHEMA = schema_of(
        schema_of(text_columns(*JAMS.area_keys), count=LONG, min_speed=DOUBLE),
        WINDOW_SCHEMA,
    )

    def start(self, messages: DataFrame) -> None:
        group_keys = ["clock", "window_start", *JAMS.area_keys]
        aggregates = (
            self._clocked(
                decode(messages, JAMS)
                .filter(is_slow())
                .select(*JAMS.count_keys, "speedkmh", "timestamp")
            )
            .groupBy(*group_keys, "idjam", "timestamp")
            .agg(F.min("speedkmh").alias("min_speed"))
            .groupBy(*group_keys)
            .agg(count("*").alias("count"), F.min("min_speed").alias("min_speed"))
            .select(*JAMS.area_keys, "count", "min_speed", *window_bounds(self.window))
        )
        self.workspace.append(aggregates, self.name)

    def read(self) -> DataFrame:
        return self.workspace.appended(self.name, self.SCHEMA)


class SlidingSpeeds(WindowedJob):
    """Aggregates jam speeds per commune over sliding windows of length ``panes * window`` that slide by ``window``.

    The table stores running sums, which each micro-batch increments with its new readings.
    """

    name = "sliding_speeds"
    _KEYS = schema_of(text_columns(*COMMUNE), window_start=TIMESTAMP)
    _SUMS = schema_of(sightings=LONG, slow_sightings=LONG, speed_sum=DOUBLE)

    def __init__(
        self, workspace: Workspace, panes: int = 3, **window_options: timedelta
    ):
        super().__init__(workspace, **window_options)
        self.span = panes * self.window
        self.table = KeyedTable(
            self.spark,
            workspace.path(self.name),
            schema_of(self._KEYS, self._SUMS),
            keys=self._KEYS.fieldNames(),
            counters=self._SUMS.fieldNames(),
        )

    def start(self, messages: DataFrame) -> None:
        readings = self._clocked(
            decode(messages, JAMS).filter(has_valid_speed()), held_by="arrived_at"
        )
        readings = readings.select("clock", *JAMS.columns)
        self.workspace.each_batch(
            deduplicate_by_arrival(readings, readings.columns),
            self.name,
            self._add,
            "update",
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *COMMUNE,
            *window_bounds(self.span),
            "sightings",
            (col("speed_sum") / col("sightings")).alias("mean_speed"),
            (col("slow_sightings") / col("sightings")).alias("slow_share"),
        )

    def _add(self, readings: DataFrame, batch_tag: str) -> None:
        sliding_window = F.window(
            "timestamp", format_interval(self.span), format_interval(self.window)
        )
        sums = readings.groupBy(*COMMUNE, sliding_window).agg(
            count("*").alias("sightings"),
            count_if(is_slow()).alias("slow_sightings"),
            F.sum("speedkmh").alias("speed_sum"),
        )
        self.table.upsert(
            sums.withColumn("window_start", col("window.start")), batch_tag, unique=True
        )


class ClearedAlerts(StreamingJob):
    """Appends a cleared event for each alert inactive for longer than ``quiet``, since the feed does not send one.

    An alert that reappears after that gap starts a new session and is cleared again. Observations
    dated before 1970, which a watermark cannot distinguish, count as a single session.
    """

    name = "cleared_alerts"
    _DETAILS = (*STREET, "typealert")
    SCHEMA = schema_of(
        text_columns("idalert", *_DETAILS), first_seen=TIMESTAMP, last_seen=TIMESTAMP
    )

    def __init__(
        self,
        workspace: Workspace,
        lateness: timedelta = ALLOWED_LATENESS,
        quiet: timedelta = 30 * MINUTE,
    ):
        super().__init__(workspace)
        workspace.pin(self.name, quiet=quiet)
        self.lateness, self.quiet = lateness, quiet

    def start(self, messages: DataFrame) -> None:
        observations = decode(messages, ALERTS).filter(
            all_not_null("idalert", "timestamp")
        )
        observations = self.workspace.gathered(
            observations.select(*ALERTS.columns, "arrived_at"), self.name
        )
        cleared = (
            with_watermark_column(
                observations, "timestamp", self.lateness, held_by="arrived_at"
            )
            .groupBy("idalert", session_window("clock", format_interval(self.quiet)))
            .agg(
                F.min("timestamp").alias("first_seen"),
                F.max(struct("timestamp", *self._DETAILS)).alias("last"),
            )
            .select(
                "idalert",
                "last.*",
                "first_seen",
                col("last.timestamp").alias("last_seen"),
            )
        )
        with session_settings(self.spark, _LOCAL_SESSION_MERGE_CONF):
            self.workspace.append(cleared.to(self.SCHEMA), self.name)

    def read(self) -> DataFrame:
        return self.workspace.appended(self.name, self.SCHEMA)
