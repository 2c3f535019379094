"""Windowed counts with allowed lateness evaluated per message."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, greatest, lit

from tailback.analytics.counts import with_window_start, window_bounds
from tailback.analytics.deliveries import window_close_times
from tailback.functions.traffic import is_slow
from tailback.messages import decode
from tailback.operators.groups import get_max_timestamp, lookup_join, union_by_name
from tailback.schemas import (
    DELIVERY,
    JAMS,
    LONG,
    TIMESTAMP,
    WINDOW_SCHEMA,
    schema_of,
    text_columns,
)
from tailback.session import cached
from tailback.sinks.tables import AppendTable, KeyedTable
from tailback.streaming.windows import WindowedJob
from tailback.streaming.workspace import Workspace

_GROUP_KEYS = [*JAMS.area_keys, "window_start"]
_OBSERVATION_KEYS = [*_GROUP_KEYS, "idjam", "timestamp"]
_COUNTS_SCHEMA = schema_of(
    schema_of(text_columns(*JAMS.area_keys), count=LONG, late=LONG), WINDOW_SCHEMA
)
_OPEN_WINDOW_SCHEMA = schema_of(
    text_columns(*JAMS.count_keys),
    window_start=TIMESTAMP,
    timestamp=TIMESTAMP,
    turn=TIMESTAMP,
    processed_until=TIMESTAMP,
)


class OnTimeCounts(WindowedJob):
    """Counts slow jams per commune and window, and writes late messages to ``late_messages``.

    A message is late if an earlier arrival has already closed its window. Spark's built-in watermark
    cannot support this because it advances only between batches and discards late rows. Instead,
    each batch is evaluated together with the stored observations for open windows. That state tracks
    event-time progress and the deduplication keys, so results do not depend on batch boundaries.
    """

    name = "on_time_counts"

    def __init__(self, workspace: Workspace, **window_options: timedelta):
        super().__init__(workspace, **window_options)
        path = workspace.path
        self.table = KeyedTable(
            self.spark,
            path(self.name),
            _COUNTS_SCHEMA,
            _GROUP_KEYS,
            counters=["count", "late"],
        )
        self.late_messages = AppendTable(
            self.spark, path("late_messages"), schema_of(JAMS.schema, DELIVERY)
        )
        self._open = AppendTable(self.spark, path("on_time_open"), _OPEN_WINDOW_SCHEMA)

    def start(self, messages: DataFrame) -> None:
        jams = with_window_start(decode(messages, JAMS).filter(is_slow()), self.window)
        self.workspace.each_batch(
            self.workspace.gathered(jams, self.name), self.name, self._process
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _process(self, batch: DataFrame, tag: str) -> None:
        if self._open.find(tag):
            return
        state = self._open.read(self._open.commits()[-1:])
        # Clamp arrival times so a message read out of order cannot precede those already processed.
        arrival_time = greatest(
            "arrived_at", get_max_timestamp(state, "processed_until")
        )
        with cached(batch), cached(
            self._judge(union_by_name(state, batch.withColumn("turn", arrival_time)))
        ) as flagged:
            self.late_messages.append(flagged.filter("is_late"), tag)
            self.table.upsert(self._increments(flagged), tag, unique=True)
            self._open.append(self._still_open(flagged.filter(~col("is_late"))), tag)

    def _judge(self, df: DataFrame) -> DataFrame:
        arrivals = df.select(
            lit(JAMS.topic).alias("topic"), "timestamp", col("turn").alias("arrived_at")
        )
        close_times = window_close_times(arrivals, [self.lateness], self.window).select(
            "window_start", "closes_at"
        )
        is_late = coalesce(col("turn") > col("closes_at"), lit(False))
        return lookup_join(df, close_times, ["window_start"]).withColumn(
            "is_late", is_late
        )

    def _increments(self, flagged: DataFrame) -> DataFrame:
        is_new = bool_or(~col("is_late")) & (count("processed_until") == 0)
        return (
            flagged.groupBy(*_OBSERVATION_KEYS)
            .agg(is_new.alias("is_new"), count_if("is_late").alias("late"))
            .groupBy(*_GROUP_KEYS)
            .agg(count_if("is_new").alias("count"), F.sum("late").alias("late"))
            .filter(col("count") + col("late") > 0)
            .select(*JAMS.area_keys, "count", "late", *window_bounds(self.window))
        )

    @staticmethod
    def _still_open(on_time: DataFrame) -> DataFrame:
        max_arrival_time = get_max_timestamp(on_time, "turn")
        return (
            on_time.filter(
                col("closes_at").isNull() | (col("closes_at") >= max_arrival_time)
            )
            .groupBy(*_OBSERVATION_KEYS)
            .agg(F.min("turn").alias("turn"))
            .withColumn("processed_until", max_arrival_time)
        )
