"""Streaming application that writes each topic to a raw index, a keyed table and windowed counts.

::

    topic -> decode -> <topic>_raw -+-> filter -> table <topic>
                                    +-> filter -> watermark -> count -> <topic>_stats_processed

The table and count queries read from the raw index rather than the topic. As a result, JSON is parsed
once, each query reads only the columns and rows it needs, and a random id is generated once and stays
consistent across all three outputs even when a batch is retried.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tailback.analytics.counts import with_window_start, kept, window_bounds
from tailback.defaults import COUNT_WINDOW, ALLOWED_LATENESS, SLOW_THRESHOLD_KMH
from tailback.functions.times import utc_date
from tailback.maintenance.stores import open_observation_table, open_statistics_table
from tailback.messages import decode
from tailback.operators.groups import get_min_timestamp, lookup_join
from tailback.schemas import DELIVERY_ORDER, KINDS, RecordKind
from tailback.sinks.external import Store
from tailback.sinks.tables import KeyedTable
from tailback.sources.tables import stream_parquet
from tailback.streaming.state import deduplicate_by_arrival, with_window_watermark
from tailback.streaming.workspace import Source, StreamingJob, Workspace


@dataclass(frozen=True)
class JobSettings:
    """Filtering, windowing and output settings for the application.

    ``random_ids`` replaces each message's source id with a new UUID, so no message is treated as a
    duplicate. ``partition_by_day`` enables partition pruning by day on every output, at the cost of more
    files. Raw indices and statistics are mirrored to ``index_store``, and tables to ``table_store``.
    """

    slow_below_kmh: float = SLOW_THRESHOLD_KMH
    window: timedelta = COUNT_WINDOW
    lateness: timedelta = ALLOWED_LATENESS
    random_ids: bool = False
    partition_by_day: bool = True
    index_store: Store | None = None
    table_store: Store | None = None


DEFAULT_SETTINGS = JobSettings()


def with_random_ids(observations: DataFrame, kind: RecordKind) -> DataFrame:
    """Replace the source id with a random version-4 UUID."""
    return observations.withColumn(kind.id_column, expr("uuid()"))


class RawIndex(StreamingJob):
    """Stores every decoded message of a topic with its offset, including fast, duplicate, late and malformed ones."""

    def __init__(
        self,
        workspace: Workspace,
        kind: RecordKind,
        settings: JobSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(workspace)
        self.kind = kind
        self.settings = settings
        self.name = kind.raw_name
        workspace.pin(
            self.name,
            random_ids=settings.random_ids,
            partition_by_day=settings.partition_by_day,
        )

    def start(self, messages: DataFrame) -> None:
        self._begun().make_folder()
        decoded = decode(messages, self.kind).withColumn(
            "utc_day", utc_date("timestamp")
        )
        if self.settings.random_ids:
            decoded = with_random_ids(decoded, self.kind)
        partition_by = ["utc_day"] if self.settings.partition_by_day else []
        self.workspace.append(
            decoded.select(self.kind.raw_schema.fieldNames()), self.name, partition_by
        )

    def read(self) -> DataFrame:
        return self.workspace.appended(self.name, self.kind.raw_schema)

    def stream(self) -> DataFrame:
        return stream_parquet(
            self.spark, self.workspace.path(self.name), self.kind.raw_schema
        )


class TopicJob:
    """Manages the three outputs of one topic: ``raw``, ``table`` (keyed by id and time) and ``statistics``."""

    def __init__(self, workspace: Workspace, kind: RecordKind, settings: JobSettings):
        self.workspace = workspace
        self.kind = kind
        self.settings = settings
        workspace.pin(kind.statistics_name, window=settings.window)
        self.raw = RawIndex(workspace, kind, settings)
        table_args = (workspace.spark, workspace.root, kind)
        by_day = settings.partition_by_day
        self.table = open_observation_table(
            *table_args, history=not settings.random_ids, by_day=by_day
        )
        self.statistics = open_statistics_table(*table_args, by_day=by_day)
        # Keep running totals in a separate table so the stream never increments counts written by a backfill.
        path = workspace.path(f"{kind.topic}_tally")
        schema = self.statistics.schema
        keys = self.statistics.keys
        self._tally = KeyedTable(
            workspace.spark, path, schema, keys, counters=["count"]
        )

    def follow_raw_index(self) -> None:
        """Start the queries that read from the raw index. Only the count query drops late rows."""
        df = kept(self.raw.stream(), self.kind, self.settings.slow_below_kmh)
        self.workspace.each_batch(df, self.kind.topic, self._store_rows)
        self.workspace.each_batch(
            self._new_sightings(df),
            self.kind.statistics_name,
            self._store_counts,
            "update",
        )
        if self.settings.index_store:
            self.workspace.each_batch(
                self.raw.stream(), f"{self.raw.name}_mirror", self._mirror_raw
            )

    def _new_sightings(self, df: DataFrame) -> DataFrame:
        """Deduplicate observations, keeping state for open windows. This is the only stateful operator."""
        watermarked = with_window_watermark(
            df, self.settings.window, self.settings.lateness, held_by="arrived_at"
        )
        keys = ["clock", *self.kind.count_keys, "timestamp"]
        return deduplicate_by_arrival(watermarked.select(keys), keys)

    def _store_rows(self, batch: DataFrame, tag: str) -> None:
        commit = self.table.upsert(batch, tag, unique=self.settings.random_ids)
        if store := self.settings.table_store:
            store.write(
                self.table.changes([commit]).select(self.kind.columns),
                self.kind.topic,
                self.table.keys,
            )

    def _store_counts(self, batch: DataFrame, tag: str) -> None:
        keys = self.statistics.keys
        window = self.settings.window
        totals_commit = self._tally.upsert(
            with_window_start(batch, window).groupBy(keys).count(), tag, unique=True
        )
        counts = increments = self._tally.changes([totals_commit])
        if totals_commit.number:
            # Closed windows receive no new observations, so this filter skips all but the newest files.
            is_open = col("window_start") >= get_min_timestamp(
                increments, "window_start"
            )
            counts = self._tally.read(
                lambda df: lookup_join(
                    df.filter(is_open), increments, keys, "left_semi"
                )
            )
        counts = counts.select(*self.kind.count_keys, "count", *window_bounds(window))
        commit = self.statistics.upsert(counts, tag, unique=True)
        if store := self.settings.index_store:
            store.write(
                self.statistics.changes([commit]),
                self.kind.statistics_name,
                self.statistics.keys,
            )

    def _mirror_raw(self, batch: DataFrame, tag: str) -> None:
        self.settings.index_store.write(
            batch.drop("utc_day"), self.raw.name, DELIVERY_ORDER
        )


class TrafficApplication(StreamingJob):
    """Runs the jobs for the selected topics (both by default). If any query fails, all are stopped."""

    name = "application"

    def __init__(
        self,
        workspace: Workspace,
        settings: JobSettings = DEFAULT_SETTINGS,
        kinds: Sequence[RecordKind] = KINDS,
    ):
        super().__init__(workspace)
        self.jobs = {kind.topic: TopicJob(workspace, kind, settings) for kind in kinds}

    def start(self, messages: Source) -> None:
        """Start from a combined stream, or from one stream per topic to avoid reading each Kafka topic twice.

        Counting starts after the raw indices have ingested the backlog, so rate limits cannot make backlog rows late.
        """

        def start_raw_indices() -> None:
            for topic, job in self.jobs.items():
                job.raw.start(_get_topic_stream(topic, messages))

        self.workspace.catch_up(start_raw_indices)
        for job in self.jobs.values():
            job.follow_raw_index()

    def skip_backlog(self, messages: Source) -> None:
        for topic, job in self.jobs.items():
            job.raw.skip_backlog(_get_topic_stream(topic, messages))


def _get_topic_stream(topic: str, messages: Source) -> DataFrame:
    return messages[topic] if isinstance(messages, Mapping) else messages


class TableUpsertJob(StreamingJob):
    """Upserts a topic directly into a keyed table, without a raw index or counts.

    If the table is keyed by id alone, messages with a null id are dropped.
    """

    def __init__(self, workspace: Workspace, kind: RecordKind, table: KeyedTable):
        super().__init__(workspace)
        self.kind = kind
        self.table = table
        self.name = f"{kind.topic}_feed"

    def start(self, messages: DataFrame) -> None:
        df = kept(decode(messages, self.kind), self.kind)
        if self.table.keys == [self.kind.id_column]:
            df = df.filter(col(self.kind.id_column).isNotNull())
        self.workspace.each_batch(
            df.to(self.table.schema), self.name, self.table.upsert
        )

    def read(self) -> DataFrame:
        return self.table.read().select(self.kind.columns)
