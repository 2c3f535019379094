"""Output locations, checkpoints and query lifecycle management for streaming jobs."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tailback.filesystem import Location
from tailback.functions.times import format_interval
from tailback.session import PARQUET_TIMESTAMP_CONF, new_scratch_path, session_settings
from tailback.sinks.tables import AppendTable
from tailback.sources.tables import stream_parquet

# State partitions are never coalesced and each opens a store, so a caller may want fewer than for batch jobs.
STATE_PARTITIONS_SETTING = "spark.tailback.statePartitions"

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

BatchHandler = Callable[[DataFrame, str], object]
BatchFilter = Callable[[DataFrame], DataFrame]
# A job's input is a single stream; the application also accepts one stream per topic.
Source = DataFrame | Mapping[str, DataFrame]


class Workspace:
    """A job's output and checkpoint directory. Rerunning the job on the same directory resumes it.

    ``root`` defaults to a new directory under ``spark.checkpoint.dir``. Without an ``interval``,
    queries process all available input and stop; with one, they keep running at that trigger interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        interval: timedelta | None = None,
    ):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "job")).rstrip("/")
        self.interval = interval
        self.queries: list[StreamingQuery] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def progress_folder(self, name: str) -> Location:
        return Location(self.spark, self.path(f"_progress/{name}"))

    def pin(self, name: str, **settings: object) -> None:
        """Persist the settings that the state of ``name`` depends on, and raise if they differ on resume."""
        requested = ", ".join(
            f"{key}={value}" for key, value in sorted(settings.items())
        )
        pinned = (self.progress_folder(name) / "settings").write_if_absent(requested)
        if pinned != requested:
            raise ValueError(
                f"{self.path(name)} was started with {pinned}; use a new workspace for {requested}"
            )

    def append(
        self, stream: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Start appending a stream to the output ``name``, exactly once, with Spark's file sink."""
        writer = (
            stream.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", self.path(name))
        )
        self._start(writer, name)

    def appended(self, name: str, schema: StructType) -> DataFrame:
        """Read the output written by ``append``."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def each_batch(
        self, stream: DataFrame, name: str, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Start a query that calls ``handler(batch, batch_tag)`` for each micro-batch.

        A replayed batch has the same tag. A query restarted from a new checkpoint gets new
        tags, so that its batch 0 is not mistaken for the previous batch 0.
        """
        lineage_id = (self.progress_folder(name) / "lineage").write_if_absent(
            uuid.uuid4().hex[:12]
        )
        writer = stream.writeStream.outputMode(mode)
        # In update mode there is nothing to emit without input, and the next batch evicts old state anyway.
        with session_settings(
            self.spark,
            {
                f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": str(
                    mode == "append"
                ).lower()
            },
        ):
            self._start(
                writer.foreachBatch(
                    lambda batch, batch_id: handler(batch, f"{lineage_id}-{batch_id}")
                ),
                name,
            )

    @contextmanager
    def backlog_only(self) -> Iterator[None]:
        """Run queries started in this context with an ``availableNow`` trigger, and wait for them to stop on exit."""
        saved_interval = self.interval
        saved_queries = self.queries
        self.interval, self.queries = None, []
        try:
            with self.running():
                yield
        finally:
            self.interval, self.queries = saved_interval, saved_queries

    def catch_up(self, start_queries: Callable[[], None]) -> None:
        """Start queries and block until they have processed the backlog, which may take several micro-batches."""
        with self.backlog_only():
            start_queries()
        if self.interval is not None:
            start_queries()

    def gathered(
        self, stream: DataFrame, name: str, batch_filter: BatchFilter | None = None
    ) -> DataFrame:
        """Route the stream through a staging table, so that the backlog is read as a single micro-batch.

        Rate limiting splits a backlog into batches regardless of event time. If the watermark advanced
        between those batches, most of the backlog would be treated as late data.

        ``batch_filter`` filters each batch before staging. It receives a static DataFrame, so it needs no state store.
        """
        staging_name = f"{name}_inbox"
        if batch_filter is None:
            self.catch_up(lambda: self.append(stream, staging_name))
            return stream_parquet(self.spark, self.path(staging_name), stream.schema)
        table = AppendTable(
            self.spark, self.path(staging_name), stream.schema.toNullable()
        )
        # If a file sink metadata log exists, Spark reads only the files it lists and would miss new batches.
        if (table.folder / "_spark_metadata").exists():
            raise ValueError(
                f"{self.path(staging_name)} was started with whole batches; use a new workspace to thin them"
            )
        self.catch_up(
            lambda: self.each_batch(
                stream,
                staging_name,
                lambda batch, tag: table.append(batch_filter(batch), tag),
            )
        )
        return table.stream()

    def process_available(self) -> None:
        """Wait for each running query, in start order, to process all available input."""
        for query in self.queries:
            # The first call may return based on a source poll that began before the latest input arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    @contextmanager
    def running(self) -> Iterator[None]:
        """Wait for the queries started in this context. If one fails, stop the others and raise its error."""
        try:
            yield
            self._await_queries()
        finally:
            self.stop()

    def stop(self) -> None:
        queries, self.queries = self.queries, []
        for query in queries:
            query.stop()

    def _await_queries(self) -> None:
        pending = list(self.queries)
        while pending:
            active = [query for query in pending if not query.awaitTermination(0.05)]
            if self.interval is not None and len(active) < len(pending):
                return
            pending = active

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.interval))
        writer = writer.option(
            "checkpointLocation", (self.progress_folder(name) / "checkpoint").uri
        )
        with session_settings(
            self.spark, self._default_settings() | self._state_partitions()
        ):
            self.queries.append(writer.queryName(self.path(name)).start())

    def _state_partitions(self) -> dict[str, str]:
        n_partitions = self.spark.conf.get(STATE_PARTITIONS_SETTING, None)
        return {"spark.sql.shuffle.partitions": n_partitions} if n_partitions else {}

    def _default_settings(self) -> dict[str, str]:
        """Return default settings for new queries, omitting any already set on the session."""
        defaults = {
            **PARQUET_TIMESTAMP_CONF,
            # State is kept on disk rather than on the executors' heaps.
            f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
            f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        }
        if Location(self.spark, self.root).scheme() == "file":
            # On a local filesystem the default manager spawns several processes for every file it renames.
            manager_class = f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
            defaults[f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass"] = (
                manager_class
            )
        return {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }


class StreamingJob(ABC):
    """Base class for jobs that read one stream and store their outputs and checkpoints in a workspace."""

    name: str

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.spark = workspace.spark

    @abstractmethod
    def start(self, source: Source) -> None:
        """Start the job's queries in its workspace."""

    def run(self, source: Source) -> Self:
        """Start the job and await termination. Raise if any of its queries fails."""
        self._begun().make_folder()
        with self.workspace.running():
            self.start(source)
        return self

    def skip_backlog(self, source: Source) -> None:
        """Make a new job start from the latest offsets of its source. No-op if the job has started before."""
        if not self._begun().exists():
            with self.workspace.backlog_only():
                self.start(_make_empty_source(source))
            self._begun().make_folder()

    def _begun(self) -> Location:
        return self.workspace.progress_folder(self.name) / "begun"


def _make_empty_source(source: Source) -> Source:
    if isinstance(source, Mapping):
        return {name: _make_empty_source(stream) for name, stream in source.items()}
    return source.filter(lit(False))
