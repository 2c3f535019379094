"""Streaming ingestion that publishes captured responses as messages once their visit is finalized."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tailback.defaults import ALLOWED_LATENESS
from tailback.ingest.payloads import observations, parse_bodies
from tailback.ingest.responses import (
    DEFAULT_RESPONSE_FILTER,
    ResponseFilter,
    last_response,
)
from tailback.messages import encode
from tailback.schemas import LONG, schema_of
from tailback.session import cached
from tailback.sinks.tables import KeyedTable
from tailback.sources.topics import Topics
from tailback.streaming.state import with_watermark_column
from tailback.streaming.workspace import StreamingJob, Workspace

# Identifies a message's source response on topics that support headers.
PROVENANCE_SCHEMA = schema_of(visit_id=LONG, response_seq=LONG)


class ContinuousIngest(StreamingJob):
    """Buffers each visit's latest feed response and publishes it once when the visit closes.

    A visit closes when the watermark passes its start time. The watermark delay is the listening time
    plus ``grace``. ``final`` treats the pending captures as complete and flushes every unpublished visit,
    including any behind the watermark. Flushing does not advance the watermark, so visits added later
    are still accepted.
    """

    name = "ingest"

    def __init__(
        self,
        workspace: Workspace,
        topics: Topics,
        response_filter: ResponseFilter = DEFAULT_RESPONSE_FILTER,
        grace: timedelta = ALLOWED_LATENESS,
        final: bool = False,
    ):
        super().__init__(workspace)
        self.topics = topics
        self.listener = response_filter
        self.grace = grace
        self.final = final
        path = workspace.path("published_visits")
        self._published = KeyedTable(
            self.spark, path, schema_of(visit_id=LONG), ["visit_id"]
        )

    def start(self, captures: DataFrame) -> None:
        columns = ["visit_id", "listen_start", "response_seq", "response_ts", "body"]
        responses = self.workspace.gathered(
            self.listener.candidates(captures).select(columns), self.name
        )
        if self.final:
            # First finish any batch that a previous run only partially published.
            if self.workspace.progress_folder("closing").exists():
                with self.workspace.backlog_only():
                    self._close_by_clock(responses)
            with self.workspace.backlog_only():
                self.workspace.each_batch(responses, "flushing", self._publish)
        if not self.final or self.workspace.interval is not None:
            self._close_by_clock(responses)

    def _close_by_clock(self, responses: DataFrame) -> None:
        watermarked = with_watermark_column(
            responses, "listen_start", self.listener.listen_time + self.grace
        )
        self.workspace.each_batch(
            last_response(watermarked, "visit_id", "clock"), "closing", self._publish
        )

    def _publish(self, responses: DataFrame, tag: str) -> None:
        with cached(responses.drop("listen_start", "clock")) as closed_visits:
            ids = closed_visits.select("visit_id")
            if not self._published.is_new():
                in_range = col("visit_id").between(
                    *ids.agg(F.min("visit_id"), F.max("visit_id")).first()
                )
                ids = ids.join(
                    self._published.read().filter(in_range), "visit_id", "left_anti"
                )
            # Commit the visit ids before publishing so a replayed batch publishes the same visits.
            committed_ids = self._published.changes([self._published.upsert(ids, tag)])
            visits = last_response(
                closed_visits.join(committed_ids, "visit_id", "left_semi"), "visit_id"
            )
            provenance_cols = PROVENANCE_SCHEMA.fieldNames()
            self.topics.publish(
                encode(
                    observations(parse_bodies(visits), *provenance_cols),
                    provenance_cols,
                ),
                tag,
            )
