"""Streaming filters for deduplication, new alert detection and slowdown detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tailback.analytics.speeds import usual_speeds
from tailback.functions.columns import all_not_null
from tailback.functions.traffic import has_valid_speed
from tailback.messages import decode, decode_observations
from tailback.operators.groups import union_by_name
from tailback.operators.skew import hash_join
from tailback.schemas import (
    ALERTS,
    DELIVERY,
    DOUBLE,
    JAMS,
    LONG,
    OBSERVATION,
    STREET,
    TIMESTAMP,
    schema_of,
    text_columns,
)
from tailback.sinks.tables import AppendTable
from tailback.streaming.state import deduplicate_by_arrival
from tailback.streaming.workspace import StreamingJob, Workspace


class Deduplicator(StreamingJob):
    """Appends the first message for each topic, id and timestamp.

    Duplicates are removed regardless of how far apart they arrive, so state never expires.
    """

    name = "observations"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.table = AppendTable(
            self.spark, workspace.path(self.name), schema_of(OBSERVATION, DELIVERY)
        )

    def start(self, messages: DataFrame) -> None:
        deduplicated = deduplicate_by_arrival(
            decode_observations(messages), ["topic", "id", "timestamp"]
        )
        self.workspace.each_batch(deduplicated, self.name, self.table.append, "update")

    def read(self) -> DataFrame:
        return self.table.read()


class NewAlertDetector(StreamingJob):
    """Emits the first message for each alert that is not in ``known_alerts``.

    The first batch seeds the state store with the known ids, so later batches do not need to
    reread them or the previously emitted alerts.
    """

    name = "new_alerts"

    def __init__(self, workspace: Workspace, known_alerts: DataFrame):
        super().__init__(workspace)
        self.known = known_alerts
        self.table = AppendTable(
            self.spark,
            workspace.path(self.name),
            schema_of(ALERTS.schema, arrived_at=TIMESTAMP),
        )
        self._known_ids = AppendTable(
            self.spark, workspace.path("known_alerts"), text_columns("idalert")
        )

    def start(self, messages: DataFrame) -> None:
        if not self._known_ids.commits():
            self._known_ids.append(self.known, "known")
        # Known ids have a null arrival time, so they sort before any message.
        alerts = union_by_name(
            decode(messages, ALERTS).drop("topic"), self._known_ids.stream()
        ).filter(all_not_null("idalert"))
        new_alerts = deduplicate_by_arrival(alerts, ["idalert"]).filter(
            all_not_null("arrived_at")
        )
        self.workspace.each_batch(new_alerts, self.name, self.table.append, "update")

    def read(self) -> DataFrame:
        return self.table.read()


class SlowdownDetector(StreamingJob):
    """Flags jam messages with a speed below ``ratio`` times their street's baseline speed.

    Baseline speeds are computed from the archive on the first run and persisted across restarts.
    """

    name = "slower_than_usual"
    SCHEMA = schema_of(
        schema_of(partition_no=LONG, offset_no=LONG),
        text_columns("idjam", *STREET),
        timestamp=TIMESTAMP,
        speedkmh=DOUBLE,
        usual_speed=DOUBLE,
    )

    def __init__(self, workspace: Workspace, archive: DataFrame, ratio: float = 0.5):
        super().__init__(workspace)
        self.archive, self.ratio = archive, ratio
        baseline_schema = schema_of(text_columns(*STREET), usual_speed=DOUBLE)
        self._usual = AppendTable(
            self.spark, workspace.path("usual_speeds"), baseline_schema
        )

    def start(self, messages: DataFrame) -> None:
        if not self._usual.commits():
            self._usual.append(usual_speeds(self.archive), "archive")
        jams = hash_join(
            decode(messages, JAMS).filter(has_valid_speed() & all_not_null(*STREET)),
            self._usual.read(),
            STREET,
        )
        slowdowns = jams.filter(col("speedkmh") < col("usual_speed") * self.ratio)
        self.workspace.append(slowdowns.to(self.SCHEMA), self.name)

    def read(self) -> DataFrame:
        return self.workspace.appended(self.name, self.SCHEMA)
