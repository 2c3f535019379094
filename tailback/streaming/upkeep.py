"""Maintenance jobs that can run as streaming queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tailback.maintenance.documents import DocumentIndices
from tailback.maintenance.quarantine import MessageRouter
from tailback.messages import as_text
from tailback.schemas import INT, LONG, STRING, schema_of
from tailback.sinks.external import IndexStore
from tailback.streaming.workspace import StreamingJob, Workspace


class ConsumerGroup(StreamingJob):
    """Appends each message once, as text, to the log for ``group``. Each group has its own checkpoint."""

    SCHEMA = schema_of(
        topic=STRING, partition_no=LONG, offset_no=LONG, run_no=INT, value_text=STRING
    )

    def __init__(self, workspace: Workspace, group: str = "default"):
        super().__init__(workspace)
        self.name = f"consumed_by_{group}"

    def start(self, messages: DataFrame) -> None:
        runs_dir = self.workspace.progress_folder(self.name) / "runs"
        runs_dir.make_folder()
        run_no = len(runs_dir.partitions("run")) + 1
        (runs_dir / f"run={run_no}").make_folder()
        self.workspace.append(
            as_text(messages).withColumn("run_no", lit(run_no)), self.name
        )

    def read(self) -> DataFrame:
        """Return each message's topic, partition, offset and text, with the number of the run that consumed it."""
        return self.workspace.appended(self.name, self.SCHEMA)


class Quarantine(StreamingJob):
    """Routes incoming messages to the valid or quarantine output."""

    name = "sorted_messages"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.sorter = MessageRouter(self.spark, workspace.path(self.name))

    def start(self, messages: DataFrame) -> None:
        self.workspace.each_batch(messages, self.name, self.sorter.sort)

    def read(self) -> DataFrame:
        return self.sorter.quarantined()


class Indexer(StreamingJob):
    """Applies index requests as they arrive."""

    name = "indices"

    def __init__(self, workspace: Workspace, mirror: IndexStore | None = None):
        super().__init__(workspace)
        self.indices = DocumentIndices(self.spark, workspace.path(self.name), mirror)

    def start(self, requests: DataFrame) -> None:
        self.workspace.each_batch(requests, self.name, self.indices.apply)

    def read(self) -> DataFrame:
        return self.indices.read()
