"""Quarantine messages that would otherwise silently decode to nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tailback.messages import of_kind, validate
from tailback.schemas import (
    BINARY,
    DELIVERY,
    MESSAGE_SCHEMA,
    OBSERVATION,
    STRING,
    RecordKind,
    schema_of,
)
from tailback.sinks.tables import AppendTable

_QUARANTINE = "quarantine"


class MessageRouter:
    """Routes messages to the ``jams``, ``alerts`` and ``quarantine`` outputs.

    The outputs are partitions of one table, so each batch is read once and committed to all three atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = schema_of(
            OBSERVATION, DELIVERY, value=BINARY, reason=STRING, output=STRING
        )
        self._table = AppendTable(spark, path, schema, partition_by=["output"])

    def sort(self, messages: DataFrame, tag: str) -> None:
        """Validate and route a batch, idempotently per tag."""
        is_invalid = col("reason").isNotNull()
        routing_columns = {
            "output": when(is_invalid, _QUARANTINE).otherwise(col("topic")),
            "value": when(is_invalid, col("value")),
        }
        self._table.append(validate(messages).withColumns(routing_columns), tag)

    def quarantined(self) -> DataFrame:
        """Return the invalid messages with their original bytes and rejection reason."""
        return self._output(_QUARANTINE).select(*MESSAGE_SCHEMA.fieldNames(), "reason")

    def valid(self, kind: RecordKind) -> DataFrame:
        """Return the valid, decoded messages for a topic."""
        return of_kind(self._output(kind.topic), kind)

    def _output(self, name: str) -> DataFrame:
        return self._table.read().filter(col("output") == name)
