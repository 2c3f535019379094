"""Sinks that mirror job outputs to Cassandra and Elasticsearch through their Spark connectors.

The connector packages must be on the classpath. Every write is an upsert by key, so replaying a
batch is idempotent.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    regexp_replace,
    struct,
    timestamp_micros,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tailback.functions.columns import fingerprint

_ELASTICSEARCH_FORMAT = "org.elasticsearch.spark.sql"


class Store(Protocol):
    """A data store that supports upserts."""

    def write(self, df: DataFrame, name: str, keys: Sequence[str]) -> None:
        """Upsert ``df`` into the table or index ``name``."""


class IndexStore(Store, Protocol):
    """A document store keyed by ``document_key``."""

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        """Read the index ``name``, including ``document_key``. The result is empty if the index does not exist."""

    def put(self, documents: DataFrame) -> None:
        """Create or overwrite documents from rows of ``index_name``, ``document_key`` and a JSON object ``body``."""


def document_key(keys: Sequence[str]) -> Column:
    """Derive a row's document id from ``keys`` alone, distinguishing nulls from empty strings."""
    return F.hex(fingerprint(*keys))


@dataclass(frozen=True)
class Elasticsearch:
    """An ``IndexStore`` that upserts one Elasticsearch document per row, using an id derived from the keys."""

    nodes: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, name: str, keys: Sequence[str]) -> None:
        self._save(
            df.withColumn("document_key", document_key(keys)),
            name,
            {"es.mapping.exclude": "document_key"},
        )

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        options = self._options(
            name, {"es.read.metadata": "true", "es.index.read.missing.as.empty": "true"}
        )
        read_schema = StructType(
            [*schema, *StructType.fromDDL("_metadata map<string, string>")]
        )
        documents = spark.read.load(
            format=_ELASTICSEARCH_FORMAT, schema=read_schema, **options
        )
        return documents.select(
            *schema.fieldNames(), col("_metadata")["_id"].alias("document_key")
        )

    def put(self, documents: DataFrame) -> None:
        """Write serialized JSON, adding the index and id as fields because the connector only reads them from there."""
        meta = to_json(struct("index_name", "document_key"))
        body_tail = regexp_replace("body", r"\A\s*\{\s*", "")
        doc = concat(
            left(meta, length(meta) - 1),
            when(body_tail.startswith("}"), "").otherwise(","),
            body_tail,
        )
        self._save(
            documents.select(doc.alias("value")),
            "{index_name}",
            {"es.input.json": "true"},
        )

    def _save(
        self, documents: DataFrame, resource: str, extra_options: Mapping[str, str]
    ) -> None:
        options = self._options(
            resource, {"es.mapping.id": "document_key", **extra_options}
        )
        documents.write.save(format=_ELASTICSEARCH_FORMAT, mode="append", **options)

    def _options(
        self, resource: str, extra_options: Mapping[str, str]
    ) -> dict[str, str]:
        return {
            "es.nodes": self.nodes,
            "es.resource": resource,
            **extra_options,
            **self.options,
        }


@dataclass(frozen=True)
class Cassandra:
    """A ``Store`` with one Cassandra row per key. Null and empty primary keys are invalid, so sentinels are used."""

    host: str
    keyspace: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, name: str, keys: Sequence[str]) -> None:
        dtypes = dict(df.dtypes)
        filled_keys = {}
        for key in keys:
            if dtypes[key] == "timestamp":
                filled_keys[key] = coalesce(key, timestamp_micros(lit(0)))
            elif dtypes[key] == "string":
                filled_keys[key] = when(col(key) == "", "(empty)").otherwise(
                    coalesce(key, lit("(none)"))
                )
        options = {
            "spark.cassandra.connection.host": self.host,
            "keyspace": self.keyspace,
            "table": name,
        }
        df.withColumns(filled_keys).write.save(
            format="org.apache.spark.sql.cassandra",
            mode="append",
            **{**options, **self.options},
        )


def create_keyspace_statement(keyspace: str, replication_factor: int) -> str:
    """Return the CQL that creates a keyspace within a single data centre."""
    replication = (
        f"{{'class': 'SimpleStrategy', 'replication_factor': {replication_factor}}}"
    )
    return f"CREATE KEYSPACE IF NOT EXISTS {keyspace} WITH replication = {replication};"


def create_table_statement(
    keyspace: str, name: str, schema: StructType, keys: Sequence[str]
) -> str:
    """Return the CQL that creates a table for ``Cassandra.write``."""
    column_defs = [
        f"{column.name} {column.dataType.simpleString().replace('string', 'text')}"
        for column in schema
    ]
    body = ", ".join([*column_defs, f"PRIMARY KEY ({', '.join(keys)})"])
    return f"CREATE TABLE IF NOT EXISTS {keyspace}.{name} ({body});"
