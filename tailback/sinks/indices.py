"""File-backed search indices for use when Elasticsearch is not available."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tailback.schemas import schema_of, text_columns
from tailback.sinks.external import document_key
from tailback.sinks.tables import KeyedTable


@dataclass(frozen=True)
class FileIndices:
    """A file-backed ``IndexStore`` with one keyed table per row index, plus one for all JSON documents."""

    root: str

    def write(self, df: DataFrame, name: str, keys: Sequence[str]) -> None:
        documents = df.withColumn("document_key", document_key(keys))
        self._index(df.sparkSession, name, df.schema).upsert(
            documents, uuid.uuid4().hex
        )

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        return self._index(spark, name, schema).read()

    def put(self, documents: DataFrame) -> None:
        self.documents(documents.sparkSession).upsert(documents, uuid.uuid4().hex)

    def documents(self, spark: SparkSession) -> KeyedTable:
        """Return the table of JSON documents written by ``put``."""
        keys = ["index_name", "document_key"]
        return KeyedTable(
            spark, f"{self.root}/documents", text_columns(*keys, "body"), keys
        )

    def _index(self, spark: SparkSession, name: str, schema: StructType) -> KeyedTable:
        stored_schema = schema_of(schema.toNullable(), text_columns("document_key"))
        return KeyedTable(spark, f"{self.root}/{name}", stored_schema, ["document_key"])
