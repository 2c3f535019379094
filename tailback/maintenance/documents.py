"""Document indices that store the latest full document per id."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    is_variant_null,
    lit,
    min_by,
    schema_of_variant,
    struct,
    when,
)

from tailback.functions.json_values import (
    get_json_path,
    json_type,
    with_json_document,
    with_json_object,
)
from tailback.messages import union_observations, encode
from tailback.operators.groups import lookup_join
from tailback.schemas import LONG, TABLE_SCHEMAS, schema_of, text_columns
from tailback.session import cached
from tailback.sinks.external import IndexStore, document_key
from tailback.sinks.tables import AppendTable, KeyedTable

REQUEST = TABLE_SCHEMAS["index_requests"]
_KEYS = ["index_name", "doc_id", "own_id"]


class DocumentIndices:
    """Applies index requests. The result is independent of batch boundaries.

    The current state of each document affected by a batch is written to ``mirror`` under the caller-supplied id,
    so an out-of-order request cannot overwrite a newer one there either.
    """

    def __init__(
        self, spark: SparkSession, root: str, mirror: IndexStore | None = None
    ):
        self.mirror = mirror
        self.rejected = AppendTable(spark, f"{root}/rejected", REQUEST)
        self._documents = KeyedTable(
            spark,
            f"{root}/documents",
            schema_of(REQUEST, own_id=LONG, version=LONG, loads=LONG),
            _KEYS,
            newest_by=["sent_at", "request_id"],
            counters=["version", "loads"],
        )

    def load(self, jams: DataFrame, alerts: DataFrame) -> None:
        """Seed the indices once with a message-format document per keyed table row. Any request overwrites it."""
        documents = encode(union_observations(jams, alerts), keep=["id"]).select(
            col("topic").alias("index_name"),
            col("id").alias("doc_id"),
            col("value").cast("string").alias("body"),
        )
        self._upsert(
            documents.withColumns({"version": lit(0), "loads": lit(1)}), "stored-rows"
        )

    def apply(self, requests: DataFrame, tag: str) -> None:
        """Apply a batch, idempotently per tag. Requests whose body is not a JSON object go to ``rejected``.

        Each request without a ``doc_id`` creates a new document.
        """
        parsed_df = with_json_object(
            requests, "accepted", "body", text_columns("timestamp")
        )
        with cached(
            parsed_df.withColumn("accepted", col("accepted").isNotNull())
        ) as validated_df:
            self.rejected.append(validated_df.filter(~col("accepted")), tag)
            fallback_id = when(col("doc_id").isNull(), col("request_id"))
            metadata_columns = {
                "own_id": fallback_id,
                "version": lit(1),
                "loads": lit(0),
            }
            self._upsert(
                validated_df.filter("accepted").withColumns(metadata_columns), tag
            )

    def read(self, index_name: str | None = None) -> DataFrame:
        """Return the documents in the given index, or in all indices by default.

        ``version`` counts accepted requests, and ``from_store`` marks documents seeded from a stored row.
        """
        from_store = (col("loads") > 0).alias("from_store")
        documents = self._documents.read().select(
            "request_id", "index_name", "doc_id", "body", "version", from_store
        )
        return (
            documents
            if index_name is None
            else documents.filter(col("index_name") == index_name)
        )

    def _upsert(self, documents: DataFrame, tag: str) -> None:
        commit = self._documents.upsert(documents, tag)
        if self.mirror:
            changed_keys = self._documents.changes([commit]).select(_KEYS)
            current_df = self._documents.read(
                lambda df: lookup_join(df, changed_keys, _KEYS, "left_semi")
            )
            key = coalesce("doc_id", document_key(_KEYS)).alias("document_key")
            self.mirror.put(current_df.select("index_name", key, "body"))


def infer_field_types(requests: DataFrame) -> DataFrame:
    """Return the JSON types observed for each top-level field per index, ignoring nulls.

    A search index without an explicit mapping infers a field's type from its first value, reported as
    ``mapped_type``. Later values of another type are coerced, or their documents are rejected.
    """
    fields = get_json_path("document", "$", "map<string, variant>")
    sort_key = struct("sent_at", "request_id")
    types = (
        with_json_document(requests, "document", "body")
        .select(
            "index_name",
            "sent_at",
            "request_id",
            explode(fields).alias("field_name", "value"),
        )
        .filter(~is_variant_null("value") & col("value").isNotNull())
        .groupBy(
            "field_name",
            "index_name",
            json_type(schema_of_variant("value")).alias("json_type"),
        )
        .agg(count("*").alias("requests"), F.min(sort_key).alias("first"))
    )
    # JSON has five non-null types, so each window partition has at most five rows.
    mapped_type = (
        min_by("json_type", "first")
        .over(Window.partitionBy("index_name", "field_name"))
        .alias("mapped_type")
    )
    first_sent = col("first.sent_at").alias("first_sent")
    return types.select(
        "index_name", "field_name", "json_type", "requests", first_sent, mapped_type
    )
