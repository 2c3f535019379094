"""Keyed tables for observations and statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tailback.messages import union_observations
from tailback.schemas import (
    DELIVERY,
    DELIVERY_ORDER,
    LONG,
    WINDOW_SCHEMA,
    RecordKind,
    schema_of,
    text_columns,
)
from tailback.session import spill_to_table
from tailback.sinks.external import IndexStore, document_key
from tailback.sinks.tables import KeyedTable


def open_observation_table(
    spark: SparkSession,
    root: str,
    kind: RecordKind,
    history: bool,
    by_day: bool = False,
) -> KeyedTable:
    """Open or create the ``jams`` or ``alerts`` table: one row per id and timestamp, or only the latest per id.

    Rows store their message position as a tiebreaker, so upsert results do not depend on write order.
    Rows loaded without a position lose ties to messages. A ``history`` table can be partitioned ``by_day``.
    """
    keys = kind.table_keys(history)
    order_columns = DELIVERY_ORDER if history else ("timestamp", *DELIVERY_ORDER)
    partition_time_column = "timestamp" if history and by_day else None
    return KeyedTable(
        spark,
        f"{root}/{kind.topic}",
        schema_of(kind.schema, DELIVERY),
        keys,
        order_columns,
        day_of=partition_time_column,
    )


def load_stored_rows(table: KeyedTable, export_df: DataFrame) -> None:
    """Load an export with one row per id into the table. Subsequent loads are no-ops."""
    if not table.find("stored-rows"):
        table.upsert(export_df, "stored-rows", unique=True)


def open_statistics_table(
    spark: SparkSession, root: str, kind: RecordKind, by_day: bool = False
) -> KeyedTable:
    """Open or create a topic's table of windowed counts. A later count replaces an earlier one."""
    schema = schema_of(
        schema_of(text_columns(*kind.count_keys), count=LONG), WINDOW_SCHEMA
    )
    keys = [*kind.count_keys, "window_start"]
    partition_time_column = "window_start" if by_day else None
    return KeyedTable(
        spark,
        f"{root}/{kind.statistics_name}",
        schema,
        keys,
        day_of=partition_time_column,
    )


def repair_statistics(
    store: IndexStore, counts: DataFrame, kind: RecordKind
) -> DataFrame:
    """Upsert the windowed ``counts`` that are missing or incorrect in a topic's statistics index.

    Returns the written rows with their ``document_key`` and ``count_before``. A repeated repair returns no rows.
    """
    keys = [*kind.count_keys, "window_start"]
    stored = store.read(counts.sparkSession, kind.statistics_name, counts.schema)
    joined = counts.withColumn("document_key", document_key(keys)).join(
        stored.select("document_key", col("count").alias("count_before")),
        "document_key",
        "left",
    )
    changed = spill_to_table(
        joined.fillna({"count_before": 0}).filter("count <> count_before"), "repairs"
    )
    if not changed.isEmpty():
        store.write(changed.select(counts.columns), kind.statistics_name, keys)
    return changed


def union_statistics(jams: KeyedTable, alerts: KeyedTable) -> DataFrame:
    """Union both statistics tables, with ``topic`` identifying each row's source."""
    combined = union_observations(jams.read(), alerts.read())
    return combined.select(
        "topic",
        "id",
        "country",
        "commune",
        "typealert",
        "count",
        *WINDOW_SCHEMA.fieldNames(),
    )


def describe_table(table: KeyedTable, kind: RecordKind) -> DataFrame:
    """Return one row per stored observation column with its data type, key flag and non-null count."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            lit(name in table.definition["keys"]).alias("is_key"),
            count("*").alias("row_count"),
            count(name).alias("filled"),
        )
        for position, (name, data_type) in enumerate(
            table.definition["columns"], start=1
        )
        if name in kind.columns
    ]
    summary = table.read().agg(array(*column_stats).alias("columns"))
    return summary.select(lit(kind.topic).alias("table_name"), inline("columns"))
