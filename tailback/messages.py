"""Message serialization: one UTF-8 JSON object per observation. Supports batch and streaming DataFrames."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from tailback.functions.columns import is_finite, with_column_once
from tailback.functions.json_values import is_json, with_json_object
from tailback.functions.times import parse_iso
from tailback.schemas import (
    ALERTS,
    DOUBLE,
    JAMS,
    KINDS,
    OBSERVATION,
    STRING,
    TOPICS,
    Field,
    RecordKind,
    schema_of,
)

# Message timestamps are ISO-8601 in UTC, with millisecond precision.
TIME_FORMAT = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}


def decode(messages: DataFrame, kind: RecordKind) -> DataFrame:
    """Decode one topic's messages, replacing ``value`` with the columns of ``kind``.

    Every message produces a row. Fields that cannot be parsed are null, and all fields are null
    if the value is not a JSON object.
    """
    parsed = _parse(messages.filter(col("topic") == kind.topic), [kind])
    fields = [
        col("_record")[field.message_key].alias(field.column) for field in kind.fields
    ]
    return parsed.select(*_envelope_columns(messages), *fields, "timestamp")


def decode_observations(messages: DataFrame) -> DataFrame:
    """Like ``decode``, but decode both topics into the common observation schema in one pass."""
    return _with_observation(messages.filter(col("topic").isin(*TOPICS))).drop(
        "value", "_record"
    )


def validate(messages: DataFrame) -> DataFrame:
    """Add each message's decoded fields and ``reason``: its first validation error, or null if valid."""
    topic = col("topic")
    reason = (
        when(~topic.isin(*TOPICS), "unknown_topic")
        .when(value_bytes() == 0, "empty")
        .when(
            col("_record").isNull(),
            when(is_json(_text()), "not_object").otherwise("not_json"),
        )
        .when(col("id").isNull(), "no_id")
        .when(col("timestamp").isNull(), "bad_time")
        .when((topic == JAMS.topic) & col("speedkmh").isNull(), "bad_speed")
        .when((topic == ALERTS.topic) & col("typealert").isNull(), "no_type")
    )
    return _with_observation(messages).withColumn("reason", reason).drop("_record")


def encode(observations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Encode each observation as a ``topic`` and JSON ``value``, omitting nulls and non-finite numbers (invalid in JSON)."""

    def encode_field(kind: RecordKind, field: Field) -> Column:
        column = col("id" if field == kind.id_field else field.column)
        return (
            when(is_finite(column), column) if field.dtype == DOUBLE else column
        ).alias(field.message_key)

    def encode_record(kind: RecordKind) -> Column:
        record = struct(
            *(encode_field(kind, field) for field in kind.fields), "timestamp"
        )
        return when(col("topic") == kind.topic, to_json(record, TIME_FORMAT))

    return observations.select(
        "topic",
        coalesce(*map(encode_record, KINDS)).cast("binary").alias("value"),
        *keep
    )


def union_observations(jams: DataFrame, alerts: DataFrame) -> DataFrame:
    """Union jams and alerts, adding ``topic`` and renaming their id columns to ``id``."""
    tagged_jams, tagged_alerts = (
        df.withColumnRenamed(kind.id_column, "id").select(
            lit(kind.topic).alias("topic"), "*"
        )
        for kind, df in zip(KINDS, (jams, alerts))
    )
    return tagged_jams.unionByName(tagged_alerts, allowMissingColumns=True)


def of_kind(observations: DataFrame, kind: RecordKind) -> DataFrame:
    """Filter observations to one topic and select the columns of ``kind``."""
    return (
        observations.filter(col("topic") == kind.topic)
        .withColumnRenamed("id", kind.id_column)
        .select(kind.columns)
    )


def observation_fields(read_field: Callable[[Field], Column]) -> dict[str, Column]:
    """Build the common schema's columns by applying ``read_field`` to the matching field of each row's topic."""
    candidates: dict[str, list[Column]] = {
        name: [] for name in OBSERVATION.fieldNames()
    }
    for kind in KINDS:
        for field in kind.fields:
            name = "id" if field == kind.id_field else field.column
            candidates[name].append(when(col("topic") == kind.topic, read_field(field)))
    return {name: coalesce(*columns) for name, columns in candidates.items() if columns}


def as_text(messages: DataFrame) -> DataFrame:
    """Return each message's position and its value as text. Invalid byte sequences become U+FFFD."""
    text = make_valid_utf8(col("value").cast("string"))
    return messages.select(
        "topic", "partition_no", "offset_no", text.alias("value_text")
    )


def value_bytes() -> Column:
    """Return the size of a message's value in bytes, or 0 if it is null."""
    return coalesce(octet_length("value"), lit(0)).cast("long")


def _text() -> Column:
    return try_validate_utf8(col("value").cast("string"))


def _envelope_columns(messages: DataFrame) -> list[str]:
    return [name for name in messages.columns if name != "value"]


def _parse(messages: DataFrame, kinds: Sequence[RecordKind]) -> DataFrame:
    field_types = {
        field.message_key: field.dtype for kind in kinds for field in kind.fields
    }
    parsed = with_json_object(
        messages, "_record", _text(), schema_of(**field_types, timestamp=STRING)
    )
    return with_column_once(parsed, "timestamp", parse_iso("_record.timestamp"))


def _with_observation(messages: DataFrame) -> DataFrame:
    return _parse(messages, KINDS).withColumns(
        observation_fields(lambda field: col("_record")[field.message_key])
    )
