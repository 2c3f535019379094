"""Jam and alert record definitions, and the schemas of the input tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

COMMUNE = ("country", "commune")
STREET = (*COMMUNE, "streetname")
DELIVERY_ORDER = ("arrived_at", "partition_no", "offset_no")


def schema_of(*schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate ``schemas`` and append ``columns`` as nullable fields."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def text_columns(*names: str) -> StructType:
    """Build a schema of string columns."""
    return schema_of(**dict.fromkeys(names, STRING))


@dataclass(frozen=True)
class Field:
    """An observation field, with its JSON keys in the feed and in messages."""

    feed_key: str
    message_key: str
    dtype: DataType = STRING

    @property
    def column(self) -> str:
        return self.message_key.lower()


@dataclass(frozen=True)
class RecordKind:
    """A record type (jam or alert). ``topic`` is also the name of the feed's array and of the keyed table."""

    name: str
    topic: str
    id_field: Field
    attributes: tuple[Field, ...]
    area_keys: tuple[str, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        return (self.id_field, *self.attributes)

    @property
    def id_column(self) -> str:
        return self.id_field.column

    @property
    def archive_name(self) -> str:
        return f"{self.name}_archive"

    @property
    def raw_name(self) -> str:
        return f"{self.topic}_raw"

    @property
    def statistics_name(self) -> str:
        return f"{self.topic}_stats_processed"

    @property
    def count_keys(self) -> tuple[str, ...]:
        return (*self.area_keys, self.id_column)

    @property
    def schema(self) -> StructType:
        return schema_of(
            **{field.column: field.dtype for field in self.fields}, timestamp=TIMESTAMP
        )

    @property
    def raw_schema(self) -> StructType:
        """The raw index schema: observation columns, delivery metadata and the event-date partition column."""
        return schema_of(self.schema, DELIVERY, utc_day=DATE)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def table_keys(self, history: bool) -> list[str]:
        """Return the primary key columns: id and timestamp for a history table, otherwise only the id."""
        return [self.id_column, "timestamp"] if history else [self.id_column]


# Map the JSON keys of feed records to those of the messages built from them.
JAMS = RecordKind(
    name="jam",
    topic="jams",
    id_field=Field("id", "idJam"),
    attributes=(
        Field("city", "commune"),
        Field("country", "country"),
        Field("street", "streetName"),
        Field("endNode", "streetEnd"),
        Field("speedKMH", "speedKmh", DOUBLE),
        Field("length", "length", DOUBLE),
    ),
    area_keys=("commune", "country"),
)
ALERTS = RecordKind(
    name="alert",
    topic="alerts",
    id_field=Field("id", "idAlert"),
    attributes=(
        Field("city", "commune"),
        Field("country", "country"),
        Field("type", "typeAlert"),
        Field("street", "streetName"),
    ),
    area_keys=("typealert", "country"),
)
KINDS = (JAMS, ALERTS)
TOPICS = tuple(kind.topic for kind in KINDS)

# Unified schema for jams and alerts; columns that do not apply to a record's type are null.
OBSERVATION = schema_of(
    text_columns("topic", "id", *STREET, "streetend"),
    speedkmh=DOUBLE,
    length=DOUBLE,
    typealert=STRING,
    timestamp=TIMESTAMP,
)
DELIVERY = schema_of(arrived_at=TIMESTAMP, partition_no=LONG, offset_no=LONG)
MESSAGE_SCHEMA = schema_of(DELIVERY, value=BINARY, topic=STRING)
WINDOW_SCHEMA = schema_of(window_start=TIMESTAMP, window_end=TIMESTAMP)

TABLE_SCHEMAS = {
    "view_lists": schema_of(file_id=LONG, file_name=STRING, csv_text=STRING),
    "captures": schema_of(
        visit_id=LONG,
        page_url=STRING,
        city=STRING,
        listen_start=TIMESTAMP,
        response_seq=LONG,
        response_ts=TIMESTAMP,
        url=STRING,
        body=STRING,
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "jam_archive": JAMS.schema,
    "alert_archive": ALERTS.schema,
    "jam_store": JAMS.schema,
    "alert_store": ALERTS.schema,
    "index_requests": schema_of(
        request_id=LONG,
        index_name=STRING,
        doc_id=STRING,
        body=STRING,
        sent_at=TIMESTAMP,
    ),
}
