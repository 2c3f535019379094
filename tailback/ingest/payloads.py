"""Extract jams and alerts from feed response bodies.

Each body is parsed once, into a variant, because the feed is too inconsistent for a fixed schema: a
single scalar among the records would make an entire typed array null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    inline,
    is_variant_null,
    lit,
    struct,
    try_variant_get,
)

from tailback.functions.columns import with_column_once
from tailback.functions.json_values import (
    json_number,
    get_json_path,
    with_json_document,
)
from tailback.functions.times import MILLISECOND, floor_time
from tailback.messages import observation_fields
from tailback.schemas import DOUBLE, KINDS, OBSERVATION, TOPICS, Field

# Valid JSON values treated as "no data": null, false, any representation of zero, and the empty string.
_NO_DATA = r'\A\s*(?:null|false|-?0(?:\.0+)?(?:[eE][+-]?\d+)?|"")\s*\z'
_FEED_TYPES = {
    field.feed_key: "variant" if field.dtype == DOUBLE else "string"
    for kind in KINDS
    for field in kind.fields
}
_FEED_RECORD = (
    f"struct<{', '.join(f'{key}: {dtype}' for key, dtype in _FEED_TYPES.items())}>"
)


def parse_bodies(responses_df: DataFrame) -> DataFrame:
    """Parse ``body`` and replace it with the following columns.

    ``usable``: the body is valid JSON and not a "no data" value. ``is_object``: the body is a JSON object.
    ``jams`` and ``alerts``: the non-null elements of those arrays, or null if there is no such array.
    """
    is_valid = col("_payload").isNotNull()

    def extract_array(name: str) -> Column:
        items = get_json_path("_payload", f"$.{name}", "array<variant>")
        return F.filter(items, lambda item: item.isNotNull() & ~is_variant_null(item))

    parsed_columns = {
        "usable": is_valid & ~col("body").rlike(_NO_DATA),
        "is_object": is_valid & col("body").rlike(r"\A\s*\{"),
        **{topic: extract_array(topic) for topic in TOPICS},
    }
    return (
        with_json_document(responses_df, "_payload", "body")
        .withColumns(parsed_columns)
        .drop("body", "_payload")
    )


def element_count(topic: str) -> Column:
    """Return the number of messages that a parsed body yields for a topic."""
    return coalesce(array_size(topic), lit(0)).cast("long")


def elements(payloads_df: DataFrame, *keep: str) -> DataFrame:
    """Explode the parsed arrays into one row per element, with ``topic`` and ``element`` columns."""
    arrays = array(
        *(
            struct(lit(topic).alias("topic"), col(topic).alias("_items"))
            for topic in TOPICS
        )
    )
    return payloads_df.select(*keep, inline(arrays)).select(
        *keep, "topic", explode("_items").alias("element")
    )


def element_id(element: Column) -> Column:
    """Extract a record's id as a string so that 12 and "12" compare equal."""
    return try_variant_get(element, "$.id", "string")


def records(payloads_df: DataFrame, *keep: str) -> DataFrame:
    """Flatten each element's fields into columns. ``is_record`` is false for non-object elements."""

    def extract_field(field: Field) -> Column:
        value = col("_record")[field.feed_key]
        return json_number(value) if field.dtype == DOUBLE else value

    typed_df = with_column_once(
        elements(payloads_df, *keep),
        "_record",
        try_variant_get("element", "$", _FEED_RECORD),
    )
    fields = {
        "is_record": col("_record").isNotNull(),
        **observation_fields(extract_field),
    }
    return typed_df.withColumns(fields).drop("element", "_record")


def observations(payloads_df: DataFrame, *keep: str) -> DataFrame:
    """Return one observation per element, timestamped with the response arrival time so reruns are deterministic."""
    records_df = records(payloads_df, "response_ts", *keep).withColumn(
        "timestamp", floor_time("response_ts", MILLISECOND)
    )
    return records_df.select(*keep, *OBSERVATION.fieldNames())
