"""Strict JSON parsing.

Spark's parsers stop after the first value, so they accept ``{"a": 1} junk``. This module wraps the
text in an array with a trailing sentinel, and treats it as valid only if the sentinel is parsed next.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    lower,
    regexp_extract,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tailback.functions.columns import ColumnOrName, as_column, with_column_once
from tailback.schemas import BOOLEAN, STRING, schema_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}
# Randomly generated per process so that input text cannot spoof the wrapper.
_SENTINEL = f"m{secrets.token_hex(8)}"


def with_json_object(
    df: DataFrame, name: str, text: ColumnOrName, schema: StructType
) -> DataFrame:
    """Add a struct column parsed with ``schema``, null unless the text is exactly one JSON object.

    A type mismatch in one field does not affect the others.
    """
    wrapper_schema = schema_of(
        **{_SENTINEL: ArrayType(schema_of(schema, **{_SENTINEL: BOOLEAN}))},
        faulty=STRING,
    )
    value, next_value = (get(col("_frame")[_SENTINEL], index) for index in (0, 1))
    # Spark recovers from a syntax error inside a field the same way as from a type mismatch. Reparse
    # the few records flagged as corrupt to distinguish the two.
    is_well_formed = col("_frame.faulty").isNull() | is_json(text)
    record = when(next_value[_SENTINEL] & is_well_formed, value.dropFields(_SENTINEL))
    wrapped_text = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    parsed_df = with_column_once(
        df, "_frame", from_json(wrapped_text, wrapper_schema, _STRICT_JSON_OPTIONS)
    )
    return with_column_once(parsed_df, name, record).drop("_frame")


def with_json_document(df: DataFrame, name: str, text: ColumnOrName) -> DataFrame:
    """Add a variant column for use with ``get_json_path``, null unless the text is exactly one JSON value.

    The value stays in its wrapper array because extracting it from the variant would make a full copy.
    """
    wrapper = col(name)
    return with_column_once(df, name, _parse_wrapped(text)).withColumn(
        name, when(_is_single_value(wrapper), wrapper)
    )


def get_json_path(document: ColumnOrName, path: str, sql_type: str) -> Column:
    """Extract the value at a path such as ``$.jams``, or null if it is missing or cannot be cast to ``sql_type``."""
    return try_variant_get(document, path.replace("$", "$[0]", 1), sql_type)


def is_json(text: ColumnOrName) -> Column:
    """Return true if the text is exactly one JSON value, otherwise false or null."""
    return _is_single_value(_parse_wrapped(text))


def json_type(sql_type: ColumnOrName) -> Column:
    """Map a ``schema_of_variant`` result to 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    name = lower(regexp_extract(sql_type, "^[A-Z]+", 0))
    return (
        when(name.isin("bigint", "decimal", "double"), "number")
        .when(name == "void", "null")
        .otherwise(name)
    )


def json_number(value: ColumnOrName) -> Column:
    """Cast a variant to double only if it is a JSON number. A plain cast would also accept "5" and true."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"),
        as_column(value).try_cast("double"),
    )


def _parse_wrapped(text: ColumnOrName) -> Column:
    return try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL}"]')))


def _is_single_value(wrapper: Column) -> Column:
    return try_variant_get(wrapper, "$[1]", "string") == _SENTINEL
