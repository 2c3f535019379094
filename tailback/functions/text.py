"""Unicode-aware name normalization and CSV parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    java_method,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
    when,
)

from tailback.functions.columns import ColumnOrName, as_column

_SPACE = r"\p{IsWhite_Space}"
# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'


def strip_spaces(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only U+0020."""
    return regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def normalize_name(name: ColumnOrName) -> Column:
    """Strip accents, convert to lowercase, and collapse and trim whitespace."""
    # Spark has no Unicode normalization function, but it bundles ICU, so this still runs in the JVM.
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"),
        lit("decompose"),
        as_column(name),
        lit(False),
    )
    unaccented = lower(regexp_replace(decomposed, r"\p{Mn}", ""))
    return trim(regexp_replace(unaccented, f"{_SPACE}+", " "))


def csv_records(text: ColumnOrName) -> Column:
    """Split CSV text into non-empty records, preserving line breaks inside quoted fields."""
    return array_remove(
        regexp_extract_all(text, lit(f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"), 0), ""
    )


def csv_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into a variable-length array of unquoted fields."""

    def unquote(field: Column) -> Column:
        inner = regexp_replace(field, r'\A"|"\z', "")
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_CSV_FIELD}),"), 1),
        unquote,
    )
