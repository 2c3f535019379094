"""Parse the CSV lists of map views that the collector visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, get, size

from tailback.functions.columns import with_column_once
from tailback.functions.text import csv_fields, csv_records, strip_spaces


def scan_view_lists(view_lists_df: DataFrame) -> DataFrame:
    """Extract the raw ``url`` and ``city`` of every CSV record, locating the columns from each file's header."""
    records = col("_records")
    files_df = with_column_once(view_lists_df, "_records", csv_records("csv_text"))
    files_df = with_column_once(files_df, "_header", csv_fields(get(records, 0)))
    records_df = files_df.select(
        "file_id",
        array_position("_header", "url").alias("_url"),
        array_position("_header", "city").alias("_city"),
        explode(F.slice(records, 2, size(records))).alias("_record"),
    )

    def get_field(name: str) -> Column:
        return get("_fields", col(f"_{name}").cast("int") - 1).alias(name)

    return with_column_once(records_df, "_fields", csv_fields("_record")).select(
        "file_id", get_field("url"), get_field("city")
    )


def filter_complete_views(views_df: DataFrame) -> DataFrame:
    """Keep records with a non-empty URL and city. Whitespace-only values pass because trimming happens later."""
    return views_df.filter((col("url") != "") & (col("city") != ""))


def load_views(view_lists_df: DataFrame) -> DataFrame:
    """Return the complete records from all view lists, with ``url`` and ``city`` trimmed."""
    views_df = filter_complete_views(scan_view_lists(view_lists_df))
    return views_df.withColumns({name: strip_spaces(name) for name in ("url", "city")})
