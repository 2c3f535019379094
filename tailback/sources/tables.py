"""Batch and streaming readers for the input tables, using explicit schemas."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from tailback.filesystem import Location
from tailback.functions.times import utc_date
from tailback.schemas import TABLE_SCHEMAS, RecordKind

_LOG_TABLE = "topic_messages"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_archive(
    spark: SparkSession,
    data_dir: str,
    kind: RecordKind,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Read the historical observations of ``kind``, optionally limited to the range [``since``, ``until``).

    If ``data_dir`` is the application's workspace, read from its raw index with partition pruning by day.
    """
    raw_index = Location(spark, data_dir) / kind.raw_name
    if raw_index.exists():
        df = spark.read.schema(kind.raw_schema).parquet(raw_index.uri)
    else:
        df = read_table(spark, data_dir, kind.archive_name).withColumn(
            "utc_day", utc_date("timestamp")
        )
    if since:
        df = df.filter(
            (col("timestamp") >= since)
            & (col("utc_day") >= since.astimezone(UTC).date())
        )
    if until:
        df = df.filter(
            (col("timestamp") < until)
            & (col("utc_day") <= until.astimezone(UTC).date())
        )
    return df.select(kind.columns)


def read_store(spark: SparkSession, data_dir: str, kind: RecordKind) -> DataFrame:
    """Read the exported keyed table for ``kind``, with one row per id."""
    return read_table(spark, data_dir, f"{kind.name}_store")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the broker's recorded message log without decoding it."""
    return read_table(spark, data_dir, _LOG_TABLE)


def stream_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the broker's recorded message log as a stream."""
    return stream_table(spark, data_dir, _LOG_TABLE)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table. Existing files form the first micro-batch, and new files are picked up in later ones."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a Parquet file or directory without copying it."""
    if Location(spark, path).is_file():
        # The file source accepts only directories and globs, so turn the file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).parquet(path)


def read_view_files(spark: SparkSession, path: str) -> DataFrame:
    """Read map view CSV files into the ``view_lists`` schema, one row per file so each keeps its own header."""
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("csv_text"),
    )
