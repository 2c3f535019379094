"""Watermarking and deduplication helpers for stateful streaming queries."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    least,
    lit,
    struct,
    timestamp_seconds,
)

from tailback.functions.times import floor_time, format_interval
from tailback.schemas import DELIVERY_ORDER

# By default Spark filters late rows using the previous batch's watermark; this makes it use the current one.
EAGER_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def to_watermark_time(time_col: str) -> Column:
    """Clamp a timestamp column to at least one second after the epoch for watermarking.

    Spark's watermark starts at the epoch and would otherwise drop older rows, even from the
    first batch.
    """
    return greatest(col(time_col), timestamp_seconds(lit(1)))


def with_watermark_column(
    stream: DataFrame, time_col: str, delay: timedelta, held_by: str | None = None
) -> DataFrame:
    """Add ``clock``, a watermarked copy of ``time_col``. State keyed on it expires as the watermark advances.

    A single far-future timestamp would make all subsequent rows late. If ``held_by`` names a column, its
    value caps how far each row can advance the watermark. Lateness still uses the row's own event time.
    """
    event_time = to_watermark_time(time_col)
    capped_time = least(event_time, col(held_by)) if held_by else event_time
    df = stream.withColumn("clock", capped_time).withWatermark(
        "clock", format_interval(delay)
    )
    # Stateful operators identify the watermark column by its metadata.
    return (
        df.withColumn("clock", event_time).withMetadata(
            "clock", df.schema["clock"].metadata
        )
        if held_by
        else df
    )


def with_window_watermark(
    stream: DataFrame,
    window: timedelta,
    lateness: timedelta,
    held_by: str | None = None,
) -> DataFrame:
    """Add ``window_start`` and a ``clock`` watermark column that closes each window ``lateness`` after its end.

    With a watermark on the raw event time, deduplication would drop rows whose window is still open.
    Watermarking the window start makes all stateful operators close a window at the same time. Rows
    with a null timestamp are dropped. ``lateness`` is effectively rounded up to whole windows.
    """
    windowed = stream.filter(col("timestamp").isNotNull()).withColumn(
        "window_start", floor_time("timestamp", window)
    )
    return with_watermark_column(windowed, "window_start", lateness + window, held_by)


def deduplicate_by_arrival(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit the first message for each key, across batches and restarts. Requires update output mode.

    Unlike ``dropDuplicates``, this uses an aggregation, so duplicates are combined before the shuffle
    and the first row in delivery order is kept. In a streaming query, ``current_timestamp`` returns the
    batch timestamp, even on replay, so a key is new if all its rows share the same batch timestamp.
    """
    non_key_cols = set(stream.columns) - set(keys)
    ordered_cols = [
        name
        for name in dict.fromkeys([*DELIVERY_ORDER, *stream.columns])
        if name in non_key_cols
    ]
    first_row_aggs = (
        [F.min(struct(*ordered_cols)).alias("_first")] if ordered_cols else []
    )
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"), *first_row_aggs)
        .filter("_is_new")
        .select([name if name in keys else f"_first.{name}" for name in stream.columns])
    )


def drop_copies(
    rows: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``keys``, taking the ``keep`` columns from an arbitrary row. Supports downstream aggregation.

    Streaming deduplication has no map-side combine, so a heavily duplicated message would skew one task.
    Batch deduplication does, so apply this to each batch first via the ``thin`` argument of ``Workspace.gathered``.
    """
    return rows.select(*keys, *keep).dropDuplicates(list(keys))
