"""Jobs that move data between the archives, topics and statistics tables."""

import uuid
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct

from tailback.analytics.counts import archive_window_counts, kept
from tailback.defaults import COUNT_WINDOW, SLOW_THRESHOLD_KMH
from tailback.functions.columns import all_not_null
from tailback.functions.times import HOUR, period_index, utc_date
from tailback.messages import union_observations, decode_observations, encode, of_kind
from tailback.operators.groups import broadcast_if_small, union_by_name, merge_counts
from tailback.schemas import DELIVERY_ORDER, KINDS, OBSERVATION, RecordKind
from tailback.session import materialize, spill_to_table
from tailback.sinks.external import Store
from tailback.sinks.tables import AppendTable, KeyedTable
from tailback.sources.tables import read_archive, table_path
from tailback.sources.topics import Topics


def open_archive_table(
    spark: SparkSession, root: str, kind: RecordKind, start_from: str | None = None
) -> AppendTable:
    """Open or create an appendable archive table. A new table is seeded from the archive in ``start_from``."""
    table = AppendTable(spark, table_path(root, kind.archive_name), kind.schema)
    if start_from and not table.commits():
        table.append(read_archive(spark, start_from, kind), "copy")
    return table


def catch_up(jams: AppendTable, alerts: AppendTable, messages: DataFrame) -> DataFrame:
    """Append missing replayed observations to both archives and return reconciliation counts per topic and day.

    Observations are deduplicated by id and timestamp, so reruns are idempotent.
    """
    keys = ["timestamp", "id", "topic"]
    attributes = [name for name in OBSERVATION.fieldNames() if name not in keys]
    incoming_df = spill_to_table(
        decode_observations(messages).filter(all_not_null(*keys)), "offered"
    )
    existing_df = union_observations(jams.read(), alerts.read())
    deduplicated_df = spill_to_table(
        union_by_name(
            incoming_df, _get_keys_in_matching_hours(existing_df, incoming_df, keys)
        )
        .groupBy(*keys)
        .agg(
            count("arrived_at").alias("messages"),
            bool_or(col("arrived_at").isNull()).alias("is_known"),
            F.min(struct(*DELIVERY_ORDER, *attributes)).alias("first"),
        )
        .filter(col("messages") > 0)
        .select(
            *keys, "messages", "is_known", *(f"first.{name}" for name in attributes)
        ),
        "judged",
    )
    missing_df = deduplicated_df.filter(~col("is_known"))
    for kind, archive in zip(KINDS, (jams, alerts)):
        archive.append(of_kind(missing_df, kind), f"catch-up-{archive.next_number()}")

    group_columns = ["topic", utc_date("timestamp").alias("utc_day")]
    return merge_counts(
        ["topic", "utc_day"],
        existing_df.select(*group_columns, lit(1).alias("rows_before")),
        deduplicated_df.filter("is_known").select(
            *group_columns, col("messages").alias("known_messages")
        ),
        missing_df.select(*group_columns, lit(1).alias("added")),
        union_observations(jams.read(), alerts.read()).select(
            *group_columns, lit(1).alias("rows_after")
        ),
    )


def _get_keys_in_matching_hours(
    archive: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the archive keys for the hours present in ``incoming_df``, to avoid shuffling the full history."""
    hour = period_index("timestamp", HOUR).alias("hour")
    hours = materialize(incoming_df.select(hour).distinct())
    return (
        archive.select(*keys, hour)
        .join(broadcast_if_small(hours, hours.count()), "hour", "left_semi")
        .select(*keys)
    )


def backfill_statistics(
    statistics: KeyedTable,
    archive: DataFrame,
    kind: RecordKind,
    slow_below_kmh: float = SLOW_THRESHOLD_KMH,
    window: timedelta = COUNT_WINDOW,
    mirror: Store | None = None,
) -> None:
    """Recompute an archive's window counts, including late rows, and upsert into ``statistics`` and any ``mirror``."""
    counts = archive_window_counts(kept(archive, kind, slow_below_kmh), kind, window)
    commit = statistics.upsert(counts, f"backfill-{uuid.uuid4().hex}", unique=True)
    if mirror:
        mirror.write(
            statistics.changes([commit]), kind.statistics_name, statistics.keys
        )


def republish(jams: DataFrame, alerts: DataFrame, topics: Topics, tag: str) -> None:
    """Republish every archived row as a message, for example to bootstrap a new consumer."""
    topics.publish(encode(union_observations(jams, alerts)), tag)
