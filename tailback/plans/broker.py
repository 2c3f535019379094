"""Batch reads of the broker log: replay, decoding, counting and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tailback.analytics import deliveries
from tailback.analytics.counts import kept, window_counts
from tailback.maintenance.quarantine import MessageRouter
from tailback.messages import as_text, decode, value_bytes
from tailback.plans.application import ALERTS_JOB_SQL, JAMS_JOB_SQL
from tailback.plans.shared_sql import (
    ALERT_COLUMNS,
    JAM_COLUMNS,
    MESSAGES_CTE,
    WINDOW_BOUNDS,
)
from tailback.schemas import ALERTS, JAMS, TOPICS
from tailback.session import new_scratch_path
from tailback.sources.tables import read_log, read_table


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both topics as text from the earliest offsets, to inspect the raw payloads.

    Returns one row per message with its partition and offset. Payloads are not parsed; invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    return as_text(
        read_table(spark, data_dir, "topic_messages").filter(col("topic").isin(*TOPICS))
    )


def jams_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the jams topic in batch.

    Returns one row per message with its partition and offset, so unexpected rows can be traced back to the
    log. Fields that cannot be parsed are null.
    """
    return decode(read_log(spark, data_dir), JAMS).select(
        "partition_no", "offset_no", *JAMS.columns
    )


JAMS_DECODE_SQL = (
    f"WITH {MESSAGES_CTE} SELECT partition_no, offset_no, {JAM_COLUMNS} FROM jams"
)


def alerts_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the alerts topic in batch.

    Returns one row per message with its partition and offset, so unexpected rows can be traced back to the
    log. Fields that cannot be parsed are null.
    """
    return decode(read_log(spark, data_dir), ALERTS).select(
        "partition_no", "offset_no", *ALERTS.columns
    )


ALERTS_DECODE_SQL = (
    f"WITH {MESSAGES_CTE} SELECT partition_no, offset_no, {ALERT_COLUMNS} FROM alerts"
)


def jams_slow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter jam messages to the slow jams that are stored and counted.

    Keeps speeds below 20 km/h, including zero and negative values. Messages whose speed is missing or is a
    JSON string are dropped.
    """
    return kept(jams_decode(spark, data_dir), JAMS)


JAMS_SLOW_SQL = f"{JAMS_DECODE_SQL} WHERE speedkmh < 20"


def jams_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the jams job's counts in batch, to validate the streaming output or serve as a fallback.

    Counts distinct event times with a speed below 20 km/h per commune, country, jam id and 5-minute window.
    """
    return window_counts(jams_slow(spark, data_dir), JAMS)


JAMS_WINDOW_COUNTS_SQL = JAMS_JOB_SQL


def alerts_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alerts job's counts in batch, to validate the streaming output or serve as a fallback.

    Counts distinct event times per type, country, alert id and 5-minute window.
    """
    return window_counts(alerts_decode(spark, data_dir), ALERTS)


ALERTS_WINDOW_COUNTS_SQL = ALERTS_JOB_SQL


def messages_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log and quarantine invalid messages, since decoding alone would turn errors into nulls.

    Valid messages are decoded and written per topic; invalid ones are written with their raw bytes. Returns
    the invalid messages with their first failed check: unknown topic, empty payload, invalid JSON,
    non-object JSON, or a missing id, timestamp, speed or type.
    """
    router = MessageRouter(spark, new_scratch_path(spark, "sorted"))
    router.sort(read_log(spark, data_dir), "log")
    size_col = value_bytes().alias("value_bytes")
    return router.quarantined().select(
        "topic", "partition_no", "offset_no", "reason", size_col
    )


MESSAGES_QUARANTINE_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, partition_no, offset_no,
    CASE WHEN topic NOT IN ('jams', 'alerts') THEN 'unknown_topic'
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'not_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN id IS NULL THEN 'no_id'
        WHEN timestamp IS NULL THEN 'bad_time'
        WHEN topic = 'jams' AND speedkmh IS NULL THEN 'bad_speed'
        WHEN topic = 'alerts' AND typealert IS NULL THEN 'no_type' END AS reason,
    coalesce(octet_length(value), 0) AS value_bytes
FROM decoded WHERE reason IS NOT NULL"""


def topic_offsets_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the broker log for missing messages and partition skew.

    Returns, per topic and partition, the offset range, the number of offset gaps and their total and maximum
    size, the payload bytes, and the partition's share of the topic's messages.
    """
    return deliveries.offsets_audit(read_table(spark, data_dir, "topic_messages"))


TOPIC_OFFSETS_AUDIT_SQL = """
WITH steps AS (
    SELECT *, coalesce(offset_no - lag(offset_no) OVER in_order - 1, 0) AS absent
    FROM topic_messages WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY offset_no))
SELECT topic, partition_no, count(*) AS messages, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    count(*) FILTER (absent > 0) AS gaps, sum(absent)::BIGINT AS missing, max(absent) AS largest_gap,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM steps GROUP BY 1, 2"""


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from event time to broker arrival, per topic and arrival hour.

    Returns the exact nearest-rank median, 95th percentile and maximum, and counts of messages with no
    timestamp, a negative lag, or a lag over 10 minutes.
    """
    return deliveries.delivery_lag(read_log(spark, data_dir))


DELIVERY_LAG_SQL = f"""
WITH {MESSAGES_CTE},
lags AS (
    SELECT topic, time_bucket(INTERVAL 1 HOUR, arrived_at) AS hour_start,
        floor((epoch_us(arrived_at) - epoch_us(timestamp)) / 1000)::BIGINT AS ms
    FROM decoded WHERE topic IN ('jams', 'alerts'))
SELECT topic, hour_start, count(*) AS messages, count(*) - count(ms) AS untimed, count(*) FILTER (ms < 0) AS early,
    count(*) FILTER (ms > 600000) AS over_10_minutes,
    list(ms ORDER BY ms NULLS LAST)[(count(ms) + 1) // 2] AS median_ms,
    list(ms ORDER BY ms NULLS LAST)[(95 * count(ms) + 99) // 100] AS p95_ms, max(ms) AS max_ms
FROM lags GROUP BY 1, 2"""


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical redeliveries, to determine how long deduplication state must be retained.

    Returns one row per group of duplicates, with the partition and offset of the first delivery, the number
    of deliveries and distinct partitions, and the time between the first and last delivery.
    """
    return deliveries.redeliveries(read_table(spark, data_dir, "topic_messages"))


REDELIVERED_MESSAGES_SQL = """
SELECT topic, first(partition_no ORDER BY arrived_at, partition_no, offset_no) AS partition_no,
    first(offset_no ORDER BY arrived_at, partition_no, offset_no) AS offset_no, count(*) AS copies,
    count(DISTINCT partition_no) AS partition_count,
    (epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) // 1000 AS spread_ms
FROM topic_messages WHERE topic IN ('jams', 'alerts') AND octet_length(value) > 0
GROUP BY topic, value HAVING count(*) > 1"""


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations with conflicting values, where it matters which one deduplication keeps.

    Returns one row per conflicting topic, id and timestamp, listing the fields that differ.
    ``slow_disputed`` flags jams where only some of the duplicates are below the speed threshold.
    """
    return deliveries.conflicting_copies(read_log(spark, data_dir))


CONFLICTING_REDELIVERIES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, id, timestamp, count(*) AS copies,
    concat_ws(',',
        CASE WHEN count(DISTINCT [commune]) > 1 THEN 'commune' END,
        CASE WHEN count(DISTINCT [country]) > 1 THEN 'country' END,
        CASE WHEN count(DISTINCT [length]) > 1 AND topic = 'jams' THEN 'length' END,
        CASE WHEN count(DISTINCT [speedkmh]) > 1 AND topic = 'jams' THEN 'speedkmh' END,
        CASE WHEN count(DISTINCT [streetend]) > 1 AND topic = 'jams' THEN 'streetend' END,
        CASE WHEN count(DISTINCT [streetname]) > 1 THEN 'streetname' END,
        CASE WHEN count(DISTINCT [typealert]) > 1 AND topic = 'alerts' THEN 'typealert' END) AS changed_fields,
    count(*) FILTER (topic = 'jams' AND speedkmh < 20) BETWEEN 1 AND copies - 1 AS slow_disputed,
    (epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) // 1000 AS spread_ms
FROM decoded WHERE topic IN ('jams', 'alerts') AND id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2, 3 HAVING changed_fields <> ''"""


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each topic's volume and peak throughput, to help size the consumer rate limit.

    Returns, per topic and UTC arrival day, the message count, payload bytes, active minutes, peak minute,
    and the peak per-minute rate of any single partition.
    """
    return deliveries.throughput(read_table(spark, data_dir, "topic_messages"))


TOPIC_THROUGHPUT_SQL = """
WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY topic, began) AS rate,
        count(*) OVER (PARTITION BY topic, began, partition_no) AS partition_rate
    FROM (SELECT *, time_bucket(INTERVAL 1 MINUTE, arrived_at) AS began FROM topic_messages))
SELECT topic, (began AT TIME ZONE 'UTC')::DATE AS utc_day, count(*) AS messages,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes, count(DISTINCT began) AS active_minutes,
    first(began ORDER BY rate DESC, began) AS peak_at, max(rate) AS peak_per_minute,
    max(partition_rate) AS partition_peak_per_minute
FROM rated GROUP BY 1, 2"""


def lateness_loss_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the late data that watermark delays from zero to one day would drop from the 5-minute counts.

    Returns, per topic and delay, the number of eligible messages that arrived after the watermark had
    closed their window, and the number of windows affected.
    """
    return deliveries.late_message_counts(read_log(spark, data_dir))


LATENESS_LOSS_BY_DELAY_SQL = f"""
WITH {MESSAGES_CTE},
clocked AS (
    SELECT topic, {WINDOW_BOUNDS}, max(timestamp) OVER (
        PARTITION BY topic ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM decoded WHERE timestamp IS NOT NULL AND (topic = 'alerts' OR topic = 'jams' AND speedkmh < 20)),
judged AS (
    SELECT *, window_end + to_minutes(delay_minutes) <= clock AS is_lost
    FROM (SELECT *, unnest([0, 1, 5, 10, 30, 60, 1440]) AS delay_minutes FROM clocked))
SELECT topic, delay_minutes, count(*) AS messages, count(*) FILTER (is_lost) AS lost, lost / messages AS lost_share,
    count(DISTINCT window_start) FILTER (is_lost) AS windows_hit
FROM judged GROUP BY 1, 2"""
