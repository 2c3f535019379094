"""Plans that run the remaining streaming jobs against a recorded broker log."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tailback.functions.times import DAY
from tailback.plans.shared_sql import (
    ALERT_COLUMNS,
    HAS_SPEED,
    JAM_COLUMNS,
    MESSAGES_CTE,
    ON_STREET,
    WINDOW_BOUNDS,
)
from tailback.schemas import ALERTS, TOPICS
from tailback.sources.tables import read_log, read_table, stream_log
from tailback.sources.topics import FileTopics
from tailback.streaming.filters import Deduplicator, NewAlertDetector, SlowdownDetector
from tailback.streaming.on_time import OnTimeCounts
from tailback.streaming.replay import filter_by_arrival_time, replay_in_micro_batches
from tailback.streaming.revising import (
    AccidentMatches,
    JamStateChanges,
    StreetStatus,
    StreetEpisodes,
)
from tailback.streaming.upkeep import ConsumerGroup
from tailback.streaming.windows import (
    ClearedAlerts,
    ClosedWindows,
    RunningAreaCounts,
    SlidingSpeeds,
)
from tailback.streaming.workspace import Workspace

# Default start and stop times for the plans that simulate a startup and an outage.
_START = datetime(2025, 3, 27, tzinfo=UTC)
_STOP = datetime(2025, 3, 31, 12, tzinfo=UTC)

_SLOW_JAMS_CTE = f"slow AS (SELECT *, {WINDOW_BOUNDS} FROM jams WHERE speedkmh < 20 AND timestamp IS NOT NULL)"
_LATENESS_CTE = """
judged AS (
    SELECT *, coalesce(window_end + INTERVAL 10 MINUTE <= max(timestamp) OVER (
        ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_late
    FROM slow)"""


def stream_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate both topics for consumers that cannot handle redelivered messages.

    Keeps the first message delivered for each topic, id and timestamp, no matter how late a duplicate arrives.
    Returns its key, partition and offset; the job's output table holds all fields.
    """
    deduplicated_df = (
        Deduplicator(Workspace(spark, work_dir)).run(stream_log(spark, data_dir)).read()
    )
    return deduplicated_df.select(
        "topic", "id", "timestamp", "partition_no", "offset_no"
    )


STREAM_DEDUP_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, id, timestamp, partition_no, offset_no FROM decoded WHERE topic IN ('jams', 'alerts')
QUALIFY row_number() OVER (PARTITION BY topic, id, timestamp ORDER BY arrived_at, partition_no, offset_no) = 1"""


def stream_counts_on_time(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count on-time slow-jam observations and late messages.

    Returns one row per commune, country and 5-minute window. A message is late if an earlier arrival has an
    event time at least 10 minutes past the end of the message's window, regardless of micro-batch boundaries.
    """
    return (
        OnTimeCounts(Workspace(spark, work_dir)).run(stream_log(spark, data_dir)).read()
    )


STREAM_COUNTS_ON_TIME_SQL = f"""
WITH {MESSAGES_CTE}, {_SLOW_JAMS_CTE}, {_LATENESS_CTE}
SELECT commune, country, count(DISTINCT (idjam, timestamp)) FILTER (NOT is_late) AS count,
    count(*) FILTER (is_late) AS late, window_start, window_end
FROM judged GROUP BY ALL"""


def stream_late_data(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the slow-jam messages excluded from the counts for exceeding the allowed lateness.

    This is the side output of ``stream_counts_on_time``. Each row includes the partition, offset and arrival time.
    """
    return (
        OnTimeCounts(Workspace(spark, work_dir))
        .run(stream_log(spark, data_dir))
        .late_messages.read()
    )


STREAM_LATE_DATA_SQL = f"""
WITH {MESSAGES_CTE}, {_SLOW_JAMS_CTE}, {_LATENESS_CTE}
SELECT {JAM_COLUMNS}, arrived_at, partition_no, offset_no FROM judged WHERE is_late"""


def stream_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alerts topic in daily micro-batches and return the count updates a dashboard would receive.

    Returns one row per delivery day, alert type, country and 5-minute window whose count increased, with the
    running total of distinct observations. Windows closed by earlier batches are no longer updated.
    """
    job = RunningAreaCounts(Workspace(spark, interval=timedelta(0)), ALERTS)
    log_df = read_table(spark, data_dir, "topic_messages")
    replay_in_micro_batches(job, log_df.filter(log_df.topic == ALERTS.topic), DAY)
    return job.updates()


STREAM_COUNT_UPDATES_SQL = f"""
WITH {MESSAGES_CTE},
delivered AS (
    SELECT *, (arrived_at AT TIME ZONE 'UTC')::DATE AS day, {WINDOW_BOUNDS},
        max(timestamp) OVER (ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS clock
    FROM alerts WHERE timestamp IS NOT NULL),
firsts AS (
    SELECT min(day) AS delivery_day, typealert, country, window_start, window_end, idalert, timestamp
    FROM delivered WHERE clock IS NULL OR window_end + INTERVAL 10 MINUTE > clock GROUP BY ALL)
SELECT DISTINCT delivery_day, typealert, country,
    count(*) OVER (PARTITION BY typealert, country, window_start ORDER BY delivery_day) AS count,
    window_start, window_end
FROM firsts"""


def stream_closed_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit slow-jam aggregates for finalized windows only, for append-only consumers.

    Returns the distinct observation count and minimum speed per commune, country and 5-minute window. A window
    is finalized once a slow jam arrives with an event time at least 10 minutes past the window end.
    """
    return (
        ClosedWindows(Workspace(spark, work_dir))
        .run(stream_log(spark, data_dir))
        .read()
    )


STREAM_CLOSED_WINDOWS_SQL = f"""
WITH {MESSAGES_CTE}, {_SLOW_JAMS_CTE}
SELECT commune, country, count(DISTINCT (idjam, timestamp)) AS count, min(speedkmh) AS min_speed,
    window_start, window_end
FROM slow WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(timestamp) FROM slow) GROUP BY ALL"""


def stream_sliding_speed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate jam speeds per commune over 15-minute windows that slide every 5 minutes.

    Overlapping windows smooth the values for live dashboards. Each row has the count of distinct readings with
    a valid speed, their mean speed, and the fraction below 20 km/h.
    """
    return (
        SlidingSpeeds(Workspace(spark, work_dir))
        .run(stream_log(spark, data_dir))
        .read()
    )


STREAM_SLIDING_SPEED_SQL = f"""
WITH {MESSAGES_CTE},
readings AS (SELECT DISTINCT {JAM_COLUMNS}, {WINDOW_BOUNDS} FROM jams WHERE {HAS_SPEED} AND timestamp IS NOT NULL)
SELECT country, commune, window_start - to_minutes(back) AS window_start,
    window_start + to_minutes(15 - back) AS window_end,
    count(*) AS sightings, avg(speedkmh) AS mean_speed, avg((speedkmh < 20)::INT) AS slow_share
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM readings) GROUP BY 1, 2, 3, 4"""


def stream_street_episodes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize the stream of slow-jam observations into congestion episodes per street.

    A gap of more than 10 minutes ends an episode. Returns one row per street and episode, including open
    episodes, with the time range, distinct observation and jam counts, and minimum speed.
    """
    return (
        StreetEpisodes(Workspace(spark, work_dir))
        .run(stream_log(spark, data_dir))
        .read()
    )


STREAM_STREET_EPISODES_SQL = f"""
WITH {MESSAGES_CTE}, {_SLOW_JAMS_CTE},
breaks AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY country, commune, streetname ORDER BY timestamp)
        + INTERVAL 10 MINUTE AS is_break
    FROM slow WHERE {ON_STREET}),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY country, commune, streetname ORDER BY timestamp) AS episode
    FROM breaks)
SELECT country, commune, streetname, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
    count(DISTINCT (idjam, timestamp)) AS sightings, count(DISTINCT idjam) AS jams, min(speedkmh) AS min_speed
FROM numbered GROUP BY country, commune, streetname, episode"""


def stream_accident_jam_match(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join the accident and jam streams to identify accidents that slow traffic.

    Returns one row per accident observation, with the distinct count and minimum speed of slow jams on the
    same street within 5 minutes before or after it. Unmatched observations have a count of 0.
    """
    return (
        AccidentMatches(Workspace(spark, work_dir))
        .run(stream_log(spark, data_dir))
        .read()
    )


STREAM_ACCIDENT_JAM_MATCH_SQL = f"""
WITH {MESSAGES_CTE}, {_SLOW_JAMS_CTE},
accidents AS (
    SELECT DISTINCT country, commune, streetname, idalert, timestamp FROM alerts
    WHERE upper(typealert) = 'ACCIDENT' AND {ON_STREET} AND idalert IS NOT NULL AND timestamp IS NOT NULL)
SELECT a.*, count(DISTINCT j.idjam) AS slow_jams, min(j.speedkmh) AS min_speed
FROM accidents a LEFT JOIN slow j
    ON j.country = a.country AND j.commune = a.commune AND j.streetname = a.streetname AND j.idjam IS NOT NULL
    AND j.timestamp BETWEEN a.timestamp - INTERVAL 5 MINUTE AND a.timestamp + INTERVAL 5 MINUTE
GROUP BY ALL"""


def stream_speed_vs_usual(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flag incoming jam messages whose speed is below half of the street's baseline.

    The baseline is the median archived speed, for streets with at least 10 archived readings. Returns one row
    per flagged message, with its partition and offset.
    """
    job = SlowdownDetector(
        Workspace(spark, work_dir), read_table(spark, data_dir, "jam_archive")
    )
    return job.run(stream_log(spark, data_dir)).read()


STREAM_SPEED_VS_USUAL_SQL = f"""
WITH {MESSAGES_CTE},
usual AS (
    SELECT country, commune, streetname, list_sort(list(speedkmh))[(count(*) + 1) // 2] AS usual_speed
    FROM (SELECT DISTINCT * FROM jam_archive WHERE {HAS_SPEED}) GROUP BY 1, 2, 3 HAVING count(*) >= 10)
SELECT partition_no, offset_no, idjam, country, commune, streetname, timestamp, speedkmh, usual_speed
FROM jams JOIN usual USING (country, commune, streetname) WHERE speedkmh >= 0 AND speedkmh < usual_speed / 2"""


def stream_jam_state_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert the stream of jam observations into 'slow' and 'flowing' state change events.

    Returns one row for a jam's first observation and one each time its speed crosses 20 km/h in event-time
    order, with the timestamp of the previous change.
    """
    return (
        JamStateChanges(Workspace(spark, work_dir))
        .run(stream_log(spark, data_dir))
        .read()
    )


STREAM_JAM_STATE_CHANGES_SQL = f"""
WITH {MESSAGES_CTE},
sightings AS (
    SELECT idjam, timestamp, if(min(speedkmh) < 20, 'slow', 'flowing') AS state, min(speedkmh) AS speedkmh
    FROM jams WHERE idjam IS NOT NULL AND timestamp IS NOT NULL AND speedkmh IS NOT NULL GROUP BY 1, 2),
changes AS (FROM sightings QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY idjam ORDER BY timestamp))
SELECT *, lag(timestamp) OVER (PARTITION BY idjam ORDER BY timestamp) AS previous_change FROM changes"""


def stream_new_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit one notification per alert that is not already in ``alert_store``.

    Each row is the alert's first message in delivery order. Later observations, redeliveries and restarts
    do not produce duplicate notifications.
    """
    job = NewAlertDetector(
        Workspace(spark, work_dir), read_table(spark, data_dir, "alert_store")
    )
    return job.run(stream_log(spark, data_dir)).read()


STREAM_NEW_ALERTS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT {ALERT_COLUMNS}, arrived_at FROM alerts ANTI JOIN alert_store USING (idalert) WHERE idalert IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY idalert ORDER BY arrived_at, partition_no, offset_no) = 1"""


def stream_cleared_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect cleared alerts from inactivity, since the feed does not report when an alert ends.

    Emits one row per alert session, with its latest values, after 30 minutes of inactivity plus the
    allowed lateness. Sessions that may still be active are omitted.
    """
    return (
        ClearedAlerts(Workspace(spark, work_dir))
        .run(stream_log(spark, data_dir))
        .read()
    )


STREAM_CLEARED_ALERTS_SQL = f"""
WITH {MESSAGES_CTE},
breaks AS (
    SELECT *, greatest(timestamp, to_timestamp(1)) AS clock,
        clock > lag(clock) OVER (PARTITION BY idalert ORDER BY timestamp) + INTERVAL 30 MINUTE AS is_break
    FROM alerts WHERE idalert IS NOT NULL AND timestamp IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY idalert ORDER BY timestamp) AS stay FROM breaks)
SELECT idalert, country, commune, streetname, typealert, min(timestamp) OVER stays AS first_seen, timestamp AS last_seen
FROM numbered WINDOW stays AS (PARTITION BY idalert, stay)
QUALIFY row_number() OVER (
        stays ORDER BY timestamp DESC, country DESC, commune DESC, streetname DESC, typealert DESC) = 1
    AND timestamp + INTERVAL 40 MINUTE <= time_bucket(INTERVAL 1 MILLISECOND, max(least(clock, arrived_at)) OVER ())"""


def stream_street_board(
    spark: SparkSession,
    data_dir: str,
    start_at: datetime = _START,
    stop_at: datetime = _STOP,
) -> DataFrame:
    """Maintain the latest jam and alert status of each street across a simulated outage.

    The job starts from the latest offsets of both topics at ``start_at``, stops at ``stop_at`` and then resumes.
    Returns one row per street with its latest observation time, plus the jam and alert counts, minimum speed
    and alert types for the 10 minutes ending at that time.
    """
    log_df = read_log(spark, data_dir)
    workspace = Workspace(spark)
    topics = FileTopics(spark, workspace.path("topics"))
    job = StreetStatus(workspace)
    topics.restore(filter_by_arrival_time(log_df, None, start_at), "before-start")
    job.skip_backlog(topics.stream(*TOPICS))
    topics.restore(filter_by_arrival_time(log_df, start_at, stop_at), "before-stop")
    job.run(topics.stream(*TOPICS))
    topics.restore(filter_by_arrival_time(log_df, stop_at, None), "during-stop")
    return StreetStatus(workspace).run(topics.stream(*TOPICS)).read()


STREAM_STREET_BOARD_SQL = f"""
WITH {MESSAGES_CTE},
seen AS (
    SELECT *, max(timestamp) OVER (PARTITION BY country, commune, streetname) AS last_seen,
        if(topic = 'alerts', nullif(upper(typealert), ''), NULL) AS kind
    FROM decoded
    WHERE topic IN {TOPICS} AND arrived_at >= '{_START}' AND {ON_STREET} AND id IS NOT NULL AND timestamp IS NOT NULL)
SELECT country, commune, streetname, last_seen, count(DISTINCT id) FILTER (topic = 'jams') AS jams,
    count(DISTINCT id) FILTER (topic = 'alerts') AS alerts,
    min(speedkmh) FILTER (topic = 'jams' AND speedkmh >= 0) AS min_speed,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS alert_types
FROM seen WHERE timestamp > last_seen - INTERVAL 10 MINUTE GROUP BY ALL"""


def topic_follow(
    spark: SparkSession,
    data_dir: str,
    start_at: datetime = _START,
    stop_at: datetime = _STOP,
) -> DataFrame:
    """Read both topics from the earliest offsets as one consumer group and report which run consumed each message.

    The first run starts at ``start_at`` and consumes until ``stop_at``. The second processes the backlog from
    the downtime, and the third finds no new messages. Returns one row per message, with its text.
    """
    log_df = read_log(spark, data_dir)
    workspace = Workspace(spark, interval=timedelta(0))
    topics = FileTopics(spark, workspace.path("topics"))
    topics.restore(filter_by_arrival_time(log_df, None, start_at), "before-start")
    try:
        ConsumerGroup(workspace).start(topics.stream(*TOPICS))
        workspace.process_available()
        topics.restore(filter_by_arrival_time(log_df, start_at, stop_at), "before-stop")
        workspace.process_available()
    finally:
        workspace.stop()
    topics.restore(filter_by_arrival_time(log_df, stop_at, None), "during-stop")
    consumer_group = ConsumerGroup(Workspace(spark, workspace.root))
    return consumer_group.run(topics.stream(*TOPICS)).run(topics.stream(*TOPICS)).read()


CONSUMING_RUNS_SQL = f"""
SELECT topic, partition_no, offset_no, if(arrived_at < '{_STOP}', 1, 2) AS run_no
FROM topic_messages WHERE topic IN {TOPICS}"""
